SELECT calendar_year, country_name, segment_name,
       sum(sale_price)::DECIMAL(29,4) AS total_yearly_sales,
       sum(kpi)::DECIMAL(29,4) AS total_yearly_kpi,
       (coalesce(sum(sale_price), 0) - coalesce(sum(kpi), 0))::DECIMAL(29,4) AS sales_minus_kpi,
       if(sum(kpi) > 0, coalesce(sum(sale_price), 0)::DOUBLE / sum(kpi), NULL) AS attainment
FROM (
    SELECT calendar_year, country_id, segment_id, sale_price, NULL AS kpi FROM now_sale
    WHERE sales_order_line_number IS NOT NULL AND profit IS NOT NULL
    UNION ALL
    SELECT sales_year, country_id, segment_id, NULL, kpi FROM now_target
)
LEFT JOIN now_country USING (country_id)
LEFT JOIN now_market_segment USING (segment_id)
GROUP BY ALL
