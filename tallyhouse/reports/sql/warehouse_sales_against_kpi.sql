SELECT calendar_year, c.member_name AS country_name, s.member_name AS segment_name,
       sum(sale_price)::DECIMAL(29,4) AS total_yearly_sales,
       sum(kpi)::DECIMAL(29,4) AS total_yearly_kpi,
       (coalesce(sum(sale_price), 0) - coalesce(sum(kpi), 0))::DECIMAL(29,4) AS sales_minus_kpi,
       if(sum(kpi) > 0, coalesce(sum(sale_price), 0)::DOUBLE / sum(kpi), NULL) AS attainment
FROM (
    SELECT year(sales_order_date)::INT AS calendar_year, country_id, segment_id, sale_price,
           NULL AS kpi
    FROM now_fact_sales
    UNION ALL
    SELECT sales_year, r.country_id, r.segment_id, NULL, kpi
    FROM now_target t LEFT JOIN now_fact_region r USING (sales_region_id)
    WHERE t.sales_person_id IS NULL OR t.sales_person_id IN (FROM now_dim_person)
)
LEFT JOIN now_member c ON c.table_name = 'country' AND c.member_id = country_id
LEFT JOIN now_member s ON s.table_name = 'market_segment' AND s.member_id = segment_id
GROUP BY ALL
