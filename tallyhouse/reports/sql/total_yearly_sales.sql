SELECT calendar_year, country_name, segment_name,
       sum(sale_price)::DECIMAL(29,4) AS total_yearly_sales
FROM now_sale
LEFT JOIN now_country USING (country_id)
LEFT JOIN now_market_segment USING (segment_id)
WHERE sales_order_line_number IS NOT NULL AND profit IS NOT NULL
GROUP BY ALL
