SELECT calendar_year, country_id, segment_id, count(*) AS line_count,
       sum(sale_price)::DECIMAL(29,4) AS total_sales
FROM now_sale GROUP BY ALL
