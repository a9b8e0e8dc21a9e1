SELECT calendar_year, country_id, product_id, count(*) AS line_count,
       count(*) FILTER (sale_price > units_sold * rrp) AS above_list_lines,
       sum(sale_price)::DECIMAL(29,4) AS total_sales,
       sum(units_sold * rrp)::DECIMAL(29,4) AS list_value,
       sum(sale_price)::DOUBLE / sum(units_sold * rrp) AS realisation
FROM now_sale WHERE units_sold > 0 AND rrp > 0
GROUP BY ALL
