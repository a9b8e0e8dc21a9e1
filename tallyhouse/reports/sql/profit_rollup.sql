SELECT CASE grouping(calendar_year, country_id, segment_id)
           WHEN 0 THEN 'segment' WHEN 1 THEN 'country' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       calendar_year, country_id, segment_id, count(*) AS line_count,
       count(*) FILTER (profit < 0) AS loss_lines, sum(sale_price)::DECIMAL(29,4) AS total_sales,
       sum(profit)::DECIMAL(29,4) AS total_profit,
       sum(profit)::DOUBLE / nullif(sum(sale_price), 0) AS margin
FROM now_sale WHERE profit IS NOT NULL
GROUP BY ROLLUP (calendar_year, country_id, segment_id)
HAVING count(*) > 0
