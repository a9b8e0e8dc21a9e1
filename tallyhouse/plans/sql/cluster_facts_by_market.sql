SELECT 'sales' AS fact_name, country_id, segment_id, count(*) AS row_count,
       sum(sale_price)::DECIMAL(29,4) AS total_amount
FROM now_sale GROUP BY ALL
UNION ALL
SELECT 'kpi', country_id, segment_id, count(*), sum(kpi)::DECIMAL(29,4) FROM now_target GROUP BY ALL
