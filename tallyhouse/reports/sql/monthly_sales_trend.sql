WITH month AS (
    SELECT country_id, segment_id, unnest(generate_series(
        date_trunc('month', min(sales_order_date)), max(sales_order_date), INTERVAL 1 MONTH
    ))::DATE AS month_start, 0 AS sale_price
    FROM now_sale GROUP BY country_id, segment_id
    UNION ALL
    SELECT country_id, segment_id, date_trunc('month', sales_order_date)::DATE, sale_price
    FROM now_sale
),
series AS (
    SELECT country_id, segment_id, month_start, sum(sale_price)::DECIMAL(29,4) AS total_sales
    FROM month GROUP BY ALL
)
SELECT n.*,
       sum(e.total_sales) FILTER (year(e.month_start) = year(n.month_start))::DECIMAL(29,4)
           AS year_to_date,
       sum(e.total_sales) FILTER (e.month_start > n.month_start - INTERVAL 1 YEAR)::DECIMAL(29,4)
           AS trailing_sales,
       max(e.total_sales) FILTER (e.month_start = n.month_start - INTERVAL 1 YEAR)
           AS prior_year_sales,
       if(prior_year_sales > 0, (n.total_sales - prior_year_sales)::DOUBLE / prior_year_sales, NULL)
           AS growth
FROM series n
JOIN series e
  ON e.country_id IS NOT DISTINCT FROM n.country_id
 AND e.segment_id IS NOT DISTINCT FROM n.segment_id
 AND e.month_start BETWEEN n.month_start - INTERVAL 1 YEAR AND n.month_start
GROUP BY n.country_id, n.segment_id, n.month_start, n.total_sales
