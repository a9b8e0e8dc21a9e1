WITH day AS (
    SELECT country_id, 0 AS sale_price, unnest(generate_series(
        min(sales_order_date), max(sales_order_date), INTERVAL 1 DAY
    ))::DATE AS sales_order_date
    FROM now_sale GROUP BY country_id
    UNION ALL
    SELECT country_id, sale_price, sales_order_date FROM now_sale
),
series AS (
    SELECT country_id, sales_order_date, sum(sale_price)::DECIMAL(29,4) AS total_sales,
           list(total_sales) OVER (
               PARTITION BY country_id ORDER BY sales_order_date
               ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM day WHERE country_id IS NOT NULL GROUP BY country_id, sales_order_date
)
SELECT country_id, sales_order_date, total_sales, list_avg(earlier)::DOUBLE AS usual_sales,
       (total_sales - usual_sales) / list_stddev_samp(earlier) AS z_score
FROM series
WHERE len(earlier) = 28 AND list_min(earlier) < list_max(earlier) AND abs(z_score) > 3
