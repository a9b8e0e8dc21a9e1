WITH counted AS (
    SELECT *, max(sales_order_date) OVER (
        ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM (SELECT DISTINCT ON (sales_order_id) * FROM sales_order ORDER BY batch_no)
    WHERE year(sales_order_date) BETWEEN 2001 AND 2017
)
SELECT date_trunc('week', sales_order_date)::DATE AS week_start, count(*) AS order_count,
       count(*) FILTER (sales_order_date < mark) AS late_orders, max(batch_no) AS last_batch
FROM counted GROUP BY ALL
