WITH order_value AS (
    SELECT calendar_year, segment_id, sales_order_id, sum(sale_price)::DECIMAL(29,4) AS amount
    FROM now_sale GROUP BY ALL
),
ordered AS (
    SELECT calendar_year, segment_id, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM order_value GROUP BY ALL
)
SELECT calendar_year, segment_id, n AS order_count, amounts[ceil(n * 0.50)::BIGINT] AS p50,
       amounts[ceil(n * 0.90)::BIGINT] AS p90, amounts[ceil(n * 0.99)::BIGINT] AS p99
FROM ordered
