WITH sold AS (
    SELECT calendar_year, product_id, sum(sale_price)::DECIMAL(29,4) AS total_sales
    FROM now_sale WHERE product_id IS NOT NULL GROUP BY ALL HAVING total_sales > 0
),
shares AS (
    SELECT *, sum(total_sales) OVER (PARTITION BY calendar_year) AS whole,
           sum(total_sales) OVER (PARTITION BY calendar_year ORDER BY total_sales DESC, product_id)
               - total_sales AS ahead
    FROM sold
)
SELECT calendar_year, product_id, total_sales,
       (ahead + total_sales)::DOUBLE / whole AS cumulative_share,
       CASE WHEN ahead < 0.8 * whole THEN 'A' WHEN ahead < 0.95 * whole THEN 'B' ELSE 'C' END
           AS abc_class
FROM shares
