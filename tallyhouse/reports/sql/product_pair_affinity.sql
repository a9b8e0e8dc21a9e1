WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT sales_order_id, product_id FROM now_sales_order_line_item
        WHERE units_sold > 0 AND sales_order_id IS NOT NULL AND product_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count,
       count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT sales_order_id) FROM member) / (a.baskets * b.baskets)
           AS lift
FROM member a JOIN member b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
