WITH RECURSIVE member AS (
    SELECT DISTINCT sales_order_id, product_id FROM now_sales_order_line_item
    WHERE units_sold > 0 AND sales_order_id IS NOT NULL AND product_id IS NOT NULL
),
basket_count AS (SELECT count(DISTINCT sales_order_id) FROM member),
occurrence (sales_order_id, products) AS (
    SELECT sales_order_id, [product_id] FROM member
    UNION ALL
    SELECT sales_order_id, list_append(products, product_id) AS grown
    FROM occurrence JOIN member USING (sales_order_id)
    WHERE product_id > products[-1] AND len(products) < 4
    QUALIFY 1000 * count(*) OVER (PARTITION BY grown) >= greatest(2000, (FROM basket_count))
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       count(*) AS order_count, count(*) / (FROM basket_count) AS support
FROM occurrence WHERE len(products) > 1
GROUP BY products
