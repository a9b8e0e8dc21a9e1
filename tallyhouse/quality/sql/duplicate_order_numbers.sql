WITH numbered AS (
    SELECT sales_order_id, upper(trim(sales_order_number, ' ')) AS order_number,
           min(sales_order_id) OVER (PARTITION BY order_number) AS first_order_id
    FROM now_sales_order WHERE order_number <> ''
)
SELECT numbered.*, count(sales_order_line_item_id) AS line_count,
       coalesce(sum(sale_price), 0)::DECIMAL(29,4) AS total_sales
FROM numbered LEFT JOIN now_sales_order_line_item USING (sales_order_id)
WHERE sales_order_id <> first_order_id
GROUP BY ALL
