WITH version AS (
    SELECT *, row_number() OVER (PARTITION BY sales_order_line_item_id ORDER BY batch_no) AS step
    FROM (SELECT DISTINCT * FROM sales_order_line_item)
)
SELECT n.sales_order_line_item_id, n.batch_no, if(n.step = 1, 'insert', 'update') AS change_type,
       if(n.step = 1, NULL, concat_ws(
           ',',
           if(n.sales_order_id IS DISTINCT FROM o.sales_order_id, 'sales_order_id', NULL),
           if(n.sales_order_line_number IS DISTINCT FROM o.sales_order_line_number,
              'sales_order_line_number', NULL),
           if(n.promotion_id IS DISTINCT FROM o.promotion_id, 'promotion_id', NULL),
           if(n.product_id IS DISTINCT FROM o.product_id, 'product_id', NULL),
           if(n.units_sold IS DISTINCT FROM o.units_sold, 'units_sold', NULL),
           if(n.sale_price IS DISTINCT FROM o.sale_price, 'sale_price', NULL)
       )) AS changed_columns,
       (coalesce(n.sale_price, 0) - coalesce(o.sale_price, 0))::DECIMAL(29,4) AS sales_difference
FROM version n
LEFT JOIN version o
  ON o.sales_order_line_item_id = n.sales_order_line_item_id AND o.step = n.step - 1
WHERE changed_columns IS DISTINCT FROM ''
