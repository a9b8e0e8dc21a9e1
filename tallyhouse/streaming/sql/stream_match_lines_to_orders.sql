SELECT sales_order_line_item_id, sales_order_id, l.batch_no AS line_batch,
       o.batch_no AS order_batch, sales_order_date,
       if(order_batch IS NULL, NULL, greatest(order_batch - line_batch, 0)) AS waited_batches
FROM (
    SELECT DISTINCT ON (sales_order_line_item_id) * FROM sales_order_line_item ORDER BY batch_no
) l
LEFT JOIN (SELECT DISTINCT ON (sales_order_id) * FROM sales_order ORDER BY batch_no) o
    USING (sales_order_id)
