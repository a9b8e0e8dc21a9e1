SELECT * FROM now_sales_order_line_item JOIN now_sales_order USING (sales_order_id)
WHERE sales_order_date >= DATE '2014-01-01'
