SELECT DISTINCT * FROM sales_order_line_item
