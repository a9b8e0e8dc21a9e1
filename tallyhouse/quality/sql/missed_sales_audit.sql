SELECT sales_order_line_item_id, n.sales_order_date,
       if(o.sale_price IS NULL, 'late', 'edited') AS kind,
       (n.sale_price - coalesce(o.sale_price, 0))::DECIMAL(29,4) AS sales_difference
FROM now_sale n LEFT JOIN old_sale o USING (sales_order_line_item_id)
WHERE n.sales_order_date < (SELECT coalesce(max(sales_order_date), DATE '2001-01-01') FROM old_sale)
  AND (n.sales_order_date, n.product_id, n.promotion_id, n.units_sold, n.sale_price)
      IS DISTINCT FROM
      (o.sales_order_date, o.product_id, o.promotion_id, o.units_sold, o.sale_price)
