SELECT sales_order_line_item_id, product_cost_id, profit AS old_profit,
       (sale_price - units_sold * c.manufacturing_price)::DECIMAL(19,4) AS new_profit
FROM old_sale JOIN now_product_cost c USING (product_cost_id)
WHERE new_profit <> old_profit
