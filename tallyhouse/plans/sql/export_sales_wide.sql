SELECT sales_order_line_item_id, sales_order_id, sales_order_date, calendar_year, country_name,
       segment_name, product_name, first_name, last_name, discount, units_sold, sale_price, profit
FROM now_sale
LEFT JOIN now_country USING (country_id)
LEFT JOIN now_market_segment USING (segment_id)
LEFT JOIN now_product USING (product_id)
LEFT JOIN now_sales_person USING (sales_person_id)
LEFT JOIN now_promotion USING (promotion_id)
