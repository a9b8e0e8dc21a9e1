SELECT sales_order_line_item_id, sales_order_id, sale_price, CASE
    WHEN NOT has_order THEN 'no_order'
    WHEN sales_order_date IS NULL THEN 'no_date'
    WHEN calendar_year < 2001 THEN 'before_start'
    WHEN calendar_year > 2017 THEN 'after_calendar'
    WHEN sales_order_line_number IS NULL OR product_id IS NULL OR units_sold IS NULL
      OR sale_price IS NULL THEN 'missing_value'
    WHEN sales_person_id IS NOT NULL
     AND sales_person_id NOT IN (SELECT sales_person_id FROM sales_person) THEN 'unknown_person'
    WHEN product_id NOT IN (SELECT product_id FROM product) THEN 'unknown_product'
    WHEN promotion_id IS NOT NULL
     AND promotion_id NOT IN (SELECT promotion_id FROM promotion) THEN 'unknown_promotion'
    WHEN country_id IS NULL THEN 'no_country'
    WHEN cost_rows IS NULL THEN 'no_cost'
    WHEN cost_rows > 1 THEN 'several_costs'
    WHEN manufacturing_price IS NULL THEN 'no_cost_price' END AS reason
FROM now_line
LEFT JOIN (SELECT product_id, country_id, count(*) AS cost_rows FROM now_product_cost GROUP BY ALL)
    USING (product_id, country_id)
WHERE reason IS NOT NULL
