SELECT sales_order_line_item_id, strftime(sales_order_date, '%Y%m%d')::INT AS date_order_id,
       sales_order_date, first_value(country_id) OVER history AS country_id,
       first_value(segment_id) OVER history AS segment_id, sales_person_id, product_id,
       product_cost_id, promotion_id, first_value(sales_order_id) OVER history AS sales_order_id,
       sales_order_line_number, units_sold, sale_price,
       (sale_price - units_sold * manufacturing_price)::DECIMAL(19,4) AS profit
FROM (SELECT DISTINCT * FROM sales_order_line_item)
JOIN now_sales_order USING (sales_order_id)
JOIN now_market USING (sales_region_id)
JOIN now_cost USING (product_id, country_id)
WHERE year(sales_order_date) BETWEEN 2001 AND 2017
  AND sales_order_line_number IS NOT NULL AND profit IS NOT NULL
WINDOW history AS (PARTITION BY sales_order_line_item_id ORDER BY batch_no)
QUALIFY lead(batch_no) OVER history IS NULL
