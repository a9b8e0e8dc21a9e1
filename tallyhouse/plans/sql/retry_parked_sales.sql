WITH parked AS (
    SELECT sales_order_line_item_id FROM old_line
    WHERE calendar_year IS NULL OR calendar_year > 2017
       OR (calendar_year >= 2001 AND (sales_order_line_number IS NULL OR profit IS NULL))
),
ready AS (
    SELECT * FROM now_sale WHERE sales_order_line_number IS NOT NULL AND profit IS NOT NULL
)
SELECT sales_order_line_item_id, profit IS NOT NULL AS released, sales_order_date,
       product_cost_id, profit
FROM parked LEFT JOIN ready USING (sales_order_line_item_id)
