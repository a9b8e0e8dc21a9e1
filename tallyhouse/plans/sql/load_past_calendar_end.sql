SELECT * EXCLUDE (delivery), date_order_id NOT IN (SELECT date_id FROM loaded_day) AS released
FROM now_sound
WHERE delivery = 'now' AND (promotion_id IS NULL OR promotion_id IN (FROM now_dim_promotion))
  AND (date_order_id IN (SELECT date_id FROM loaded_day)
       OR (year(sales_order_date) > 2017
           AND sales_order_date::VARCHAR NOT IN (SELECT f[2] FROM loaded_day)))
