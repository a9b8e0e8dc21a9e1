SELECT product_id, count(*) AS line_count, covar_pop(y, x) / var_pop(x) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(count(DISTINCT y) > 1, corr(y, x) ^ 2, NULL) AS r_squared
FROM (
    SELECT l.product_id, if(promotion_id = 0, 0, discount::DOUBLE) AS x, ln(units_sold) AS y
    FROM now_sales_order_line_item l LEFT JOIN now_promotion USING (promotion_id)
    WHERE units_sold > 0 AND l.product_id IS NOT NULL
)
WHERE x >= 0 AND x < 1
GROUP BY product_id
HAVING count(DISTINCT x) > 1
