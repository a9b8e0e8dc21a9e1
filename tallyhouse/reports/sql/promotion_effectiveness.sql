WITH counted AS (SELECT * FROM now_sale WHERE units_sold > 0 AND product_id IS NOT NULL),
baseline AS (
    SELECT calendar_year, product_id, avg(units_sold) AS baseline_units
    FROM counted WHERE promotion_id = 0 GROUP BY ALL
)
SELECT calendar_year, c.product_id, promotion_id, discount, count(*) AS line_count,
       sum(units_sold)::BIGINT AS total_units, sum(sale_price)::DECIMAL(29,4) AS total_sales,
       baseline_units, avg(units_sold) / min(baseline_units) AS unit_lift
FROM counted c
LEFT JOIN baseline USING (calendar_year, product_id)
LEFT JOIN now_promotion USING (promotion_id)
WHERE promotion_id <> 0
GROUP BY ALL
