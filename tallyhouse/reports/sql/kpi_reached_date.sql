WITH goal AS (
    SELECT sales_person_id, sales_year, sum(kpi)::DECIMAL(29,4) AS total_kpi FROM now_target
    WHERE sales_year <= 2017 AND sales_person_id IS NOT NULL GROUP BY ALL HAVING total_kpi > 0
),
progress AS (
    SELECT DISTINCT sales_person_id AS seller, calendar_year, sales_order_date,
           sum(sale_price) OVER (PARTITION BY seller, calendar_year ORDER BY sales_order_date)
               AS sold
    FROM now_sale
)
SELECT goal.*, min(sales_order_date) AS reached_date,
       first(sold ORDER BY sales_order_date)::DECIMAL(29,4) AS sales_at_date
FROM goal
LEFT JOIN progress ON seller = sales_person_id AND calendar_year = sales_year AND sold >= total_kpi
GROUP BY ALL
