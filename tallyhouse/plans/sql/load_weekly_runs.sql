WITH RECURSIVE
run AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS step
    FROM (SELECT batch_no FROM sales_order UNION SELECT batch_no FROM sales_order_line_item)
    WHERE batch_no > 1
),
offered AS (
    SELECT l.step, l.sales_order_line_item_id AS id, o.sales_order_date AS day, l.sale_price,
           (l.sale_price - l.units_sold * c.manufacturing_price)::DECIMAL(19,4) AS profit,
           profit IS NOT NULL AND l.sales_order_line_number IS NOT NULL
           AND strftime(o.sales_order_date, '%Y%m%d')::INT IN (SELECT date_id FROM loaded_day)
           AND (o.sales_person_id IS NULL OR o.sales_person_id IN (FROM old_dim_person))
           AND (l.promotion_id IS NULL OR l.promotion_id IN (FROM old_dim_promotion)) AS accepted
    FROM (
        SELECT DISTINCT ON (step, sales_order_line_item_id) step, v.*
        FROM run JOIN sales_order_line_item v ON v.batch_no <= run.batch_no ORDER BY v.batch_no DESC
    ) l
    JOIN (
        SELECT DISTINCT ON (step, sales_order_id) step, v.*
        FROM run JOIN sales_order v ON v.batch_no <= run.batch_no ORDER BY v.batch_no DESC
    ) o USING (step, sales_order_id)
    LEFT JOIN old_fact_region r USING (sales_region_id)
    LEFT JOIN (FROM old_fact_cost QUALIFY count(*) OVER (PARTITION BY product_id, country_id) = 1) c
      ON c.product_id = l.product_id AND c.country_id = r.country_id
),
-- The fact after each step, with one row without an id that holds the earliest start date.
fact (step, id, day, sale_price, profit) AS (
    (
        SELECT 0::BIGINT, sales_order_line_item_id, sales_order_date, sale_price, profit
        FROM old_fact_sales
        UNION ALL
        SELECT 0, NULL, DATE '2001-01-01', 0, 0
    )
    UNION ALL
    SELECT step, id, day, sale_price, profit
    FROM (
        SELECT step + 1 AS step, id, day, sale_price, profit, false AS staged FROM fact
        UNION ALL
        SELECT step, id, day, sale_price, profit, true
        FROM offered
        JOIN (SELECT step + 1 AS step, max(day) AS start_date FROM fact GROUP BY ALL) USING (step)
        WHERE accepted AND day >= start_date
    )
    WHERE step IN (SELECT step FROM run)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY staged DESC) = 1
),
totals AS (
    SELECT step, max(day) AS last_day, count(id) AS fact_lines,
           sum(sale_price)::DECIMAL(29,4) AS fact_sales, sum(profit)::DECIMAL(29,4) AS fact_profit
    FROM fact GROUP BY ALL
)
SELECT run.batch_no, earlier.last_day AS start_date, count(o.id) AS staged_lines,
       count(*) FILTER (NOT o.accepted) AS rejected_lines,
       count(*) FILTER (o.accepted AND known.id IS NULL) AS inserted_lines,
       count(*) FILTER (o.accepted AND known.id IS NOT NULL) AS updated_lines,
       later.fact_lines, later.fact_sales, later.fact_profit
FROM run
JOIN totals earlier ON earlier.step = run.step - 1
JOIN totals later ON later.step = run.step
LEFT JOIN offered o ON o.step = run.step AND o.day >= earlier.last_day
LEFT JOIN fact known ON known.step = run.step - 1 AND known.id = o.id
GROUP BY ALL
