WITH staged AS (
    SELECT l.batch_no, l.sales_order_line_item_id, l.sale_price,
           year(o.sales_order_date) > 2017 OR l.sales_order_line_number IS NULL
           OR l.units_sold IS NULL OR l.sale_price IS NULL OR c.manufacturing_price IS NULL
           OR l.product_id NOT IN (SELECT product_id FROM now_product)
           OR (l.promotion_id IS NOT NULL
               AND l.promotion_id NOT IN (SELECT promotion_id FROM now_promotion))
           OR (o.sales_person_id IS NOT NULL
               AND o.sales_person_id NOT IN (SELECT sales_person_id FROM now_sales_person)) AS bad
    FROM (SELECT DISTINCT * FROM sales_order_line_item) l
    JOIN now_sales_order o USING (sales_order_id)
    LEFT JOIN now_market m USING (sales_region_id)
    LEFT JOIN now_cost c ON c.product_id = l.product_id AND c.country_id = m.country_id
    WHERE year(o.sales_order_date) >= 2001
),
verdict AS (
    SELECT batch_no, count(sales_order_line_item_id) AS staged_lines,
           count(*) FILTER (bad) AS bad_lines, bad_lines = 0 AS applied
    FROM (SELECT DISTINCT batch_no FROM sales_order_line_item) LEFT JOIN staged USING (batch_no)
    GROUP BY batch_no
),
fact AS (
    SELECT v.batch_no, arg_max(s.sale_price, s.batch_no) AS sale_price
    FROM verdict v JOIN staged s ON s.batch_no <= v.batch_no
    WHERE s.batch_no IN (SELECT batch_no FROM verdict WHERE applied)
    GROUP BY v.batch_no, s.sales_order_line_item_id
)
SELECT verdict.*, count(sale_price) AS fact_lines,
       coalesce(sum(sale_price), 0)::DECIMAL(29,4) AS fact_sales
FROM verdict LEFT JOIN fact USING (batch_no)
GROUP BY ALL
