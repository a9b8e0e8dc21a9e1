WITH standing AS (
    SELECT sales_person_id, year(sales_order_date) AS sales_year, upto,
           sum(sale_price)::DECIMAL(29,4) AS total_sales
    FROM (
        SELECT DISTINCT ON (upto, sales_order_line_item_id) upto, v.*
        FROM (SELECT DISTINCT batch_no AS upto FROM sales_order_line_item)
        JOIN sales_order_line_item v ON batch_no <= upto
        ORDER BY batch_no DESC
    )
    JOIN now_sales_order USING (sales_order_id)
    GROUP BY ALL
),
goal AS (
    SELECT sales_person_id, sales_year, sum(kpi)::DECIMAL(29,4) AS total_kpi
    FROM now_target WHERE sales_year <= 2017 GROUP BY ALL
)
SELECT sales_person_id, goal.sales_year, upto AS batch_no, total_sales, total_kpi
FROM goal JOIN standing USING (sales_person_id, sales_year)
WHERE total_kpi > 0 AND total_sales >= total_kpi
QUALIFY upto = min(upto) OVER (PARTITION BY sales_person_id, goal.sales_year)
