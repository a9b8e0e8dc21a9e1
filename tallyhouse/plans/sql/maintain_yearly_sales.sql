WITH batch AS (
    SELECT batch_no AS upto, lead(batch_no) OVER (ORDER BY batch_no) AS following_batch
    FROM (
        SELECT batch_no FROM sales_order_line_item UNION SELECT batch_no FROM sales_order
        UNION SELECT batch_no FROM sales_region UNION SELECT batch_no FROM src_region
    )
),
summary AS (
    SELECT upto, year(sales_order_date)::INT AS calendar_year, country_id, segment_id,
           count(*) AS lines, sum(sale_price) AS amount
    FROM (
        SELECT DISTINCT ON (upto, sales_order_line_item_id) upto, v.*
        FROM batch JOIN sales_order_line_item v ON batch_no <= upto ORDER BY batch_no DESC
    )
    JOIN (
        SELECT DISTINCT ON (upto, sales_order_id) upto, v.*
        FROM batch JOIN sales_order v ON batch_no <= upto ORDER BY batch_no DESC
    ) USING (upto, sales_order_id)
    LEFT JOIN (
        SELECT DISTINCT ON (upto, sales_region_id) upto, v.*
        FROM batch JOIN sales_region v ON batch_no <= upto ORDER BY batch_no DESC
    ) USING (upto, sales_region_id)
    LEFT JOIN (
        SELECT DISTINCT ON (upto, region_id) upto, v.*
        FROM batch JOIN src_region v ON batch_no <= upto ORDER BY batch_no DESC
    ) USING (upto, region_id)
    WHERE sale_price IS NOT NULL AND calendar_year BETWEEN 2001 AND 2017
    GROUP BY ALL
),
both_states AS (
    SELECT upto AS batch_no, calendar_year, country_id, segment_id, lines, amount,
           0 AS old_lines, 0 AS old_amount
    FROM summary
    UNION ALL
    SELECT following_batch, calendar_year, country_id, segment_id, 0, 0, lines, amount
    FROM summary JOIN batch USING (upto) WHERE following_batch IS NOT NULL
)
SELECT batch_no, calendar_year, country_id, segment_id, sum(lines)::BIGINT AS line_count,
       sum(amount)::DECIMAL(29,4) AS total_sales,
       (sum(amount) - sum(old_amount))::DECIMAL(29,4) AS sales_difference
FROM both_states
GROUP BY ALL
HAVING sum(lines) <> sum(old_lines) OR sum(amount) <> sum(old_amount)
