WITH entry AS (
    SELECT calendar_year, sales_order_date, country_id, segment_id, product_id, sales_person_id,
           units_sold, sale_price, profit
    FROM now_sale WHERE sales_order_line_number IS NOT NULL AND profit IS NOT NULL
    UNION ALL BY NAME
    SELECT sales_year AS calendar_year, country_id, segment_id, sales_person_id, kpi FROM now_target
),
shown AS (
    SELECT 'year' AS panel, calendar_year AS member_id, calendar_year::TEXT AS member_name, entry.*
    FROM entry
    UNION ALL
    SELECT 'month', month(sales_order_date), strftime(sales_order_date, '%b'), entry.*
    FROM entry WHERE kpi IS NULL
    UNION ALL
    SELECT 'country', country_id, country_name, entry.*
    FROM entry LEFT JOIN now_country USING (country_id)
    UNION ALL
    SELECT 'segment', segment_id, segment_name, entry.*
    FROM entry LEFT JOIN now_market_segment USING (segment_id)
    UNION ALL
    SELECT 'product', product_id, product_name, entry.*
    FROM entry LEFT JOIN now_product USING (product_id) WHERE kpi IS NULL
    UNION ALL
    SELECT 'sales_person', sales_person_id, full_name, entry.*
    FROM entry LEFT JOIN (
        SELECT sales_person_id,
               concat_ws(' ', trim(first_name, ' '), trim(last_name, ' ')) AS full_name
        FROM now_sales_person
    ) USING (sales_person_id)
),
measure AS (
    SELECT panel, calendar_year, member_id, member_name, count(sale_price) AS line_count,
           coalesce(sum(units_sold), 0)::BIGINT AS total_units,
           coalesce(sum(sale_price), 0)::DECIMAL(29,4) AS total_sales,
           coalesce(sum(profit), 0)::DECIMAL(29,4) AS total_profit,
           sum(kpi)::DECIMAL(29,4) AS total_kpi
    FROM shown GROUP BY ALL
)
SELECT n.*, n.total_profit::DOUBLE / nullif(n.total_sales, 0) AS margin,
       if(n.total_kpi > 0, n.total_sales::DOUBLE / n.total_kpi, NULL) AS attainment,
       if(e.total_sales > 0, n.total_sales::DOUBLE / e.total_sales - 1, NULL) AS growth
FROM measure n
LEFT JOIN measure e
  ON e.panel = n.panel AND e.member_id IS NOT DISTINCT FROM n.member_id
 AND e.calendar_year = n.calendar_year - 1
