WITH side AS (
    SELECT true AS in_source, sales_order_line_item_id, sales_order_date, product_id, units_sold,
           sale_price
    FROM now_line WHERE calendar_year >= 2001
    UNION ALL
    SELECT false, sales_order_line_item_id, sales_order_date, product_id, units_sold, sale_price
    FROM second_fact_sales WHERE kind = 'incremental'
),
line AS (
    SELECT year(sales_order_date)::INT AS calendar_year, sales_order_line_item_id,
           bool_or(in_source) AS sourced, bool_or(NOT in_source) AS loaded,
           sum(sale_price) FILTER (in_source) AS source_price,
           sum(sale_price) FILTER (NOT in_source) AS fact_price,
           count(DISTINCT (sales_order_date, product_id, units_sold, sale_price)) AS variants
    FROM side GROUP BY ALL
)
SELECT calendar_year, count(*) FILTER (sourced) AS source_lines,
       count(*) FILTER (loaded) AS fact_lines,
       coalesce(sum(source_price), 0)::DECIMAL(29,4) AS source_sales,
       coalesce(sum(fact_price), 0)::DECIMAL(29,4) AS fact_sales,
       count(*) FILTER (NOT loaded) AS missing_lines, count(*) FILTER (NOT sourced) AS extra_lines,
       count(*) FILTER (variants > 1) AS differing_lines
FROM line GROUP BY ALL
