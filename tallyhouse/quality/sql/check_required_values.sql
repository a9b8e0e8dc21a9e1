WITH cell (row_id, cells) AS (
    SELECT sales_order_line_item_id,
           MAP {'sales_order_id': sales_order_id IS NULL,
                'sales_order_line_number': sales_order_line_number IS NULL,
                'units_sold': units_sold IS NULL, 'sale_price': sale_price IS NULL}
    FROM now_sales_order_line_item
    UNION ALL
    SELECT sales_order_id, MAP {'sales_order_date': sales_order_date IS NULL} FROM now_sales_order
    UNION ALL
    SELECT kpi_id, MAP {'sales_year': sales_year IS NULL, 'kpi': kpi IS NULL} FROM now_sales_kpi
    UNION ALL
    SELECT product_cost_id,
           MAP {'manufacturing_price': manufacturing_price IS NULL, 'rrp': rrp IS NULL}
    FROM now_product_cost
    UNION ALL
    SELECT sales_person_id, MAP {'first_name': first_name IS NULL, 'last_name': last_name IS NULL}
    FROM now_sales_person
    UNION ALL SELECT product_id, MAP {'product_name': product_name IS NULL} FROM now_product
    UNION ALL SELECT country_id, MAP {'country_name': country_name IS NULL} FROM now_country
    UNION ALL SELECT segment_id, MAP {'segment_name': segment_name IS NULL} FROM now_market_segment
),
required (table_name, column_names) AS (
    VALUES ('sales_order_line_item',
            ['sales_order_id', 'sales_order_line_number', 'units_sold', 'sale_price']),
           ('sales_order', ['sales_order_date']), ('sales_kpi', ['sales_year', 'kpi']),
           ('product_cost', ['manufacturing_price', 'rrp']),
           ('sales_person', ['first_name', 'last_name']), ('product', ['product_name']),
           ('country', ['country_name']), ('market_segment', ['segment_name'])
)
SELECT table_name, column_name, count(row_id) AS checked_rows,
       count(*) FILTER (missing) AS null_rows, min(row_id) FILTER (missing) AS first_id
FROM (SELECT table_name, unnest(column_names) AS column_name FROM required)
LEFT JOIN (
    SELECT row_id, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS missing
    FROM cell
) USING (column_name)
GROUP BY ALL
