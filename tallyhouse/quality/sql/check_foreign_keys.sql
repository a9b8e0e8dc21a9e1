WITH child (table_name, row_id, cells) AS (
    SELECT 'sales_order_line_item', sales_order_line_item_id,
           MAP {'sales_order_id': sales_order_id, 'promotion_id': promotion_id,
                'product_id': product_id}
    FROM now_sales_order_line_item
    UNION ALL
    SELECT 'sales_order', sales_order_id,
           MAP {'sales_person_id': sales_person_id, 'sales_region_id': sales_region_id}
    FROM now_sales_order
    UNION ALL
    SELECT 'sales_kpi', kpi_id,
           MAP {'sales_person_id': sales_person_id, 'sales_region_id': sales_region_id}
    FROM now_sales_kpi
    UNION ALL
    SELECT 'sales_region', sales_region_id,
           MAP {'region_id': region_id, 'sales_person_id': sales_person_id}
    FROM now_sales_region
    UNION ALL
    SELECT 'src_region', region_id, MAP {'country_id': country_id, 'segment_id': segment_id}
    FROM now_src_region
    UNION ALL
    SELECT 'product_cost', product_cost_id, MAP {'product_id': product_id, 'country_id': country_id}
    FROM now_product_cost
    UNION ALL
    SELECT 'promotion', promotion_id, MAP {'product_id': product_id} FROM now_promotion
),
parent (column_name, missing_value) AS (
    SELECT 'sales_order_id', sales_order_id FROM sales_order
    UNION SELECT 'promotion_id', promotion_id FROM promotion
    UNION SELECT 'product_id', product_id FROM product
    UNION SELECT 'sales_person_id', sales_person_id FROM sales_person
    UNION SELECT 'sales_region_id', sales_region_id FROM sales_region
    UNION SELECT 'region_id', region_id FROM src_region
    UNION SELECT 'country_id', country_id FROM country
    UNION SELECT 'segment_id', segment_id FROM market_segment
)
SELECT table_name, column_name, missing_value, count(*) AS row_count, min(row_id) AS first_id
FROM (
    SELECT table_name, row_id, unnest(map_keys(cells)) AS column_name,
           unnest(map_values(cells)) AS missing_value
    FROM child
)
ANTI JOIN parent USING (column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'sales_order', 'sales_order_date', strftime(sales_order_date, '%Y%m%d')::BIGINT, count(*),
       min(sales_order_id)
FROM now_sales_order
ANTI JOIN calendar_csv ON split_part(line_text, ',', 1) = strftime(sales_order_date, '%Y%m%d')
WHERE sales_order_date IS NOT NULL
GROUP BY ALL
