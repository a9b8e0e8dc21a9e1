WITH measure (table_name, row_id, cells) AS (
    SELECT 'sales_order_line_item', sales_order_line_item_id, MAP {'product_id': product_id}
    FROM now_sales_order_line_item
    UNION ALL
    SELECT 'sales_order', sales_order_id, MAP {'sales_order_number': length(sales_order_number)}
    FROM now_sales_order
    UNION ALL
    SELECT 'sales_region', sales_region_id, MAP {'region_id': region_id} FROM now_sales_region
    UNION ALL
    SELECT 'src_region', region_id,
           MAP {'region_id': region_id, 'country_id': country_id, 'segment_id': segment_id}
    FROM now_src_region
    UNION ALL
    SELECT 'product_cost', product_cost_id, MAP {'product_id': product_id, 'country_id': country_id}
    FROM now_product_cost
    UNION ALL
    SELECT 'promotion', promotion_id, MAP {'product_id': product_id} FROM now_promotion
    UNION ALL
    SELECT 'sales_person', sales_person_id,
           MAP {'first_name': length(first_name), 'last_name': length(last_name),
                'gender': length(gender)}
    FROM now_sales_person
    UNION ALL
    SELECT 'product', product_id,
           MAP {'product_id': product_id, 'product_name': length(product_name)}
    FROM now_product
    UNION ALL
    SELECT 'country', country_id,
           MAP {'country_id': country_id, 'country_name': length(country_name)}
    FROM now_country
    UNION ALL
    SELECT 'market_segment', segment_id,
           MAP {'segment_id': segment_id, 'segment_name': length(segment_name)}
    FROM now_market_segment
)
SELECT *
FROM (
    SELECT table_name, row_id, unnest(map_keys(cells)) AS column_name,
           unnest(map_values(cells)) AS measured
    FROM measure
)
WHERE measured < 0 OR measured > CASE
    WHEN column_name IN ('first_name', 'last_name') THEN 32
    WHEN column_name IN ('country_name', 'segment_name') THEN 28
    WHEN column_name = 'sales_order_number' THEN 24
    WHEN column_name = 'product_name' THEN 12
    WHEN column_name = 'gender' THEN 10
    ELSE 255 END
