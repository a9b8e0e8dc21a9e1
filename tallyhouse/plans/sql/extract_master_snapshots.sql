SELECT table_name, row_id, array_to_string([coalesce(x, '') FOR x IN cells], '|') AS row_text
FROM (
    SELECT 'sales_person', sales_person_id,
           [first_name, last_name, gender, hire_date::TEXT, day_of_birth::TEXT,
            days_of_leave::TEXT, days_of_sick_leave::TEXT]
    FROM now_sales_person
    UNION ALL
    SELECT 'src_region', region_id, [country_id::TEXT, segment_id::TEXT] FROM now_src_region
    UNION ALL
    SELECT 'sales_region', sales_region_id, [region_id::TEXT, sales_person_id::TEXT]
    FROM now_sales_region
    UNION ALL
    SELECT 'product_cost', product_cost_id,
           [product_id::TEXT, country_id::TEXT, manufacturing_price::TEXT, rrp::TEXT]
    FROM now_product_cost
) staged (table_name, row_id, cells)
