WITH delivered (table_name, row_id, batch_no, variant) AS (
    SELECT 'country', country_id, batch_no, [country_name] FROM country
    UNION ALL SELECT 'market_segment', segment_id, batch_no, [segment_name] FROM market_segment
    UNION ALL SELECT 'product', product_id, batch_no, [product_name] FROM product
    UNION ALL
    SELECT 'sales_person', sales_person_id, batch_no,
           [first_name, last_name, gender, hire_date::TEXT, day_of_birth::TEXT,
            days_of_leave::TEXT, days_of_sick_leave::TEXT]
    FROM sales_person
    UNION ALL
    SELECT 'src_region', region_id, batch_no, [country_id, segment_id]::TEXT[] FROM src_region
    UNION ALL
    SELECT 'sales_region', sales_region_id, batch_no, [region_id, sales_person_id]::TEXT[]
    FROM sales_region
    UNION ALL
    SELECT 'product_cost', product_cost_id, batch_no,
           [product_id, country_id, manufacturing_price, rrp]::TEXT[]
    FROM product_cost
    UNION ALL
    SELECT 'promotion', promotion_id, batch_no,
           [product_id::TEXT, promotion_year::TEXT, discount::TEXT]
    FROM promotion
    UNION ALL
    SELECT 'sales_kpi', kpi_id, batch_no,
           [sales_person_id, sales_region_id, sales_year, kpi]::TEXT[]
    FROM sales_kpi
    UNION ALL
    SELECT 'sales_order', sales_order_id, batch_no,
           [sales_order_number, sales_order_date::TEXT, sales_person_id::TEXT,
            sales_region_id::TEXT]
    FROM sales_order
    UNION ALL
    SELECT 'sales_order_line_item', sales_order_line_item_id, batch_no,
           [sales_order_id, sales_order_line_number, promotion_id, product_id, units_sold,
            sale_price]::TEXT[]
    FROM sales_order_line_item
)
SELECT table_name, row_id, count(*) AS row_count, count(DISTINCT batch_no) AS batch_count,
       count(DISTINCT variant) AS variant_count
FROM delivered GROUP BY ALL HAVING count(*) > 1
