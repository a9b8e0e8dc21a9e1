WITH person AS (FROM old_dim_person UNION FROM now_dim_person)
SELECT 'sales_person' AS table_name, n.sales_person_id AS row_id,
       CASE WHEN n.sales_person_id NOT IN (FROM now_dim_person) THEN 'rejected'
            WHEN n.sales_person_id NOT IN (FROM old_dim_person) THEN 'inserted'
            WHEN n IS DISTINCT FROM o THEN 'changed'
            ELSE 'unchanged' END AS outcome
FROM now_sales_person n LEFT JOIN old_sales_person o ON o.sales_person_id = n.sales_person_id
UNION ALL
SELECT 'sales_region', n.sales_region_id,
       CASE WHEN n.sales_person_id IS NOT NULL AND n.sales_person_id NOT IN (FROM person)
                THEN 'rejected'
            WHEN o.sales_region_id IS NOT NULL THEN
                if(n.sales_person_id IS DISTINCT FROM o.sales_person_id, 'changed', 'unchanged')
            WHEN (g.country_id IS NULL OR g.country_id IN (FROM old_dim_country))
             AND (g.segment_id IS NULL OR g.segment_id IN (FROM old_dim_segment)) THEN 'inserted'
            ELSE 'rejected' END
FROM now_sales_region n
LEFT JOIN now_src_region g USING (region_id)
LEFT JOIN old_fact_region o ON o.sales_region_id = n.sales_region_id
UNION ALL
SELECT 'product_cost', n.product_cost_id,
       CASE WHEN n.manufacturing_price IS NULL OR n.rrp IS NULL THEN 'rejected'
            WHEN n.manufacturing_price = o.manufacturing_price AND n.rrp = o.rrp THEN 'unchanged'
            WHEN o.product_cost_id IS NOT NULL THEN 'changed'
            WHEN (n.country_id IS NULL OR n.country_id IN (FROM old_dim_country))
             AND (n.product_id IS NULL OR n.product_id IN (FROM old_dim_product)) THEN 'inserted'
            ELSE 'rejected' END
FROM now_product_cost n LEFT JOIN old_fact_cost o ON o.product_cost_id = n.product_cost_id
