WITH stored AS (
    SELECT sales_region_id, country_id, segment_id, sales_person_id
    FROM old_sales_region LEFT JOIN old_src_region USING (region_id)
    WHERE (country_id IS NULL OR country_id IN (SELECT country_id FROM old_country))
      AND (segment_id IS NULL OR segment_id IN (SELECT segment_id FROM old_market_segment))
      AND (sales_person_id IS NULL
           OR sales_person_id IN (SELECT sales_person_id FROM old_sales_person))
),
merged AS (
    SELECT sales_region_id, country_id, segment_id, n.sales_person_id, 'updated' AS action
    FROM now_sales_region n JOIN stored USING (sales_region_id)
    UNION ALL
    SELECT sales_region_id, country_id, segment_id, sales_person_id, 'inserted'
    FROM now_sales_region LEFT JOIN now_src_region USING (region_id)
    ANTI JOIN stored USING (sales_region_id)
),
accepted AS (
    SELECT * FROM merged
    WHERE (country_id IS NULL OR country_id IN (SELECT country_id FROM now_country))
      AND (segment_id IS NULL OR segment_id IN (SELECT segment_id FROM now_market_segment))
      AND (sales_person_id IS NULL
           OR sales_person_id IN (SELECT sales_person_id FROM now_sales_person))
)
SELECT * FROM accepted
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN accepted USING (sales_region_id)
