WITH stored AS (
    SELECT kpi_id, sales_person_id, country_id, segment_id, sales_year, kpi FROM old_target
    WHERE sales_person_id IS NULL
       OR sales_person_id IN (SELECT sales_person_id FROM old_sales_person)
),
accepted AS (
    SELECT kpi_id, sales_person_id, country_id, segment_id, sales_year, kpi FROM now_target
    WHERE sales_year >= 2014
      AND (sales_person_id IS NULL
           OR sales_person_id IN (SELECT sales_person_id FROM now_sales_person))
)
SELECT *, 'inserted' AS action FROM accepted ANTI JOIN stored USING (kpi_id)
UNION ALL
SELECT a.* REPLACE (s.country_id AS country_id, s.segment_id AS segment_id), 'updated'
FROM accepted a JOIN stored s USING (kpi_id)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN accepted USING (kpi_id)
