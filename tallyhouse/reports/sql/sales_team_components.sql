WITH RECURSIVE link AS (
    SELECT DISTINCT o.sales_person_id AS a, r.sales_person_id AS b
    FROM now_sales_order o JOIN now_sales_region r USING (sales_region_id)
    WHERE a IN (SELECT sales_person_id FROM sales_person)
      AND b IN (SELECT sales_person_id FROM sales_person)
),
reach (sales_person_id, mate) AS (
    SELECT sales_person_id, sales_person_id FROM now_sales_person
    UNION
    SELECT sales_person_id, b FROM reach JOIN (FROM link UNION SELECT b, a FROM link) ON a = mate
)
SELECT sales_person_id, min(mate) AS team_id, count(*) AS team_size FROM reach GROUP BY ALL
