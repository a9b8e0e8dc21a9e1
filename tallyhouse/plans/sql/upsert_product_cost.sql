WITH stored AS (
    SELECT product_cost_id, country_id, product_id, manufacturing_price, rrp FROM old_product_cost
    WHERE manufacturing_price IS NOT NULL AND rrp IS NOT NULL
      AND (country_id IS NULL OR country_id IN (SELECT country_id FROM old_country))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM old_product))
),
merged AS (
    SELECT product_cost_id, s.country_id, s.product_id, n.manufacturing_price, n.rrp,
           'updated' AS action
    FROM now_product_cost n JOIN stored s USING (product_cost_id)
    UNION ALL
    SELECT product_cost_id, country_id, product_id, manufacturing_price, rrp, 'inserted'
    FROM now_product_cost ANTI JOIN stored USING (product_cost_id)
),
accepted AS (
    SELECT * FROM merged
    WHERE manufacturing_price IS NOT NULL AND rrp IS NOT NULL
      AND (country_id IS NULL OR country_id IN (SELECT country_id FROM now_country))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM now_product))
)
SELECT * FROM accepted
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN accepted USING (product_cost_id)
