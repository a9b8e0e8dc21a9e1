WITH stored AS (
    SELECT * FROM old_promotion
    WHERE coalesce(promotion_year >= 2001, true)
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM old_product))
),
accepted AS (
    SELECT * FROM now_promotion
    WHERE coalesce(promotion_year >= 2014, true)
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM now_product))
)
SELECT *, if(promotion_id IN (SELECT promotion_id FROM stored), 'updated', 'inserted') AS action
FROM accepted
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN accepted USING (promotion_id)
