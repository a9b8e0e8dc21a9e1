-- The sales fact of the full extract after each kind of second load.
rebuilt_promotion AS (
    SELECT promotion_id FROM now_promotion
    WHERE coalesce(promotion_year >= 2014, true)
      AND (product_id IS NULL OR product_id IN (FROM old_dim_product))
),
second_accepted AS (
    SELECT kind, a.* EXCLUDE (delivery)
    FROM old_acceptable a, unnest(['incremental', 'rebuild', 'backfill']) kinds (kind)
    WHERE delivery = 'now'
      AND sales_order_date >= if(
          kind = 'backfill',
          DATE '2014-01-01',
          (SELECT coalesce(max(sales_order_date), DATE '2001-01-01') FROM old_fact_sales)
      )
      AND (promotion_id IS NULL OR promotion_id IN (FROM old_dim_promotion)
           OR (kind <> 'incremental' AND promotion_id IN (FROM rebuilt_promotion)))
),
second_fact_sales AS (
    SELECT a.* REPLACE (
        if(f.profit IS NULL, a.country_id, f.country_id) AS country_id,
        if(f.profit IS NULL, a.segment_id, f.segment_id) AS segment_id,
        if(f.profit IS NULL, a.sales_order_id, f.sales_order_id) AS sales_order_id
    )
    FROM second_accepted a LEFT JOIN old_fact_sales f USING (sales_order_line_item_id)
    UNION ALL
    SELECT *
    FROM (SELECT unnest(['incremental', 'rebuild', 'backfill']) AS kind, * FROM old_fact_sales)
    ANTI JOIN second_accepted USING (kind, sales_order_line_item_id)
)
