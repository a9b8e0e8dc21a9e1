-- The warehouse after a first load.
{state}_candidate AS (
    SELECT *, lower(rtrim(member_name, ' ')) AS normal_name
    FROM (
        SELECT 'country', * FROM {state}_country WHERE length(country_name) <= 28
        UNION ALL
        SELECT 'market_segment', * FROM {state}_market_segment WHERE length(segment_name) <= 28
        UNION ALL
        SELECT 'product', * FROM {state}_product WHERE length(product_name) <= 12
    ) members (table_name, member_id, member_name)
),
{state}_member AS (
    SELECT * FROM {state}_candidate
    QUALIFY member_id = min(member_id) OVER (PARTITION BY table_name, normal_name)
),
{state}_dim_country AS (SELECT member_id FROM {state}_member WHERE table_name = 'country'),
{state}_dim_segment AS (SELECT member_id FROM {state}_member WHERE table_name = 'market_segment'),
{state}_dim_product AS (SELECT member_id FROM {state}_member WHERE table_name = 'product'),
{state}_dim_person AS (
    SELECT sales_person_id FROM {state}_sales_person
    WHERE length(first_name) <= 32 AND length(last_name) <= 32 AND coalesce(length(gender), 0) <= 10
),
{state}_dim_promotion AS (
    SELECT promotion_id FROM {state}_promotion
    WHERE coalesce(promotion_year >= 2001, true)
      AND (product_id IS NULL OR product_id IN (FROM {state}_dim_product))
),
{state}_fact_cost AS (
    SELECT * FROM {state}_product_cost
    WHERE manufacturing_price IS NOT NULL AND rrp IS NOT NULL
      AND (product_id IS NULL OR product_id IN (FROM {state}_dim_product))
      AND (country_id IS NULL OR country_id IN (FROM {state}_dim_country))
),
{state}_fact_region AS (
    SELECT sales_region_id, country_id, segment_id, sales_person_id
    FROM {state}_sales_region LEFT JOIN {state}_src_region USING (region_id)
    WHERE (country_id IS NULL OR country_id IN (FROM {state}_dim_country))
      AND (segment_id IS NULL OR segment_id IN (FROM {state}_dim_segment))
      AND (sales_person_id IS NULL OR sales_person_id IN (FROM {state}_dim_person))
),
-- The lines of either state that this warehouse accepts, whatever their promotion and day.
{state}_sound AS (
    SELECT l.delivery, l.sales_order_line_item_id, l.date_order_id, l.sales_order_date,
           r.country_id, r.segment_id, l.sales_person_id, l.product_id, c.product_cost_id,
           l.promotion_id, l.sales_order_id, l.sales_order_line_number, l.units_sold, l.sale_price,
           (l.sale_price - l.units_sold * c.manufacturing_price)::DECIMAL(19,4) AS profit
    FROM (SELECT 'old' AS delivery, * FROM old_line UNION ALL SELECT 'now', * FROM now_line) l
    JOIN {state}_fact_region r ON r.sales_region_id = l.sales_region_id
    JOIN (FROM {state}_fact_cost QUALIFY count(*) OVER (PARTITION BY product_id, country_id) = 1) c
      ON c.product_id = l.product_id AND c.country_id = r.country_id
    WHERE l.calendar_year >= 2001
      AND (l.sales_person_id IS NULL OR l.sales_person_id IN (FROM {state}_dim_person))
      AND l.sales_order_line_number IS NOT NULL
      AND l.units_sold IS NOT NULL AND l.sale_price IS NOT NULL
),
{state}_acceptable AS (FROM {state}_sound WHERE date_order_id IN (SELECT date_id FROM loaded_day)),
{state}_fact_sales AS (
    SELECT * EXCLUDE (delivery) FROM {state}_acceptable
    WHERE delivery = '{state}'
      AND (promotion_id IS NULL OR promotion_id IN (FROM {state}_dim_promotion))
)
