-- Markets, costs, lines with everything they lead to, sales and targets.
{state}_market AS (
    SELECT sales_region_id, country_id, segment_id
    FROM {state}_sales_region LEFT JOIN {state}_src_region USING (region_id)
),
{state}_cost AS (
    SELECT * FROM {state}_product_cost
    QUALIFY count(*) OVER (PARTITION BY product_id, country_id) = 1
),
{state}_line AS (
    SELECT l.*, o.sales_order_id IS NOT NULL AS has_order, o.sales_order_date, o.sales_person_id,
           year(o.sales_order_date)::INT AS calendar_year,
           strftime(o.sales_order_date, '%Y%m%d')::INT AS date_order_id,
           o.sales_region_id, m.country_id, m.segment_id,
           c.product_cost_id, c.manufacturing_price, c.rrp,
           (l.sale_price - l.units_sold * c.manufacturing_price)::DECIMAL(19,4) AS profit
    FROM {state}_sales_order_line_item l
    LEFT JOIN {state}_sales_order o ON o.sales_order_id = l.sales_order_id
    LEFT JOIN {state}_market m ON m.sales_region_id = o.sales_region_id
    LEFT JOIN {state}_cost c ON c.product_id = l.product_id AND c.country_id = m.country_id
),
{state}_sale AS (
    SELECT * FROM {state}_line WHERE sale_price IS NOT NULL AND calendar_year BETWEEN 2001 AND 2017
),
{state}_target AS (
    SELECT * FROM {state}_sales_kpi LEFT JOIN {state}_market USING (sales_region_id)
    WHERE kpi IS NOT NULL AND sales_year >= 2001
)
