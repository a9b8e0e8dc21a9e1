SELECT product_id, country_id,
       CASE WHEN found IS NULL THEN 'no_cost' WHEN found > 1 THEN 'several_costs'
            ELSE 'no_cost_price' END AS problem,
       coalesce(found, 0) AS cost_rows, count(*) AS line_count,
       sum(sale_price)::DECIMAL(29,4) AS total_sales,
       min(sales_order_date) AS first_date, max(sales_order_date) AS last_date
FROM now_sale
LEFT JOIN (SELECT product_id, country_id, count(*) AS found FROM now_product_cost GROUP BY ALL)
    USING (product_id, country_id)
WHERE product_id IS NOT NULL AND country_id IS NOT NULL AND manufacturing_price IS NULL
GROUP BY ALL
