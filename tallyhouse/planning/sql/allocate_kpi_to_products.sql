WITH RECURSIVE cell AS (
    SELECT country_id, product_id, target, sum(sale_price)::DECIMAL(29,4) AS base_sales
    FROM now_sale
    JOIN (
        SELECT country_id, sum(kpi)::DOUBLE AS target FROM now_target WHERE sales_year = 2016
        GROUP BY ALL HAVING target > 0
    ) USING (country_id)
    WHERE calendar_year = 2015 AND product_id IS NOT NULL
    GROUP BY ALL HAVING base_sales > 0
),
fit AS (
    SELECT *, 0 AS step, base_sales::DOUBLE AS allocated_kpi,
           (sum(base_sales) OVER (PARTITION BY product_id))::DOUBLE / sum(base_sales) OVER ()
               * (SELECT sum(target) FROM (SELECT DISTINCT country_id, target FROM cell)) AS goal
    FROM cell
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        allocated_kpi * if(
            step % 2 = 0,
            goal / sum(allocated_kpi) OVER (PARTITION BY product_id),
            target / sum(allocated_kpi) OVER (PARTITION BY country_id)
        ) AS allocated_kpi
    )
    FROM fit WHERE step < 40
)
SELECT country_id, product_id, base_sales, allocated_kpi FROM fit WHERE step = 40
