WITH this_year AS (
    SELECT calendar_year, country_id, product_id, sum(sale_price)::DECIMAL(24,4) AS s,
           sum(units_sold)::INT AS u
    FROM now_sale WHERE units_sold > 0 AND product_id IS NOT NULL AND country_id IS NOT NULL
    GROUP BY ALL
),
last_year AS (
    SELECT calendar_year + 1 AS calendar_year, country_id, product_id, s AS s0, u AS u0
    FROM this_year
)
SELECT calendar_year, country_id, product_id,
       (coalesce(s, 0) - coalesce(s0, 0))::DECIMAL(29,4) AS sales_difference,
       if(u > 0 AND u0 > 0, ((u - u0) * s0)::DOUBLE / u0, sales_difference::DOUBLE)
           AS volume_effect,
       if(u > 0 AND u0 > 0, (s * u0 - s0 * u)::DOUBLE / u0, 0) AS price_effect
FROM this_year FULL JOIN last_year USING (calendar_year, country_id, product_id)
WHERE calendar_year BETWEEN 2002 AND 2017
