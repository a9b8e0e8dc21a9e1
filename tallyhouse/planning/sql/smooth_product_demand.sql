WITH RECURSIVE sold AS (
    SELECT product_id, country_id, date_trunc('month', sales_order_date)::DATE AS month_start,
           sum(units_sold)::BIGINT AS total_units
    FROM now_line
    WHERE units_sold > 0 AND calendar_year BETWEEN 2001 AND 2016
      AND product_id IS NOT NULL AND country_id IS NOT NULL
    GROUP BY ALL
),
smoothed AS (
    SELECT *, total_units::DOUBLE AS demand_level FROM sold
    QUALIFY month_start = min(month_start) OVER (PARTITION BY product_id, country_id)
    UNION ALL
    SELECT product_id, country_id, month_start, coalesce(sold.total_units, 0),
           0.2 * coalesce(sold.total_units, 0) + 0.8 * demand_level
    FROM (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM smoothed)
    LEFT JOIN sold USING (product_id, country_id, month_start)
    WHERE year(month_start) <= 2016
)
SELECT * FROM smoothed
