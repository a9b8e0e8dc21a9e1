WITH season AS (
    SELECT country_id, calendar_year + 1 AS sales_year, month(sales_order_date) AS month_number,
           (greatest(sum(sale_price), 0) * 10000)::HUGEINT AS weight
    FROM now_sale GROUP BY ALL
),
weighted AS (
    SELECT kpi_id, month_number, (kpi::DECIMAL(29,4) * 10000)::HUGEINT AS amount,
           coalesce(sum(weight) OVER (PARTITION BY kpi_id), 0) AS weights,
           if(weights > 0, weights, 12) AS whole,
           if(weights > 0,
              coalesce(sum(weight) OVER (PARTITION BY kpi_id ORDER BY month_number), 0),
              month_number) AS part
    FROM (SELECT *, unnest(range(1, 13))::INT AS month_number FROM now_target) target
    LEFT JOIN season USING (country_id, sales_year, month_number)
    WHERE sales_year <= 2017
),
phased AS (
    SELECT kpi_id, month_number,
           ((sign(amount) * ((2 * abs(amount) * part + whole) // (2 * whole)))::DECIMAL(23,0)
               * 0.0001)::DECIMAL(19,4) AS kpi_to_date
    FROM weighted
)
SELECT kpi_id, month_number,
       (kpi_to_date - lag(kpi_to_date, 1, 0) OVER (PARTITION BY kpi_id ORDER BY month_number))
           ::DECIMAL(19,4) AS monthly_kpi,
       kpi_to_date
FROM phased
