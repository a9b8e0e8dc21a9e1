WITH weekday AS (
    SELECT year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter,
           dayofweek(d)::INT + 1 AS day_number_of_week, count(*) AS days
    FROM generate_series(DATE '2001-01-01', DATE '2017-12-31', INTERVAL 1 DAY) calendar (d)
    GROUP BY ALL
)
SELECT w.calendar_year, if(calendar_quarter <= 2, 1, 2) AS calendar_semester, calendar_quarter,
       day_number_of_week, count(DISTINCT sales_order_id) AS order_count,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units,
       sum(sale_price)::DECIMAL(29,4) AS total_sales,
       sum(sale_price)::DOUBLE / min(days) AS sales_per_day
FROM now_sale s
JOIN weekday w
  ON w.calendar_year = s.calendar_year AND calendar_quarter = quarter(sales_order_date)
 AND day_number_of_week = dayofweek(sales_order_date) + 1
GROUP BY ALL
