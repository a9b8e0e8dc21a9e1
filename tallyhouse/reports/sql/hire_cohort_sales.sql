WITH person AS (
    SELECT sales_person_id, hire_date, year(hire_date)::INT AS hire_year,
           count(*) OVER (PARTITION BY hire_year) AS cohort_size
    FROM now_sales_person
)
SELECT hire_year,
       calendar_year - hire_year
           - (strftime(sales_order_date, '%m%d') < strftime(hire_date, '%m%d'))::INT
           AS service_years,
       cohort_size, count(DISTINCT sales_person_id) AS active_people,
       sum(sale_price)::DECIMAL(29,4) AS total_sales,
       sum(sale_price)::DOUBLE / count(DISTINCT sales_person_id) AS sales_per_person
FROM now_sale JOIN person USING (sales_person_id)
WHERE hire_date <= sales_order_date
GROUP BY ALL
