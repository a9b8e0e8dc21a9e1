WITH sold AS (
    SELECT sales_person_id, calendar_year, sum(sale_price) AS amount FROM now_sale GROUP BY ALL
),
goal AS (
    SELECT sales_person_id, sales_year::INT AS calendar_year, sum(kpi) AS target
    FROM now_target WHERE sales_year <= 2017 GROUP BY ALL
),
compared AS (
    SELECT sales_person_id, calendar_year, coalesce(amount, 0)::DECIMAL(29,4) AS total_sales,
           target::DECIMAL(29,4) AS total_kpi,
           if(target > 0, total_sales - target, NULL)::DECIMAL(29,4) AS sales_minus_kpi,
           if(target > 0, total_sales::DOUBLE / target, NULL) AS attainment
    FROM sold FULL JOIN goal USING (sales_person_id, calendar_year)
    WHERE sales_person_id IS NOT NULL
)
SELECT *, if(sales_minus_kpi IS NULL, NULL, rank() OVER best_first) AS year_rank
FROM compared
WINDOW best_first AS (PARTITION BY calendar_year ORDER BY sales_minus_kpi DESC NULLS LAST)
