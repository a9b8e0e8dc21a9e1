SELECT * EXCLUDE (sales_order_number),
       (median(sales_order_date) OVER (PARTITION BY batch_no))::DATE AS usual_date,
       (sales_order_date - usual_date)::INT AS days_ahead
FROM (SELECT DISTINCT ON (sales_order_id) * FROM sales_order ORDER BY batch_no)
WHERE batch_no > 1 AND sales_order_date IS NOT NULL
QUALIFY days_ahead > 14
