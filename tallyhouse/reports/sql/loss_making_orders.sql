SELECT sales_order_id, sales_order_date, sales_person_id, count(*) AS line_count,
       sum(sale_price)::DECIMAL(29,4) AS total_sales, sum(profit)::DECIMAL(29,4) AS total_profit,
       first(sales_order_line_item_id ORDER BY profit, sales_order_line_item_id) AS worst_line_id
FROM now_line WHERE calendar_year BETWEEN 2001 AND 2017
GROUP BY ALL
HAVING bool_and(profit IS NOT NULL) AND sum(profit) < 0
