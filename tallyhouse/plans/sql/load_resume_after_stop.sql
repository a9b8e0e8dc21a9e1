SELECT sales_order_date, count(*) AS line_count,
       count(DISTINCT sales_order_line_item_id) AS distinct_lines,
       sum(sale_price)::DECIMAL(29,4) AS total_sales, sum(profit)::DECIMAL(29,4) AS total_profit
FROM second_fact_sales WHERE kind = 'incremental'
GROUP BY ALL
