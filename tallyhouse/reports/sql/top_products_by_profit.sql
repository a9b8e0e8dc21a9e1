SELECT calendar_year, country_id,
       row_number() OVER (
           PARTITION BY calendar_year, country_id ORDER BY sum(profit) DESC, product_id
       )::INT AS profit_rank,
       product_id, product_name, sum(sale_price)::DECIMAL(29,4) AS total_sales,
       sum(profit)::DECIMAL(29,4) AS total_profit
FROM now_sale LEFT JOIN now_product USING (product_id)
WHERE profit IS NOT NULL
GROUP BY calendar_year, country_id, product_id, product_name
QUALIFY profit_rank <= 5
