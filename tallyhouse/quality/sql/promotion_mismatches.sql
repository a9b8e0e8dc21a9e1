SELECT promotion_id, count(*) FILTER (s.product_id <> p.product_id) AS wrong_product_lines,
       count(*) FILTER (calendar_year <> promotion_year) AS wrong_year_lines,
       count(*) AS wrong_lines, sum(sale_price)::DECIMAL(29,4) AS wrong_sales
FROM now_sale s JOIN now_promotion p USING (promotion_id)
WHERE s.product_id <> p.product_id OR calendar_year <> promotion_year
GROUP BY ALL
