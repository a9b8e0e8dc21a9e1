SELECT n.calendar_year, o.country_id AS old_country_id, o.segment_id AS old_segment_id,
       n.country_id AS new_country_id, n.segment_id AS new_segment_id, count(*) AS line_count,
       sum(n.sale_price)::DECIMAL(29,4) AS total_sales
FROM now_sale n JOIN old_sale o USING (sales_order_line_item_id)
WHERE n.country_id IS DISTINCT FROM o.country_id OR n.segment_id IS DISTINCT FROM o.segment_id
GROUP BY ALL
