SELECT country_id, segment_id, count(DISTINCT a.sales_region_id) AS assignments,
       count(DISTINCT a.sales_person_id) AS people,
       count(*) FILTER (sales_order_id IS NULL) AS idle_assignments,
       count(sales_order_id) AS order_count,
       count(*) FILTER (o.sales_person_id <> a.sales_person_id) AS covered_orders
FROM now_sales_region a
LEFT JOIN now_src_region USING (region_id)
LEFT JOIN now_sales_order o
  ON o.sales_region_id = a.sales_region_id AND year(sales_order_date) = 2016
GROUP BY ALL
