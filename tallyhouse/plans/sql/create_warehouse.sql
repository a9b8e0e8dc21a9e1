SELECT phase, table_name, column_count,
       if(phase = 'kept' AND table_name = 'stage_sales_order',
          (SELECT count(*) FROM now_sales_order), 0) AS row_count
FROM (
    SELECT unnest(['kept', 'reset']) AS phase, *
    FROM (
        VALUES ('stage_sales_person', 8), ('stage_region', 3), ('stage_sales_region', 3),
               ('stage_product_cost', 5), ('stage_promotion', 4), ('stage_kpi', 5),
               ('stage_sales_order', 5), ('stage_sales_order_line_item', 7),
               ('dim_date', 17), ('dim_country', 2), ('dim_segment', 2), ('dim_product', 2),
               ('dim_sales_person', 8), ('dim_promotion', 4),
               ('fact_sales_region', 4), ('fact_kpi', 6), ('fact_product_cost', 5),
               ('fact_sales', 14)
    ) declared (table_name, column_count)
)
