SELECT * FROM now_sales_kpi WHERE sales_year >= 2014
