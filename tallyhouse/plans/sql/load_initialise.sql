SELECT * FROM now_fact_sales
