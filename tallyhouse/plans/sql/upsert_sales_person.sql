SELECT *, if(sales_person_id IN (FROM old_dim_person), 'updated', 'inserted') AS action
FROM now_sales_person WHERE sales_person_id IN (FROM now_dim_person)
UNION ALL
SELECT *, 'kept' FROM old_sales_person
WHERE sales_person_id IN (FROM old_dim_person EXCEPT FROM now_dim_person)
