WITH change AS (
    SELECT *
    FROM (
        SELECT DISTINCT *, (first_name, last_name, gender, hire_date, day_of_birth, days_of_leave,
                            days_of_sick_leave) AS attributes
        FROM sales_person
    )
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY sales_person_id ORDER BY batch_no)
)
SELECT * EXCLUDE (batch_no, attributes), (row_number() OVER history)::INT AS version_no,
       batch_no AS from_batch, lead(batch_no) OVER history AS to_batch,
       lead(batch_no) OVER history IS NULL AS is_current
FROM change
WINDOW history AS (PARTITION BY sales_person_id ORDER BY batch_no)
