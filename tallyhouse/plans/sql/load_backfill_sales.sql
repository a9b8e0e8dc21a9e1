SELECT * EXCLUDE (kind) FROM second_fact_sales WHERE kind = 'backfill'
