"""A PySpark sales data warehouse: ETL, data quality checks, reporting, planning and streaming."""
