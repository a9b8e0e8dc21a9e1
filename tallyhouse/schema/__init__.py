"""Source and warehouse table definitions used by all loads and data quality checks."""
