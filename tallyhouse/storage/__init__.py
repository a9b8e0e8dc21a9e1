"""Warehouse tables stored as Parquet directories on any file system that Spark can access."""
