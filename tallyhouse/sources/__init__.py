"""Data sources: Parquet extracts, a relational database, file streams and the calendar file."""

from collections.abc import Iterable
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from tallyhouse.schema.table import Table


class Source(Protocol):
    """Interface for loads to read the current state of the sales system, with one row per id."""

    def require(self, tables: Iterable[Table]) -> None:
        """Fail before a load writes any data if one of the tables cannot be read."""

    def current(self, table: Table) -> DataFrame:
        """Return all current rows of a table."""

    def orders_since(self, start_date: date) -> DataFrame:
        """Return the orders dated on or after ``start_date``."""

    def lines_of(self, orders_df: DataFrame) -> DataFrame:
        """Return the lines of the given orders, with ``last_batch`` if the source has batches."""
