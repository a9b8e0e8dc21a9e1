"""Sales system extracts: one full batch, then weekly incremental batches of inserts and updates."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import Link, plan_join, union_all
from tallyhouse.operators.sieves import build_parent_filter
from tallyhouse.operators.versions import (
    Selection,
    latest,
    get_latest_matching,
    get_latest_low_shuffle,
    with_last_batch,
)
from tallyhouse.schema.source import ORDER, ORDER_LINE
from tallyhouse.schema.table import Table
from tallyhouse.session import make_scratch_path
from tallyhouse.sources.calendar_file import write_lines

FULL_EXTRACT_BATCH = 1


@dataclass(frozen=True)
class Extracts:
    """Reader for a folder with one ``<table>.parquet`` file or directory per table.

    Every row has a ``batch_no``. If ``through_batch`` is set, later batches are ignored.
    """

    spark: SparkSession
    folder: str
    through_batch: int | None = None

    def as_of(self, batch_no: int) -> "Extracts":
        """Return a view of the extracts up to and including ``batch_no``."""
        return replace(self, through_batch=batch_no)

    def require(self, tables: Iterable[Table]) -> None:
        """Fail if one of the tables is missing."""
        for table in tables:
            self.versions(table)

    def versions(self, table: Table) -> DataFrame:
        """Return all row versions, including duplicates."""
        df = self.spark.read.schema(f"{table.ddl}, batch_no int").parquet(
            self._path(table.name)
        )
        if self.through_batch is None:
            return df
        return df.filter(f"batch_no <= {self.through_batch}")

    def current(self, table: Table, filter_fn: Selection | None = None) -> DataFrame:
        """Return the latest row per id. Pass a selective filter to shuffle only matching rows."""
        if filter_fn is None:
            return latest(self.versions(table), table.key)
        return get_latest_matching(self.versions(table), table.key, filter_fn)

    def snapshot(self, table: Table) -> DataFrame:
        """Return the ``current`` rows; cheaper for a large table not joined on its id next."""
        return get_latest_low_shuffle(self.versions(table), table.key)

    def orders_since(self, start_date: date) -> DataFrame:
        """Return the orders whose latest version is dated on or after ``start_date``."""
        is_recent = F.col("sales_order_date") >= start_date
        return get_latest_low_shuffle(
            self.versions(ORDER), ORDER.key, lambda df: df.filter(is_recent)
        )

    def lines_of(self, orders_df: DataFrame) -> DataFrame:
        """Return the lines whose latest version belongs to one of the given materialised orders.

        The result includes ``last_batch``.
        """
        lines_df = with_last_batch(self.versions(ORDER_LINE))
        link = plan_join(lines_df, orders_df).for_copies()
        return get_latest_low_shuffle(
            lines_df, ORDER_LINE.key, build_parent_filter(lines_df, orders_df, link)
        )

    def calendar_lines(self) -> DataFrame:
        """Return the raw calendar file lines as ``line_no`` and ``line_text``."""
        reader = self.spark.read.schema("line_no bigint, line_text string")
        return reader.parquet(self._path("calendar_csv"))

    def calendar_file(self) -> str:
        """Rebuild the calendar file from its lines in scratch storage and return its path."""
        path = make_scratch_path(self.spark)
        write_lines(self.calendar_lines(), path)
        return path

    def batches(self, *tables: Table) -> list[int]:
        """Return the distinct batch numbers across the given tables, in ascending order."""
        batches_df = union_all(
            self.versions(table).select("batch_no") for table in tables
        )
        return sorted(row.batch_no for row in batches_df.distinct().collect())

    def link(self, table: Table, parent: Table) -> Link:
        """Plan the join between a table and its parent."""
        return plan_join(self.versions(table), self.versions(parent))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
