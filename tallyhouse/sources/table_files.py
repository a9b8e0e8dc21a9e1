"""Parquet dump of the sales system, with one row per id and the source's table and column names."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.operators.joins import plan_join
from tallyhouse.operators.sieves import build_parent_filter
from tallyhouse.schema.source import ORDER, ORDER_LINE
from tallyhouse.schema.table import Table
from tallyhouse.sources.naming import Naming


@dataclass(frozen=True)
class TableFileSource:
    """Reader for a folder with one ``<source name>.parquet`` per table, in any column order."""

    spark: SparkSession
    folder: str
    naming: Naming = field(default_factory=Naming)

    def require(self, tables: Iterable[Table]) -> None:
        """Fail if any of the tables or their columns are missing."""
        for table in tables:
            self.current(table)

    def current(self, table: Table) -> DataFrame:
        """Read all rows of a table and conform them to its declared schema."""
        df = self.spark.read.parquet(
            f"{self.folder}/{self.naming.table(table)}.parquet"
        )
        columns = [
            F.col(f"`{self.naming.column(table, name)}`") for name in table.columns
        ]
        return conform_to_schema(df.select(columns).toDF(*table.columns), table)

    def orders_since(self, start_date: date) -> DataFrame:
        """Return the orders dated on or after ``start_date``."""
        return self.current(ORDER).filter(F.col("sales_order_date") >= start_date)

    def lines_of(self, orders_df: DataFrame) -> DataFrame:
        """Return the lines that belong to the given materialised orders."""
        lines_df = self.current(ORDER_LINE)
        return build_parent_filter(lines_df, orders_df, plan_join(lines_df, orders_df))(
            lines_df
        )
