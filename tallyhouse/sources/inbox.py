"""Streaming file source over a landing directory of extract files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema.table import Table


@dataclass(frozen=True)
class Inbox:
    """Landing zone with one ``<table>.parquet`` directory per table, also readable as ``Extracts``.

    ``max_files`` limits the files per micro-batch; by default each reads all available files.
    """

    spark: SparkSession
    folder: str
    max_files: int | None = None

    def deliver(self, table: Table, versions_df: DataFrame) -> None:
        """Append rows, each with its ``batch_no``, as new files."""
        versions_df.write.mode("append").parquet(self._path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a streaming DataFrame, processing the oldest files first."""
        reader = self.spark.readStream.schema(f"{table.ddl}, batch_no int")
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self._path(table))

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"
