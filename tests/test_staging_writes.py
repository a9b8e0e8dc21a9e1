"""Tests for overwriting unpartitioned tables, such as staging tables."""

from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.schema.table import Field, Table
from tallyhouse.storage.warehouse import Warehouse

TIMESTAMPS = Table("stamps", (Field("id", "bigint"), Field("computed_ms", "bigint")))


def test_overwrite_streams_rows_without_buffering_the_partition(spark, tmp_path):
    now_expr = "reflect('java.lang.System', 'currentTimeMillis') AS computed_ms"
    first_df, second_df = (
        spark.range(i, i + 500, 1, 1).selectExpr("id", now_expr) for i in (0, 500)
    )
    table = Warehouse(spark, str(tmp_path))[TIMESTAMPS]
    table.overwrite(first_df.union(second_df), maxRecordsPerFile=10)
    files = sorted(Path(table.path).glob("write=*/outcome=stored/part-00000-*.parquet"))
    last_computed_ms = max(pq.read_table(files[-1])["computed_ms"].to_pylist())
    assert files[0].stat().st_mtime * 1000 < last_computed_ms
    assert sorted(row.id for row in table.read().collect()) == list(range(1000))


def test_overwrite_with_empty_dataframe_preserves_columns(spark, tmp_path):
    df = spark.range(10).selectExpr("id", "id AS computed_ms")
    table = Warehouse(spark, str(tmp_path))[TIMESTAMPS]
    table.overwrite(df)
    table.overwrite(df.filter("false"))
    assert table.read().isEmpty() and spark.sql(table.reading_query()).isEmpty()
    assert table.stored_columns() == TIMESTAMPS.columns
