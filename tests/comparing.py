"""Helpers to compare a job's output with a DuckDB reference query over the same extracts."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.schema.source import SOURCE_TABLES
from tallyhouse.statements import prepend_ctes


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in [*(table.name for table in SOURCE_TABLES), "calendar_csv"]:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(conn.sql(statement))


def query(folder: str, sql: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return _to_tuples(run_sql(folder, prepend_ctes(sql)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in ascending order, nulls last."""
    return sorted(
        _to_tuples(df.toArrow()), key=lambda row: [(v is None, v) for v in row]
    )


def assert_results_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match, allowing a small tolerance for floats."""
    columns = list(zip(expected.schema.names, expected.schema.types, strict=True))
    assert list(zip(actual.schema.names, actual.schema.types, strict=True)) == columns
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (name, "ascending")
        for name, dtype in columns
        if not pa.types.is_floating(dtype)
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name, dtype in columns:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(dtype):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))
