"""Data quality checks that validate source extracts against the warehouse constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.text import normalise_name
from tallyhouse.operators.joins import attach, union_all
from tallyhouse.schema.source import ORDER, ORDER_LINE, SOURCE_TABLES
from tallyhouse.schema.table import BYTE_MAX, Table
from tallyhouse.sources.extracts import Extracts

# ID columns expected to fit in one byte. Loads accept larger values, but downstream readers may not.
SMALL_ID_COLUMNS = ("country_id", "segment_id", "product_id", "region_id")


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate primary keys in the extracts, with their row, batch and variant counts.

    Each would violate the primary key constraint if the raw extracts were appended. A single
    variant means the row was redelivered unchanged; multiple variants mean it was updated.
    """
    source = Extracts(spark, folder)
    return union_all(
        _find_duplicate_ids(source.versions(table), table) for table in SOURCE_TABLES
    )


def check_unique_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return dimension members with duplicate names and calendar lines with duplicate dates.

    The comparison ignores case and trailing spaces. Every occurrence of a duplicate value is
    returned, including the first.
    """
    source = Extracts(spark, folder)
    name_dfs = [
        source.current(table).selectExpr(
            *_build_row_id_exprs(table), f"{field.name} AS value"
        )
        for table in SOURCE_TABLES
        for field in table.fields
        if field.unique
    ]
    lines = source.calendar_lines()
    dates = lines.filter(
        F.col("line_no") > lines.agg(F.min("line_no")).scalar()
    ).selectExpr(
        "'calendar_csv' AS table_name",
        "line_no AS row_id",
        "get(split(line_text, ','), 1) AS value",
    )
    values = union_all([*name_dfs, dates]).select(
        "table_name", "row_id", normalise_name("value").alias("normal_value")
    )
    value_counts = values.groupBy("table_name", "normal_value").agg(
        F.count("*").alias("shared_by")
    )
    return attach(
        values, value_counts.filter("shared_by > 1"), "table_name", "normal_value"
    )


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count and the lowest ID with a null for each required column.

    Only the latest version of each row is checked. Empty strings and zeros do not count as missing.
    """
    source = Extracts(spark, folder)
    tables = [
        table
        for table in SOURCE_TABLES
        if any(field.required for field in table.fields)
    ]
    return union_all(_count_nulls(source.current(table), table) for table in tables)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign key values and order dates missing from the calendar.

    Rows are aggregated before the join, so each distinct value is looked up only once.
    """
    source = Extracts(spark, folder)
    child_tables = [table for table in SOURCE_TABLES if table.foreign_keys]
    key_counts = (
        union_all(
            _unpivot_foreign_keys(source.current(table), table)
            for table in child_tables
        )
        .filter("missing_value IS NOT NULL")
        .groupBy("table_name", "column_name", "missing_value")
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_id"))
    )
    parent_tables = dict.fromkeys(
        key.parent for table in child_tables for key in table.foreign_keys
    )
    id_dfs = [
        source.versions(table).selectExpr(f"'{table.key}'", table.key)
        for table in parent_tables
    ]
    date_key_col = F.regexp_extract("line_text", r"\A([0-9]{8})(,|\z)", 1).try_cast(
        "bigint"
    )
    dates = source.calendar_lines().select(F.lit("sales_order_date"), date_key_col)
    valid_keys = union_all(
        df.toDF("column_name", "missing_value") for df in [*id_dfs, dates]
    )
    orphans = key_counts.join(
        valid_keys.distinct(), ["column_name", "missing_value"], "left_anti"
    )
    return orphans.select(*key_counts.columns)


def check_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find strings that exceed their maximum length and IDs outside their one-byte range.

    Returns one row per invalid value in the latest version of each record. ``measured`` holds the
    string length or the ID value.
    """
    source = Extracts(spark, folder)
    return union_all(
        _find_domain_violations(source, table)
        for table in SOURCE_TABLES
        if _get_column_limits(table)
    )


def _build_row_id_exprs(table: Table) -> list[str]:
    return [f"'{table.name}' AS table_name", f"{table.key} AS row_id"]


def _build_stack_expr(column_exprs: dict[str, str], *aliases: str) -> str:
    """Build a SQL ``stack`` expression that unpivots each column into a row of name and values."""
    stack_args = ", ".join(
        f"'{column}', {expr}" for column, expr in column_exprs.items()
    )
    return f"stack({len(column_exprs)}, {stack_args}) AS (column_name, {', '.join(aliases)})"


def _find_duplicate_ids(versions: DataFrame, table: Table) -> DataFrame:
    """Return the row, batch and variant counts for each duplicate ID.

    Partial aggregation deduplicates before the shuffle, leaving at most one entry per ID and batch.
    """
    version_expr = f"struct(batch_no, struct({', '.join(table.attributes)}) AS variant)"
    return (
        versions.groupBy(table.key)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"collect_set({version_expr}) AS deliveries"),
        )
        .filter("row_count > 1")
        .selectExpr(
            *_build_row_id_exprs(table),
            "row_count",
            "bigint(size(array_distinct(deliveries.batch_no))) AS batch_count",
            "bigint(size(array_distinct(deliveries.variant))) AS variant_count",
        )
    )


def _count_nulls(df: DataFrame, table: Table) -> DataFrame:
    required = [field.name for field in table.fields if field.required]
    null_count_exprs = [
        f"count_if({name} IS NULL) AS nulls_{name}" for name in required
    ]
    first_id_exprs = [
        f"min(IF({name} IS NULL, {table.key}, NULL)) AS first_{name}"
        for name in required
    ]
    column_exprs = {name: f"ids, nulls_{name}, first_{name}" for name in required}
    return df.selectExpr(
        "count(*) AS ids", *null_count_exprs, *first_id_exprs
    ).selectExpr(
        f"'{table.name}' AS table_name",
        _build_stack_expr(column_exprs, "checked_rows", "null_rows", "first_id"),
    )


def _unpivot_foreign_keys(df: DataFrame, table: Table) -> DataFrame:
    key_exprs = {key.name: key.name for key in table.foreign_keys}
    if table == ORDER:
        df = df.withColumn("day", date_key("sales_order_date"))
        key_exprs["sales_order_date"] = "bigint(day)"
    return df.selectExpr(
        *_build_row_id_exprs(table), _build_stack_expr(key_exprs, "missing_value")
    )


def _get_column_limits(table: Table) -> dict[str, tuple[str, int]]:
    """Map each bounded column to a SQL expression for its value or length, and its upper bound."""
    limits = {
        name: (name, BYTE_MAX) for name in table.columns if name in SMALL_ID_COLUMNS
    }
    for field in table.fields:
        if field.max_length is not None:
            limits[field.name] = (f"bigint(length({field.name}))", field.max_length)
    return limits


def _find_domain_violations(source: Extracts, table: Table) -> DataFrame:
    violation_exprs = {
        name: f"IF({expr} BETWEEN 0 AND {limit}, NULL, {expr})"
        for name, (expr, limit) in _get_column_limits(table).items()
    }
    if table in (ORDER, ORDER_LINE):
        has_violation = f"coalesce({', '.join(violation_exprs.values())}) IS NOT NULL"
        df = source.current(table, lambda versions: versions.filter(has_violation))
    else:
        df = source.current(table)
    return df.selectExpr(
        *_build_row_id_exprs(table), _build_stack_expr(violation_exprs, "measured")
    ).dropna()
