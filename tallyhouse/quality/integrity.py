"""Post-load warehouse checks: constraint violations, quarantine summaries and column profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalise_name
from tallyhouse.operators.constraints import build_value_rules
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sieves import bit_mask_expr, word_index_expr
from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.schema.table import Field, Table
from tallyhouse.schema.warehouse import DIMENSIONS, FACTS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import Warehouse

_VALUE_COUNTS_SCHEMA = (
    "table_name string, column_name string, value string, count bigint, bits bigint"
)
_INTEGER_TYPES = ("smallint", "int", "bigint")


def count_constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows that violate each declared constraint.

    Parquet does not enforce constraints, so run this after any write made outside of a load.
    """
    table_dfs = {table: warehouse.read(table) for table in DIMENSIONS + FACTS}
    results = []
    for table, df in table_dfs.items():
        unique_fields = [
            field for field in table.fields if field.unique or field.name == table.key
        ]
        checks = [_count_invalid_values(df, table)]
        checks += [_count_duplicates(df, field) for field in unique_fields]
        checks += [
            _count_orphans(df, key, table_dfs[key.parent]) for key in table.foreign_keys
        ]
        results.append(
            union_all(checks).selectExpr(f"'{table.name}' AS table_name", "*")
        )
    return union_all(results)


def summarise_rejections(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows by table and reason, with the lowest ID in each group."""
    rejected = union_all(
        warehouse[table]
        .quarantine()
        .selectExpr(
            f"'{table.name}' AS table_name", "reason", f"bigint({table.key}) AS row_id"
        )
        for table in DIMENSIONS + FACTS
    )
    return rejected.groupBy("table_name", "reason").agg(
        F.count("*").alias("rejected_rows"), F.min("row_id").alias("first_id")
    )


def compute_column_profile(warehouse: Warehouse, tables: list[Table]) -> DataFrame:
    """Compute the row, non-null and distinct counts for each column of the given tables.

    Integers are counted using bitmaps, so up to 64 consecutive IDs are shuffled as one row.
    """
    profiles = []
    for table in tables:
        encoded = warehouse.read(table).selectExpr(
            *map(_build_profile_expr, table.fields)
        )
        unpivoted = encoded.unpivot([], table.columns, "column_name", "e")
        profiles.append(
            unpivoted.selectExpr(f"'{table.name}' AS table_name", "column_name", "e.*")
        )
    by_value = union_all(profiles).groupBy("table_name", "column_name", "value")
    value_counts = by_value.agg(
        F.count("*").alias("count"), F.bit_or("bits").alias("bits")
    )
    default_rows = [
        (table.name, name, None, 0, 0) for table in tables for name in table.columns
    ]
    return (
        value_counts.union(
            warehouse.spark.createDataFrame(default_rows, _VALUE_COUNTS_SCHEMA)
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, 0, count)) AS filled_rows"),
            F.expr("sum(IF(value IS NULL, 0, bit_count(bits))) AS distinct_values"),
        )
    )


def verify_warehouse_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse and count the stored rows that violate each constraint."""
    return count_constraint_violations(initialise_warehouse(Extracts(spark, folder)))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse and count the rejected rows by table and reason."""
    return summarise_rejections(initialise_warehouse(Extracts(spark, folder)))


def _build_profile_expr(field: Field) -> str:
    name = field.name
    value, bits = (
        (word_index_expr(name), bit_mask_expr(name))
        if field.type in _INTEGER_TYPES
        else (name, "1L")
    )
    return f"struct(string({value}) AS value, {bits} AS bits) AS {name}"


def _count_invalid_values(df: DataFrame, table: Table) -> DataFrame:
    rules = build_value_rules(table)
    counts = df.selectExpr(
        *[f"count_if({is_invalid}) AS {name}" for name, is_invalid in rules.items()]
    )
    return counts.unpivot([], list(rules), "rule", "violations")


def _count_duplicates(df: DataFrame, field: Field) -> DataFrame:
    group_key = normalise_name(field.name) if field.type == "string" else field.name
    duplicates = df.groupBy(group_key).count().filter("count > 1")
    return _sum_violations(duplicates, f"repeated_{field.name}")


def _count_orphans(df: DataFrame, key: Field, parent_df: DataFrame) -> DataFrame:
    """Count rows whose non-null foreign key has no match in the parent table.

    Rows are aggregated before the join, so each distinct value is looked up only once.
    """
    parent_ids = parent_df.select(F.col(key.parent.key).alias(key.name))
    orphans = (
        df.groupBy(key.name).count().dropna().join(parent_ids, key.name, "left_anti")
    )
    return _sum_violations(orphans, f"unknown_{key.name}")


def _sum_violations(counts: DataFrame, rule: str) -> DataFrame:
    return counts.selectExpr(
        f"'{rule}' AS rule", "coalesce(sum(count), 0) AS violations"
    )
