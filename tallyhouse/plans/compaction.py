"""Compact a warehouse: truncate staging, merge small files and cluster facts by market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_amount
from tallyhouse.operators.joins import estimated_bytes, union_all
from tallyhouse.operators.sieves import is_large
from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.weekly import load_pending_batches
from tallyhouse.schema.table import TOTAL_TYPE, Table
from tallyhouse.schema.warehouse import AMOUNT_COLUMNS, STAGING_TABLES, WAREHOUSE_TABLES
from tallyhouse.session import map_concurrently
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.stored_table import StoredTable
from tallyhouse.storage.warehouse import Warehouse

# Number of market range partitions for a small fact table, each written to its own files.
_NUM_RANGES = 8

# Approximate rows and row groups per output file for a large fact table.
_ROWS_PER_FILE = 1_000_000
_ROW_GROUPS_PER_FILE = 16

_REPORT_SCHEMA = (
    f"table_name string, row_count bigint, rows_in_files bigint, total_amount {TOTAL_TYPE},"
    " bytes_before bigint, bytes_after bigint"
)


def compact(warehouse: Warehouse) -> None:
    """Truncate the staging tables and rewrite the sales and KPI facts clustered by market.

    Filters on country and segment can then use statistics to skip other ranges. A large market
    spans several ranges. All dimension, fact and quarantine rows are preserved. Unreferenced
    files written by this run are deleted; those from earlier runs are only listed, by
    ``unused_folders``.
    """

    def compact_table(table: Table) -> None:
        stored = warehouse[table.with_bookkeeping]
        if table in STAGING_TABLES:
            stored.create()
        elif table.sort_by:
            _cluster_by_market(stored)
        stored.free_space()

    map_concurrently(warehouse.spark, compact_table, WAREHOUSE_TABLES)


def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly loads, compact, and compare each table's row count with that of its files.

    ``rows_in_files`` and the sizes cover all data files, referenced or not, excluding quarantine.
    """
    extracts = Extracts(spark, folder)
    warehouse = initialise_warehouse(extracts.as_of(FULL_EXTRACT_BATCH))
    load_pending_batches(extracts, warehouse)
    bytes_before = {
        table: sum(warehouse[table].data_files().values()) for table in WAREHOUSE_TABLES
    }
    compact(warehouse)

    def get_stats(table: Table) -> tuple:
        amount = (
            sum_amount(AMOUNT_COLUMNS[table])
            if table in AMOUNT_COLUMNS
            else F.lit(None)
        )
        row_count, amount = warehouse.read(table).agg(F.count("*"), amount).first()
        files = warehouse[table].data_files()
        rows_in_files = (
            spark.read.schema(table.ddl).parquet(*files).count() if files else 0
        )
        return (
            table.name,
            row_count,
            rows_in_files,
            amount,
            bytes_before[table],
            sum(files.values()),
        )

    return spark.createDataFrame(
        map_concurrently(spark, get_stats, WAREHOUSE_TABLES), _REPORT_SCHEMA
    )


def _cluster_by_market(stored: StoredTable) -> None:
    """Rewrite a fact table clustered by market.

    Large tables are not shuffled. Each task merges some files from one partition and sorts them
    by market, so every row group in its output file covers a range of markets.
    """
    table, df = stored.table, stored.read()
    if not is_large(df):
        stored.overwrite(
            df.repartitionByRange(_NUM_RANGES, *table.sort_by, table.key), gather=False
        )
        return
    partitions = stored.folders_by(table.partitions[0].name) if table.partitions else {}
    parts = [stored.read(folders) for folders in partitions.values()] or [df]
    row_count = df.count()
    sizes = [estimated_bytes(part) for part in parts]
    # Use at least two files each: Spark would run a union of single partitions as one task.
    file_counts = [
        max(2, -(-row_count * size // (sum(sizes) * _ROWS_PER_FILE))) for size in sizes
    ]
    merged = union_all(
        part.coalesce(num_files)
        for part, num_files in zip(parts, file_counts, strict=True)
    )
    rows_per_group = row_count // (sum(file_counts) * _ROW_GROUPS_PER_FILE) + 1
    stored.overwrite(
        merged, gather=False, **{"parquet.block.row.count.limit": rows_per_group}
    )
