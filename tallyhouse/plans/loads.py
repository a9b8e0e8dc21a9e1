"""End-to-end loads, each run on a new warehouse built from a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.modes import load, upsert_master_data
from tallyhouse.plans.staging import REBUILD_START_DATE
from tallyhouse.schema.source import ORDER
from tallyhouse.schema.table import Table
from tallyhouse.schema.warehouse import FACT_SALES, STAGE_ORDER, WAREHOUSE_TABLES
from tallyhouse.session import map_concurrently
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.warehouse import Warehouse


def initialise_warehouse(extracts: Extracts, root: str | None = None) -> Warehouse:
    """Create a warehouse and run its initial load from the extracts."""
    warehouse = Warehouse(extracts.spark, root)
    load(extracts, warehouse, "initialise", calendar_file=extracts.calendar_file())
    return warehouse


def collect_table_stats(warehouse: Warehouse) -> list[tuple[str, int, int]]:
    """Return the name and on-disk column and row counts of each staging, dimension and fact table."""

    def get_stats(table: Table) -> tuple[str, int, int]:
        stored = warehouse[table]
        return table.name, len(stored.stored_columns()), stored.read().count()

    return map_concurrently(warehouse.spark, get_stats, WAREHOUSE_TABLES)


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create tables and stage orders; report stats after a repeated create and after a reset."""
    warehouse = Warehouse(spark)
    warehouse.create_tables()
    warehouse[STAGE_ORDER].overwrite(Extracts(spark, folder).current(ORDER))
    stats = []
    for phase, reset in (("kept", False), ("reset", True)):
        warehouse.create_tables(reset)
        stats += [(phase, *entry) for entry in collect_table_stats(warehouse)]
    schema = "phase string, table_name string, column_count int, row_count bigint"
    return spark.createDataFrame(stats, schema)


def load_initialise(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a full load from the source's current state; return the sales fact.

    Rows referencing a rejected parent are also rejected, so the star schema has no orphans.
    """
    return initialise_warehouse(Extracts(spark, folder), output).read(FACT_SALES)


def load_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full extract, then sales from its latest order date on; return the sales fact.

    Dimensions and costs are not refreshed, so lines referencing newer promotions, salespeople or
    sales regions are rejected.
    """
    return _run_second_load(spark, folder)


def load_rebuild(
    spark: SparkSession, folder: str, from_date: date = REBUILD_START_DATE
) -> DataFrame:
    """Load the full extract, then recent promotions, targets and sales; return the sales fact.

    This is the year-end load. ``from_date`` applies only to promotions and targets; sales still
    start at the latest loaded order date.
    """
    return _run_second_load(spark, folder, mode="rebuild", from_date=from_date)


def load_backfill_sales(
    spark: SparkSession, folder: str, from_date: date = REBUILD_START_DATE
) -> DataFrame:
    """Load the full extract, then rebuild and backfill sales from a date; return the sales fact.

    This picks up late-arriving rows and historical updates that weekly loads miss. A line that
    is now rejected, or dated before ``from_date``, keeps its stored row.
    """
    return _run_second_load(
        spark, folder, mode="rebuild", from_date=from_date, reload_sales=True
    )


def refresh_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full extract, refresh its master data and return the upsert outcome per key.

    Each salesperson, sales region and cost is 'inserted', 'changed', 'unchanged' or 'rejected'.
    """
    extracts = Extracts(spark, folder)
    return upsert_master_data(
        extracts, initialise_warehouse(extracts.as_of(FULL_EXTRACT_BATCH))
    )


def _run_second_load(spark: SparkSession, folder: str, **options) -> DataFrame:
    extracts = Extracts(spark, folder)
    warehouse = initialise_warehouse(extracts.as_of(FULL_EXTRACT_BATCH))
    load(extracts, warehouse, **options)
    return warehouse.read(FACT_SALES)
