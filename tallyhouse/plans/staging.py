"""Copy source rows into staging so that all downstream load steps read a consistent snapshot."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import attach, plan_join, shuffled, union_all
from tallyhouse.schema.source import (
    KPI,
    PRODUCT_COST,
    PROMOTION,
    REGION,
    SALES_PERSON,
    SALES_REGION,
)
from tallyhouse.schema.table import Table
from tallyhouse.schema.warehouse import (
    STAGE_KPI,
    STAGE_ORDER,
    STAGE_ORDER_LINE,
    STAGE_PRODUCT_COST,
    STAGE_PROMOTION,
    STAGE_REGION,
    STAGE_SALES_PERSON,
    STAGE_SALES_REGION,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources import Source
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.warehouse import Warehouse

# Default start date for a routine rebuild.
REBUILD_START_DATE = date(2014, 1, 1)

MASTER_STAGING = {
    SALES_PERSON: STAGE_SALES_PERSON,
    REGION: STAGE_REGION,
    SALES_REGION: STAGE_SALES_REGION,
    PRODUCT_COST: STAGE_PRODUCT_COST,
}


def stage_master_data(
    source: Source,
    warehouse: Warehouse,
    tables: Iterable[Table] = tuple(MASTER_STAGING),
) -> None:
    """Overwrite the staged salespeople, regions, sales regions and costs with full snapshots."""

    def stage_snapshot(table: Table) -> None:
        warehouse[MASTER_STAGING[table]].overwrite(source.current(table))

    map_concurrently(warehouse.spark, stage_snapshot, tables)


def get_promotions_since(source: Source, start_year: int) -> DataFrame:
    """Return promotions from ``start_year`` onwards, plus null-year ones, which apply to any year."""
    year = F.col("promotion_year")
    return source.current(PROMOTION).filter((year >= start_year) | year.isNull())


def get_kpi_since(source: Source, start_year: int) -> DataFrame:
    """Return KPI rows from ``start_year`` onwards."""
    return source.current(KPI).filter(F.col("sales_year") >= start_year)


def stage_promotions(
    source: Source, warehouse: Warehouse, start_year: int
) -> DataFrame:
    """Overwrite the staged promotions and return them."""
    return warehouse.store(STAGE_PROMOTION, get_promotions_since(source, start_year))


def stage_kpi(source: Source, warehouse: Warehouse, start_year: int) -> DataFrame:
    """Overwrite the staged KPI rows and return them."""
    return warehouse.store(STAGE_KPI, get_kpi_since(source, start_year))


def stage_orders(source: Source, warehouse: Warehouse, start_date: date) -> DataFrame:
    """Overwrite the staged orders with those dated on or after ``start_date`` and return them."""
    return warehouse.store(STAGE_ORDER, source.orders_since(start_date))


def stage_sales(
    source: Source, warehouse: Warehouse, start_date: date
) -> tuple[DataFrame, DataFrame]:
    """Stage the orders dated on or after ``start_date`` and their lines, and return both."""
    orders = stage_orders(source, warehouse, start_date)
    return orders, warehouse.store(STAGE_ORDER_LINE, source.lines_of(orders))


def extract_master_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Stage master data as of the full extract, then the latest batch; return the staged rows.

    The second snapshot overwrites the first. Each result row has the table name, the row ID and
    the remaining values concatenated with ``|``, with nulls as empty strings.
    """
    extracts = Extracts(spark, folder)
    warehouse = Warehouse(spark)
    stage_master_data(extracts.as_of(FULL_EXTRACT_BATCH), warehouse)
    stage_master_data(extracts, warehouse)
    return union_all(
        _format_rows_as_text(warehouse.read(staging_table), table)
        for table, staging_table in MASTER_STAGING.items()
    )


def extract_promotions(
    spark: SparkSession, folder: str, start_year: int = REBUILD_START_DATE.year
) -> DataFrame:
    """Stage promotions from ``start_year`` onwards, plus those with a null year.

    Uses only the latest version of each promotion, without validation. Returns the staged rows.
    """
    return stage_promotions(Extracts(spark, folder), Warehouse(spark), start_year)


def extract_kpi(
    spark: SparkSession, folder: str, start_year: int = REBUILD_START_DATE.year
) -> DataFrame:
    """Stage KPI targets from ``start_year`` onwards.

    Targets whose latest version has a null or earlier year are excluded. Rows are not validated.
    Returns the staged rows.
    """
    return stage_kpi(Extracts(spark, folder), Warehouse(spark), start_year)


def extract_sales(
    spark: SparkSession, folder: str, start_date: date = REBUILD_START_DATE
) -> DataFrame:
    """Stage orders and their lines from ``start_date`` onwards; return the lines joined to orders.

    Values are copied without validation. Orders with no lines are staged but not returned.
    """
    orders, lines = stage_sales(Extracts(spark, folder), Warehouse(spark), start_date)
    join_plan = plan_join(lines, orders)
    return attach(lines, orders if join_plan.broadcast else shuffled(orders), join_plan)


def _format_rows_as_text(df: DataFrame, table: Table) -> DataFrame:
    values_sql = ", ".join(f"coalesce(string({name}), '')" for name in table.attributes)
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS row_id",
        f"concat_ws('|', {values_sql}) AS row_text",
    )
