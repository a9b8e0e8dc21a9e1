"""Refresh a single dimension or master data table on demand, leaving the others unchanged."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.lookups import LOOKUPS, refresh_lookup
from tallyhouse.plans.staging import stage_master_data
from tallyhouse.plans.unstaging import (
    unstage_costs,
    unstage_people,
    unstage_sales_regions,
)
from tallyhouse.schema.source import PRODUCT_COST, REGION, SALES_PERSON, SALES_REGION
from tallyhouse.schema.table import Table
from tallyhouse.schema.warehouse import (
    DIM_SALES_PERSON,
    DIMENSIONS,
    FACT_PRODUCT_COST,
    FACT_SALES_REGION,
    FACTS,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources import Source
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.warehouse import Warehouse

_OUTCOMES = ("rejected", "inserted", "changed", "unchanged")


def _refresh_via_staging(
    tables: list[Table], unstage: Callable, source: Source, warehouse: Warehouse
) -> DataFrame:
    stage_master_data(source, warehouse, tables)
    return unstage(warehouse)


# Refresh function for each table, in dependency order (parent tables first).
REFRESH_FUNCTIONS = {
    **{
        target.name: partial(refresh_lookup, table=table)
        for table, target in LOOKUPS.items()
    },
    DIM_SALES_PERSON.name: partial(
        _refresh_via_staging, [SALES_PERSON], unstage_people
    ),
    FACT_SALES_REGION.name: partial(
        _refresh_via_staging, [REGION, SALES_REGION], unstage_sales_regions
    ),
    FACT_PRODUCT_COST.name: partial(
        _refresh_via_staging, [PRODUCT_COST], unstage_costs
    ),
}


def refresh_table(source: Source, warehouse: Warehouse, table_name: str) -> DataFrame:
    """Upsert the named table from only the source tables it needs and return the outcomes."""
    if table_name not in REFRESH_FUNCTIONS:
        raise ValueError(
            f"{table_name} is none of the tables to refresh: {', '.join(REFRESH_FUNCTIONS)}"
        )
    return REFRESH_FUNCTIONS[table_name](source, warehouse)


def refresh_named_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full extract, refresh six tables one at a time and report on each refresh.

    Parent tables are refreshed first, so rows that reference a new country, segment or product
    pass validation. Each report row has the source ID counts by outcome, plus the row counts of
    the table and the whole star schema after the refresh.
    """
    extracts = Extracts(spark, folder)
    warehouse = initialise_warehouse(extracts.as_of(FULL_EXTRACT_BATCH))
    tables_by_name = {table.name: table for table in DIMENSIONS + FACTS}

    def count_rows(name: str) -> tuple[str, int]:
        return name, warehouse.read(tables_by_name[name]).count()

    row_counts = dict(map_concurrently(spark, count_rows, tables_by_name))
    report = []
    for name in REFRESH_FUNCTIONS:
        outcome_counts = dict(
            refresh_table(extracts, warehouse, name)
            .groupBy("outcome")
            .count()
            .collect()
        )
        row_counts.update([count_rows(name)])
        ordered_counts = [outcome_counts.get(outcome, 0) for outcome in _OUTCOMES]
        report.append(
            (name, *ordered_counts, row_counts[name], sum(row_counts.values()))
        )
    columns = [f"{name}_rows bigint" for name in (*_OUTCOMES, "table", "warehouse")]
    return spark.createDataFrame(report, ", ".join(["table_name string", *columns]))
