"""Entry point for the initial load, the yearly rebuild and the weekly incremental sales load."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.date_dimension import load_calendar
from tallyhouse.plans.lookups import load_lookups
from tallyhouse.plans.staging import (
    stage_kpi,
    stage_master_data,
    stage_promotions,
    stage_sales,
)
from tallyhouse.plans.unstaging import (
    unstage_costs,
    unstage_kpi,
    unstage_people,
    unstage_promotions,
    upsert_staged_sales,
    unstage_sales_regions,
)
from tallyhouse.sales import CALENDAR_START_DATE
from tallyhouse.schema.source import (
    KPI,
    ORDER,
    ORDER_LINE,
    PRODUCT_COST,
    PROMOTION,
    SALES_PERSON,
    SALES_REGION,
    SOURCE_TABLES,
)
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.session import run_concurrently
from tallyhouse.sources import Source
from tallyhouse.storage.warehouse import Warehouse


class Mode(Enum):
    """Load modes, ordered so that each loads a superset of the next."""

    INITIALISE = "initialise"
    REBUILD = "rebuild"
    INCREMENTAL = "incremental"


_SOURCE_TABLES = {
    Mode.INITIALISE: SOURCE_TABLES,
    Mode.REBUILD: (PROMOTION, KPI, ORDER, ORDER_LINE),
    Mode.INCREMENTAL: (ORDER, ORDER_LINE),
}


@dataclass(frozen=True)
class SalesLoadResult:
    """The start of a load's order date range and the upsert outcome of each staged line."""

    start_date: date
    outcomes: DataFrame


def load(
    source: Source,
    warehouse: Warehouse,
    mode: str = Mode.INCREMENTAL.value,
    from_date: date = CALENDAR_START_DATE,
    *,
    reload_sales: bool = False,
    calendar_file: str | None = None,
    default_start_date: date = CALENDAR_START_DATE,
) -> SalesLoadResult:
    """Update the warehouse from the source. Sales are staged while their parent tables load.

    initialise   Loads the calendar file, the lookup dimensions and the master data.
    rebuild      Upserts promotions and KPI targets from the year of ``from_date`` on.
    incremental  Upserts sales dated on or after the watermark, or ``default_start_date`` if none.

    The watermark is the latest loaded order date. Late-arriving and updated sales dated before
    it are missed. ``reload_sales`` backfills them by loading all sales from ``from_date`` on.
    """
    load_mode = Mode(mode.lower())
    if load_mode is not Mode.INITIALISE:
        warehouse.require_sales()
    elif calendar_file is None:
        raise ValueError("the first load needs a calendar file")
    source.require(_SOURCE_TABLES[load_mode])

    start_date = (
        from_date
        if reload_sales
        else get_latest_order_date(warehouse) or default_start_date
    )
    steps = [partial(stage_sales, source, warehouse, start_date)]
    if load_mode is Mode.INITIALISE:
        steps.append(partial(load_calendar, warehouse, calendar_file))
        steps.append(partial(_initialise, source, warehouse, from_date.year))
    elif load_mode is Mode.REBUILD:
        steps.append(partial(_rebuild, source, warehouse, from_date.year))
    run_concurrently(warehouse.spark, *steps)
    return SalesLoadResult(start_date, upsert_staged_sales(warehouse))


def upsert_master_data(source: Source, warehouse: Warehouse) -> DataFrame:
    """Upsert salespeople, sales regions and costs, and return the outcome for each key.

    Profit is not recalculated for sales that are already loaded.
    """
    stage_master_data(source, warehouse)
    salespeople = unstage_people(warehouse)
    sales_regions, costs = _run_upserts(warehouse, unstage_sales_regions, unstage_costs)
    outcomes = {
        SALES_PERSON: salespeople,
        SALES_REGION: sales_regions,
        PRODUCT_COST: costs,
    }
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_id", "outcome"
        )
        for table, df in outcomes.items()
    )


def get_latest_order_date(warehouse: Warehouse) -> date | None:
    """Return the sales fact's latest order date, read from its last non-empty year partition."""
    fact = warehouse[FACT_SALES]
    partitions = {
        int(year): folders
        for year, folders in fact.folders_by("order_year").items()
        if year
    }
    for year in sorted(partitions, reverse=True):
        if (
            latest := fact.read(partitions[year])
            .agg(F.max("sales_order_date"))
            .first()[0]
        ):
            return latest
    return None


def _initialise(source: Source, warehouse: Warehouse, start_year: int) -> None:
    run_concurrently(
        warehouse.spark,
        partial(load_lookups, source, warehouse),
        partial(stage_master_data, source, warehouse),
        partial(_stage_yearly_data, source, warehouse, start_year),
    )
    _run_upserts(warehouse, unstage_people, unstage_costs, unstage_promotions)
    unstage_sales_regions(warehouse)
    unstage_kpi(warehouse)


def _rebuild(source: Source, warehouse: Warehouse, start_year: int) -> None:
    _stage_yearly_data(source, warehouse, start_year)
    _run_upserts(warehouse, unstage_promotions, unstage_kpi)


def _stage_yearly_data(source: Source, warehouse: Warehouse, start_year: int) -> None:
    stages = (stage_promotions, stage_kpi)
    run_concurrently(
        warehouse.spark, *[partial(s, source, warehouse, start_year) for s in stages]
    )


def _run_upserts(
    warehouse: Warehouse, *steps: Callable[[Warehouse], DataFrame]
) -> list[DataFrame]:
    """Upsert several tables concurrently; none may be a parent of another."""
    return run_concurrently(
        warehouse.spark, *[partial(step, warehouse) for step in steps]
    )
