"""Quarantine order lines that cannot be loaded yet and retry them once the missing data arrives."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.constraints import Parents
from tallyhouse.operators.joins import matching
from tallyhouse.operators.sieves import prefiltered_left_join, with_ids
from tallyhouse.operators.versions import latest, with_last_batch
from tallyhouse.plans.date_dimension import append_new_days, generate_calendar_extension
from tallyhouse.plans.enrichment import to_sales_facts, with_order
from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.unstaging import upsert_staged_sales
from tallyhouse.schema.source import ORDER, ORDER_LINE
from tallyhouse.schema.warehouse import FACT_SALES, STAGE_ORDER, STAGE_ORDER_LINE
from tallyhouse.sources import Source
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.loading import upsert
from tallyhouse.storage.warehouse import Warehouse


def load_or_park(source: Extracts, warehouse: Warehouse) -> DataFrame:
    """Upsert valid lines and quarantine the rest, skipping those that predate the calendar."""
    lines = latest(with_last_batch(source.versions(ORDER_LINE)), ORDER_LINE.key)
    facts = to_sales_facts(with_order(lines, source), source)
    return upsert(
        warehouse[FACT_SALES], facts.filter("reason IS DISTINCT FROM 'before_start'")
    )


def retry_quarantined_lines(
    source: Extracts, warehouse: Warehouse, parents: Parents | None = None
) -> DataFrame:
    """Retry the latest version of each quarantined line and return the upsert outcomes.

    Released lines are removed from quarantine and added to the fact table in the same commit. If
    the warehouse has dimensions, pass ``warehouse.parents(FACT_SALES)`` to enforce foreign keys.
    """
    fact_table = warehouse[FACT_SALES]
    quarantined_ids = fact_table.quarantine().select(FACT_SALES.key)
    versions = matching(
        with_last_batch(source.versions(ORDER_LINE)), quarantined_ids, ORDER_LINE.key
    )
    facts = to_sales_facts(
        with_order(latest(versions, ORDER_LINE.key), source), source, parents
    )
    return upsert(
        fact_table, facts, parents, ids=quarantined_ids, clear_quarantine=True
    )


def reload_rejected(source: Source, warehouse: Warehouse) -> DataFrame:
    """Restage and reload quarantined lines, validating them against the warehouse tables.

    Returns the upsert outcomes. Each line that fails again keeps a single quarantine row with its
    rejection reason.
    """
    quarantined_ids = warehouse[FACT_SALES].quarantine().select(FACT_SALES.key)
    lines = with_ids(source.current(ORDER_LINE), quarantined_ids, ORDER_LINE.key)
    order_ids = warehouse.store(STAGE_ORDER_LINE, lines).select(ORDER.key).distinct()
    warehouse.store(STAGE_ORDER, with_ids(source.current(ORDER), order_ids, ORDER.key))
    return upsert_staged_sales(warehouse, clear_quarantine=True)


def load_past_calendar_end(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise a warehouse, extend its date dimension and reload the quarantined sales.

    Returns the full sales fact table; ``released`` flags the lines loaded from quarantine.
    """
    extracts = Extracts(spark, folder)
    warehouse = initialise_warehouse(extracts)
    append_new_days(warehouse, generate_calendar_extension(extracts))
    inserted = reload_rejected(extracts, warehouse).filter("outcome = 'inserted'")
    released = inserted.selectExpr(FACT_SALES.key, "true AS released")
    fact_df = warehouse.read(FACT_SALES)
    return prefiltered_left_join(fact_df, released, FACT_SALES.key).fillna(
        {"released": False}
    )


def retry_parked_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full extract, retry its quarantined lines and report which were released.

    The retry uses current source data. Returns one row per quarantined line; date, cost ID and
    profit are null unless the line was released.
    """
    extracts = Extracts(spark, folder)
    warehouse = Warehouse(spark)
    load_or_park(extracts.as_of(FULL_EXTRACT_BATCH), warehouse)
    value_columns = ("sales_order_date", "product_cost_id", "profit")
    return retry_quarantined_lines(extracts, warehouse).selectExpr(
        FACT_SALES.key,
        "reason IS NULL AS released",
        *[f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in value_columns],
    )
