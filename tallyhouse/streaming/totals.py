"""Streaming jobs that incrementally update sales totals from order lines and their corrections."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.plans.yearly_summary import MEASURES, YEARLY_SALES, sales_changes
from tallyhouse.sales import (
    get_calendar_orders,
    aggregate_targets_by_person,
    with_market,
)
from tallyhouse.schema.source import ORDER, ORDER_LINE
from tallyhouse.schema.table import ID_TYPE, TOTAL_TYPE, Field, Table
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.inbox import Inbox
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.arrivals import (
    plan_order_join,
    compact_state,
    filter_by_batch_ids,
    read_state_for_batch,
)
from tallyhouse.streaming.journals import (
    apply_journal_to_totals,
    build_journal_table,
    build_journal_entries,
)
from tallyhouse.streaming.runs import replay_extracts, run_available_now

_MARKET_YEAR_FIELDS = tuple(
    field for field in YEARLY_SALES.fields if field.name not in MEASURES
)
MARKET_JOURNAL = build_journal_table("market_sales_journal", *_MARKET_YEAR_FIELDS)
LIVE_YEARLY_SALES = Table("live_yearly_sales", YEARLY_SALES.fields)

_PERSON_YEAR_FIELDS = (
    Field("sales_person_id", ID_TYPE),
    Field("sales_year", "smallint"),
)
_BATCH_FIELD = Field("batch_no", "int")
PERSON_JOURNAL = build_journal_table("person_sales_journal", *_PERSON_YEAR_FIELDS)
PERSON_CHANGES = Table(
    "person_sales_by_batch",
    (
        *_PERSON_YEAR_FIELDS,
        _BATCH_FIELD,
        Field("line_count", "bigint"),
        Field("total_sales", TOTAL_TYPE),
    ),
)
KPI_ALERTS = Table(
    "kpi_alerts",
    (
        *_PERSON_YEAR_FIELDS,
        _BATCH_FIELD,
        Field("total_sales", TOTAL_TYPE),
        Field("total_kpi", TOTAL_TYPE),
    ),
)


def update_yearly_sales(source: Extracts, inbox: Inbox, warehouse: Warehouse) -> None:
    """Apply incoming order lines to the stored sales totals by year and market."""
    with_market_columns = partial(with_market, source=source)
    _journal_incoming_lines(
        source, inbox, warehouse, with_market_columns, MARKET_JOURNAL, LIVE_YEARLY_SALES
    )


def raise_kpi_alerts(
    source: Extracts,
    inbox: Inbox,
    warehouse: Warehouse,
    complete_through: int | None = None,
) -> None:
    """Apply incoming order lines and alert once per salesperson and year when the target is met.

    Totals are only evaluated for complete batches, because later rows in a batch may reverse
    earlier ones. A batch is complete once a later batch starts arriving, or when the caller
    marks it complete with ``complete_through``.
    """
    _journal_incoming_lines(
        source, inbox, warehouse, _with_sales_year, PERSON_JOURNAL, PERSON_CHANGES
    )
    latest_batch = warehouse[PERSON_JOURNAL].snapshot().progress
    _append_kpi_alerts(
        source, warehouse, F.greatest(F.lit(latest_batch) - 1, F.lit(complete_through))
    )


def finalise_batches(source: Extracts, warehouse: Warehouse) -> None:
    """Treat all processed batches as complete and raise any pending alerts."""
    _append_kpi_alerts(
        source, warehouse, F.lit(warehouse[PERSON_JOURNAL].snapshot().progress)
    )


def _append_kpi_alerts(
    source: Extracts, warehouse: Warehouse, last_complete_batch: Column
) -> None:
    alerts_table = warehouse[KPI_ALERTS]
    changes = warehouse.read(PERSON_CHANGES).filter(
        F.col("batch_no") <= last_complete_batch
    )
    key_columns = [field.name for field in _PERSON_YEAR_FIELDS]
    running_total = F.sum("total_sales").over(
        Window.partitionBy(*key_columns).orderBy("batch_no")
    )
    alerts_table.append(
        changes.withColumn("so_far", running_total)
        .join(aggregate_targets_by_person(source), key_columns)
        .filter("total_kpi > 0 AND so_far >= total_kpi")
        .join(alerts_table.read(), key_columns, "left_anti")
        .groupBy(*key_columns, "total_kpi")
        .agg(
            F.expr("min(batch_no) AS batch_no"),
            F.expr("min_by(so_far, batch_no) AS total_sales"),
        )
    )


def stream_yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines into live yearly sales by country and segment.

    A correction retracts the line's previous contribution, and groups left empty are removed.
    """
    source = Extracts(spark, folder)
    warehouse = replay_extracts(
        source, [ORDER_LINE], partial(update_yearly_sales, source)
    )
    return warehouse.read(LIVE_YEARLY_SALES)


def stream_kpi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines and return the batch in which each salesperson met a yearly target.

    An alert records the running total as of that batch and is retained even if later corrections
    lower the total.
    """
    source = Extracts(spark, folder)
    warehouse = replay_extracts(source, [ORDER_LINE], partial(raise_kpi_alerts, source))
    finalise_batches(source, warehouse)
    return warehouse.read(KPI_ALERTS)


def _with_sales_year(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed("calendar_year", "sales_year")


def _journal_incoming_lines(
    source: Extracts,
    inbox: Inbox,
    warehouse: Warehouse,
    with_group_columns: Callable[[DataFrame], DataFrame],
    journal: Table,
    totals: Table,
) -> None:
    """Journal incoming lines under their order's grouping key and update the totals.

    Lines that do not qualify as sales contribute nothing. The journal's progress is the highest
    batch number seen, even if that batch is incomplete.
    """
    journal_table = warehouse[journal]

    def process_batch(batch_df: DataFrame) -> None:
        orders = with_group_columns(
            filter_by_batch_ids(batch_df, get_calendar_orders(source))
        )
        line_versions = lookup(
            batch_df.distinct(), orders, plan_order_join(batch_df, source)
        ).withColumn(
            "sale_price", F.expr("IF(sales_order_date IS NULL, NULL, sale_price)")
        )
        previous_progress = F.lit(journal_table.snapshot().progress)
        (latest_batch,) = batch_df.agg(
            F.greatest(F.max("batch_no"), previous_progress)
        ).first()
        journal_table.append(
            build_journal_entries(
                line_versions, read_state_for_batch(batch_df, journal_table)
            ),
            progress=latest_batch,
        )
        apply_journal_to_totals(
            warehouse[totals], journal_table, sales_changes, MEASURES
        )
        compact_state(journal_table)

    stream = inbox.stream(ORDER_LINE).select(
        ORDER_LINE.key, ORDER.key, "sale_price", "batch_no"
    )
    run_available_now(stream, warehouse[totals], process_batch)
