"""Streaming job that tracks late-arriving order headers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sales import build_calendar_predicate
from tallyhouse.schema.source import ORDER
from tallyhouse.schema.table import ID_TYPE, Field, Table
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.inbox import Inbox
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.arrivals import (
    partition_by_id_range,
    get_new_records,
    compact_state,
)
from tallyhouse.streaming.journals import apply_journal_to_totals
from tallyhouse.streaming.runs import replay_extracts, run_available_now

_ARRIVAL_FIELDS = (Field("batch_no", "int"), Field("sales_order_date", "date"))


def build_first_arrival_table(name: str) -> Table:
    """Define a table that stores the batch number and order date of each order's first arrival."""
    return Table(
        name,
        (Field(ORDER.key, ID_TYPE), *_ARRIVAL_FIELDS),
        partitions=(partition_by_id_range(ORDER.key),),
    )


ARRIVED_ORDERS = build_first_arrival_table("arrived_orders")
DAILY_ARRIVALS = Table(
    "daily_order_arrivals", (*_ARRIVAL_FIELDS, Field("orders", "bigint"))
)
WEEKLY_LATENESS = Table(
    "weekly_order_lateness",
    (
        Field("week_start", "date"),
        Field("order_count", "bigint"),
        Field("late_orders", "bigint"),
        Field("last_batch", "int"),
    ),
)


def count_late_orders(inbox: Inbox, warehouse: Warehouse) -> None:
    """Count deduplicated incoming orders by batch and date, and refresh the weekly counts."""
    orders_table = warehouse[ARRIVED_ORDERS]
    daily_table = warehouse[DAILY_ARRIVALS]
    weekly_table = warehouse[WEEKLY_LATENESS]

    def to_order_counts(first_arrivals: DataFrame) -> DataFrame:
        return first_arrivals.filter(build_calendar_predicate()).withColumn(
            "orders", F.lit(1)
        )

    def process_batch(batch_df: DataFrame) -> None:
        orders_table.append(get_new_records(batch_df, orders_table))
        apply_journal_to_totals(daily_table, orders_table, to_order_counts, ["orders"])
        weekly_table.overwrite(_compute_weekly_lateness(daily_table.read()))
        compact_state(orders_table)

    run_available_now(
        inbox.stream(ORDER).select(*ARRIVED_ORDERS.columns), weekly_table, process_batch
    )


def stream_weekly_order_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders and count the late arrivals that a weekly load would miss, by order week.

    Only an order's first arrival is counted. It is late if an earlier batch already contained a
    later order date. Weeks start on Monday.
    """
    return replay_extracts(Extracts(spark, folder), [ORDER], count_late_orders).read(
        WEEKLY_LATENESS
    )


def _compute_weekly_lateness(daily_counts: DataFrame) -> DataFrame:
    """Aggregate total and late order counts by week.

    An order is late if an earlier batch contained a later order date. The unpartitioned window
    processes only one row per batch.
    """
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        daily_counts.groupBy("batch_no")
        .agg(F.max("sales_order_date").alias("latest"))
        .select("batch_no", F.max("latest").over(prior_batches).alias("mark"))
    )
    return (
        lookup(daily_counts, watermarks, "batch_no")
        .groupBy(F.trunc("sales_order_date", "week").alias("week_start"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.expr("sum(IF(sales_order_date < mark, orders, 0)) AS late_orders"),
            F.max("batch_no").alias("last_batch"),
        )
    )
