"""Streaming jobs that land raw order lines, upsert them as sales facts or match them to orders."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import Parents, reject_orphans
from tallyhouse.operators.joins import lookup, plan_join, shuffled, unmatched
from tallyhouse.operators.sieves import should_prefilter
from tallyhouse.operators.versions import build_duplicate_id_filter
from tallyhouse.plans.enrichment import to_sales_facts
from tallyhouse.sales import get_all_orders, with_market
from tallyhouse.schema.source import ORDER, ORDER_LINE
from tallyhouse.schema.table import ID_TYPE, Field, Partition, Table
from tallyhouse.schema.warehouse import FACT_SALES, STAGE_ORDER_LINE
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.inbox import Inbox
from tallyhouse.storage.loading import upsert
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.arrivals import (
    partition_by_id_range,
    get_new_records,
    plan_order_join,
    compact_state,
    filter_by_batch_ids,
    read_state_for_batch,
)
from tallyhouse.streaming.orders import build_first_arrival_table
from tallyhouse.streaming.runs import replay_extracts, run_available_now

LANDED_LINES = Table(
    "landed_order_lines",
    (*STAGE_ORDER_LINE.fields, Field("batch_no", "int")),
    partitions=(Partition("batch_no", gather=False),),
)

STREAMED_SALES = FACT_SALES.with_bookkeeping
_FIRST_VERSION_COLUMNS = [
    *[field.name for field in FACT_SALES.fields if field.set_once],
    "first_batch",
]
_LATEST_VERSION_COLUMNS = [
    name for name in STREAMED_SALES.attributes if name not in _FIRST_VERSION_COLUMNS
]

MATCHED_ORDERS = build_first_arrival_table("orders_to_match")
LINE_MATCHES = Table(
    "line_matches",
    (
        Field(ORDER_LINE.key, ID_TYPE),
        Field(ORDER.key, ID_TYPE),
        Field("line_batch", "int"),
        Field("order_batch", "int"),
        Field("sales_order_date", "date"),
        Field("waited_batches", "int"),
    ),
    partitions=(
        Partition("state", "IF(order_batch IS NULL, 'waiting', 'matched')"),
        partition_by_id_range(ORDER_LINE.key),
    ),
)


def land_lines(inbox: Inbox, warehouse: Warehouse) -> None:
    """Deduplicate incoming order line versions and append those not already stored."""
    landing_table = warehouse[LANDED_LINES]

    def process_batch(batch_df: DataFrame) -> None:
        batch_numbers = [
            batch_no for (batch_no,) in batch_df.select("batch_no").distinct().collect()
        ]
        existing_df = landing_table.read().filter(F.col("batch_no").isin(batch_numbers))
        landing_table.append(
            batch_df.distinct().join(
                existing_df, [ORDER_LINE.key, "batch_no"], "left_anti"
            )
        )

    run_available_now(inbox.stream(ORDER_LINE), landing_table, process_batch)


def upsert_arriving_sales(
    source: Extracts, inbox: Inbox, warehouse: Warehouse, parents: Parents | None = None
) -> None:
    """Upsert incoming order lines into the sales fact table, however late they arrive.

    A line's order and market come from its earliest accepted version and all other columns from its
    latest, regardless of arrival order. Each rejected version is quarantined once.
    If the warehouse has dimension tables, also pass ``warehouse.parents(FACT_SALES)``.
    """
    fact_table = warehouse[STREAMED_SALES]
    keep_conditions = dict.fromkeys(
        _FIRST_VERSION_COLUMNS, "coalesce(stored.first_batch <= first_batch, true)"
    )
    keep_conditions |= dict.fromkeys(
        _LATEST_VERSION_COLUMNS, "stored.last_batch >= last_batch"
    )

    def enrich(lines_df: DataFrame) -> DataFrame:
        orders_df = with_market(
            filter_by_batch_ids(lines_df, get_all_orders(source)), source
        )
        joined_df = lookup(
            lines_df, orders_df, plan_order_join(lines_df, source).for_writing(lines_df)
        )
        return reject_orphans(to_sales_facts(joined_df, source, parents), parents)

    def process_batch(batch_df: DataFrame) -> None:
        quarantined_df = fact_table.quarantine().selectExpr(
            FACT_SALES.key, "last_batch AS rejected_batch"
        )
        staged_df = unmatched(
            _merge_accepted_versions(batch_df, enrich),
            shuffled(quarantined_df),
            *quarantined_df.columns,
        )
        upsert(
            fact_table,
            staged_df,
            ids=batch_df.select(FACT_SALES.key).distinct(),
            keep=keep_conditions,
        )

    run_available_now(inbox.stream(ORDER_LINE), fact_table, process_batch)


def match_lines_to_orders(inbox: Inbox, warehouse: Warehouse) -> None:
    """Join the first delivered versions of each line and its order, regardless of arrival order.

    Unmatched lines are buffered in a separate 'waiting' partition. Each micro-batch replaces that
    partition and appends the new matches in a single commit.
    """
    orders_table = warehouse[MATCHED_ORDERS]
    matches_table = warehouse[LINE_MATCHES]
    waited_batches = F.expr("IF(order_batch < line_batch, 0, order_batch - line_batch)")

    def process_batch(batch_df: DataFrame) -> None:
        lines_df = batch_df.filter(F.isnotnull(ORDER_LINE.key))
        orders_table.append(
            get_new_records(batch_df.filter(F.isnull(ORDER_LINE.key)), orders_table)
        )
        waiting_folders = matches_table.folders_by("state").get("waiting", [])
        waiting_df = matches_table.read(waiting_folders).select(
            ORDER_LINE.key, ORDER.key, "line_batch"
        )
        new_lines_df = get_new_records(lines_df, matches_table).select(
            ORDER_LINE.key, ORDER.key, "batch_no"
        )
        order_ids = lines_df.select(ORDER.key).union(waiting_df.select(ORDER.key))
        orders_df = read_state_for_batch(order_ids, orders_table).withColumnRenamed(
            "batch_no", "order_batch"
        )
        joined_df = lookup(
            waiting_df.union(new_lines_df), orders_df, plan_join(lines_df, orders_df)
        )
        matches_table.append(
            joined_df.withColumn("waited_batches", waited_batches),
            replacing=waiting_folders,
        )
        compact_state(orders_table)
        compact_state(matches_table)

    stream_df = inbox.stream(ORDER_LINE).unionByName(
        inbox.stream(ORDER), allowMissingColumns=True
    )
    run_available_now(stream_df, matches_table, process_batch)


def stream_land_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order line versions into a deduplicated, append-only landing table."""
    return replay_extracts(Extracts(spark, folder), [ORDER_LINE], land_lines).read(
        LANDED_LINES
    )


def stream_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order lines, including late-arriving ones, into the sales fact table and return it."""
    source = Extracts(spark, folder)
    return replay_extracts(
        source, [ORDER_LINE], partial(upsert_arriving_sales, source)
    ).read(FACT_SALES)


def stream_match_lines_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines and orders, and return how many batches each line waited for its order.

    Only the first delivered versions are used. Lines still unmatched have null order attributes.
    """
    warehouse = replay_extracts(
        Extracts(spark, folder), [ORDER_LINE, ORDER], match_lines_to_orders
    )
    return warehouse.read(LINE_MATCHES)


def _merge_accepted_versions(
    batch_df: DataFrame, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge each line's accepted versions into one enriched row; keep one row per rejected version.

    In a large batch, lines that appear only once bypass the aggregation to avoid a shuffle.
    """
    key = FACT_SALES.key
    group_columns = (FACT_SALES.key, "rejected_batch", "reason")
    agg_exprs = [
        F.expr(f"min_by({name}, batch_no) AS {name}") for name in _FIRST_VERSION_COLUMNS
    ]
    agg_exprs += [
        F.expr(f"max_by({name}, batch_no) AS {name}")
        for name in _LATEST_VERSION_COLUMNS
    ]

    def enrich_versions(lines_df: DataFrame) -> DataFrame:
        return enrich(lines_df).selectExpr(
            "*",
            "batch_no AS first_batch",
            "batch_no AS last_batch",
            "IF(reason IS NULL, NULL, batch_no) AS rejected_batch",
        )

    if not should_prefilter(key, batch_df):
        return enrich_versions(batch_df).groupBy(*group_columns).agg(*agg_exprs)
    duplicate_filter = build_duplicate_id_filter(batch_df, key)
    merged_df = (
        enrich_versions(duplicate_filter.caught(batch_df, key))
        .groupBy(*group_columns)
        .agg(*agg_exprs)
    )
    return merged_df.union(
        enrich_versions(duplicate_filter.passed(batch_df, key)).select(
            *merged_df.columns
        )
    )
