"""Tests that streaming matches batch results despite split batches, redelivery and crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.all_or_nothing import load_whole_batches
from tallyhouse.plans.modes import load
from tallyhouse.plans.parking import load_or_park
from tallyhouse.plans.restatement import restate_sales_fact
from tallyhouse.schema.source import ORDER, ORDER_LINE, PRODUCT_COST
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.inbox import Inbox
from tallyhouse.statements import get_job_sql
from tallyhouse.storage.files import Folder
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import lines, orders, totals
from tallyhouse.streaming.arrivals import compact_state, read_state_for_batch
from tallyhouse.streaming.journals import apply_journal_to_totals
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql
from tests.samples import CLEAN_BATCH, write_extracts, write_messy_extracts

# One filter per delivery. Together they split batch 2 and redeliver some rows.
SPLIT_PREDICATES = [
    "batch_no = 1 OR (batch_no = 2 AND hash(*) > 0)",
    "batch_no >= 2 OR hash(*) > 0",
]

# Maps each job to (function that runs it once, input tables, output table).
STREAMS = {
    lines.stream_land_order_lines: (lines.land_lines, [ORDER_LINE], lines.LANDED_LINES),
    lines.stream_match_lines_to_orders: (
        lines.match_lines_to_orders,
        [ORDER_LINE, ORDER],
        lines.LINE_MATCHES,
    ),
    orders.stream_weekly_order_lateness: (
        orders.count_late_orders,
        [ORDER],
        orders.WEEKLY_LATENESS,
    ),
}
STREAMS_WITH_SOURCE = {
    lines.stream_sales_upsert: (lines.upsert_arriving_sales, [ORDER_LINE], FACT_SALES),
    totals.stream_yearly_sales: (
        totals.update_yearly_sales,
        [ORDER_LINE],
        totals.LIVE_YEARLY_SALES,
    ),
    totals.stream_kpi_alerts: (
        totals.raise_kpi_alerts,
        [ORDER_LINE],
        totals.KPI_ALERTS,
    ),
}


@pytest.mark.parametrize("job", STREAMS | STREAMS_WITH_SOURCE)
def test_stream_matches_batch_result_after_splits_duplicates_and_crashes(
    spark, tmp_path, monkeypatch, job
):
    source = Extracts(spark, write_messy_extracts(tmp_path / "source", seed=2))
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    warehouse = Warehouse(spark)
    run_stream, input_tables, output_table = (STREAMS | STREAMS_WITH_SOURCE)[job]
    if job in STREAMS_WITH_SOURCE:
        run_stream = partial(run_stream, source)
    original_publish_text = Folder.publish_text

    def crash_after_commit(*args):
        original_publish_text(*args)
        raise OSError("made-up failure")

    for predicate in SPLIT_PREDICATES:
        for table in input_tables:
            inbox.deliver(table, source.versions(table).filter(predicate))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "publish_text", crash_after_commit)
            run_stream(inbox, warehouse)
        run_stream(inbox, warehouse)
    if job is totals.stream_kpi_alerts:
        totals.finalise_batches(source, warehouse)

    assert_results_equal(
        warehouse.read(output_table).toArrow(), run_sql(source.folder, get_job_sql(job))
    )
    rejected_df = warehouse[lines.STREAMED_SALES].quarantine()
    assert (
        rejected_df.groupBy(FACT_SALES.key, "last_batch")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.fixture
def tidy(spark, tmp_path) -> Extracts:
    return Extracts(spark, write_extracts(tmp_path / "source", CLEAN_BATCH))


def deliver(inbox: Inbox, line: int, order: int, price: int, batch_no: int) -> None:
    values = (
        f"{line}L, {order}L, 1, 0L, 1L, 1S, CAST({price} AS decimal(19,4)), {batch_no}"
    )
    line_df = inbox.spark.sql(f"SELECT {values}").toDF(*ORDER_LINE.columns, "batch_no")
    inbox.deliver(ORDER_LINE, line_df)


def test_stream_handles_out_of_order_versions(spark, tidy, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"), max_files=1)
    warehouse = Warehouse(spark)
    deliver(inbox, line=7, order=4, price=50, batch_no=2)
    deliver(inbox, line=7, order=2, price=40, batch_no=1)
    lines.upsert_arriving_sales(tidy, inbox, warehouse)
    fact_df = warehouse.read(FACT_SALES).select(
        "sales_order_id", "country_id", "sale_price"
    )
    assert collect_sorted_rows(fact_df) == [(2, 1, 50)]
    totals.update_yearly_sales(tidy, inbox, warehouse)
    assert collect_sorted_rows(warehouse.read(totals.LIVE_YEARLY_SALES)) == [
        (2016, 2, 2, 1, 50)
    ]


def test_alerts_require_complete_batches_and_are_not_retracted(spark, tidy, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    warehouse = Warehouse(spark)
    deliver(inbox, line=7, order=2, price=1000, batch_no=1)
    totals.raise_kpi_alerts(tidy, inbox, warehouse)
    deliver(inbox, line=8, order=2, price=-1, batch_no=1)
    deliver(inbox, line=8, order=2, price=5, batch_no=2)
    totals.raise_kpi_alerts(tidy, inbox, warehouse)
    deliver(inbox, line=7, order=2, price=0, batch_no=3)
    totals.raise_kpi_alerts(tidy, inbox, warehouse)
    assert collect_sorted_rows(warehouse.read(totals.KPI_ALERTS)) == [
        (1, 2015, 2, 1005, 1000)
    ]


def test_latest_batch_raises_alerts_once_marked_complete(spark, tidy, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    warehouse = Warehouse(spark)
    deliver(inbox, line=7, order=2, price=1000, batch_no=1)
    totals.raise_kpi_alerts(tidy, inbox, warehouse)
    assert warehouse.read(totals.KPI_ALERTS).isEmpty()
    totals.raise_kpi_alerts(tidy, inbox, warehouse, complete_through=1)
    assert collect_sorted_rows(warehouse.read(totals.KPI_ALERTS)) == [
        (1, 2015, 1, 1000, 1000)
    ]


def test_stale_versions_do_not_overwrite_newer_rows_after_batch_rewrite(
    spark, tidy, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    warehouse = Warehouse(spark)
    for line in (7, 21):
        deliver(inbox, line, order=2, price=50, batch_no=3)
    lines.upsert_arriving_sales(tidy, inbox, warehouse)
    restate_sales_fact(warehouse, tidy.current(PRODUCT_COST))
    load_or_park(tidy, warehouse)
    for line in (7, 21):
        deliver(inbox, line, order=2, price=40, batch_no=1)
    lines.upsert_arriving_sales(tidy, inbox, warehouse)
    prices = dict(
        warehouse.read(FACT_SALES).select(FACT_SALES.key, "sale_price").collect()
    )
    assert (prices[7], prices[21]) == (50, 50)


def first_load(source: Extracts, warehouse: Warehouse) -> None:
    load(source, warehouse, "initialise", calendar_file=source.calendar_file())


@pytest.mark.parametrize("batch_load", [first_load, load_or_park, load_whole_batches])
def test_stream_updates_batch_loaded_lines_only_with_newer_versions(
    spark, tmp_path, batch_load
):
    updates = {"sales_order_line_item": [(21, 2, 1, 1, 1, 10, 300)]}
    source = Extracts(
        spark, write_extracts(tmp_path / "source", CLEAN_BATCH, {}, updates)
    )
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    warehouse = Warehouse(spark)
    batch_load(source, warehouse)
    deliver(inbox, line=21, order=2, price=40, batch_no=2)
    deliver(inbox, line=31, order=3, price=40, batch_no=2)
    lines.upsert_arriving_sales(source, inbox, warehouse)
    prices = dict(
        warehouse.read(FACT_SALES).select(FACT_SALES.key, "sale_price").collect()
    )
    assert (prices[21], prices[31]) == (300, 40)


def test_state_lookup_prunes_files_by_batch_keys(spark):
    state_table = Warehouse(spark)[orders.ARRIVED_ORDERS]
    ids_df = spark.range(0, 2_000_000, 1000).toDF(ORDER.key)
    state_table.append(
        ids_df.selectExpr("*", "1 AS batch_no", "NULL AS sales_order_date")
    )
    batch_state_df = read_state_for_batch(
        ids_df.filter(f"{ORDER.key} IN (5000, 6000)"), state_table
    )
    assert (
        len(state_table.read().inputFiles()) >= 8 * len(batch_state_df.inputFiles()) > 0
    )
    assert collect_sorted_rows(batch_state_df) == [(5000, 1, None), (6000, 1, None)]


def test_compaction_merges_only_small_folders_without_double_counting(spark):
    warehouse = Warehouse(spark)
    state_table = warehouse[orders.ARRIVED_ORDERS]
    daily_table = warehouse[orders.DAILY_ARRIVALS]

    def append_and_compact(start_id: int, end_id: int) -> None:
        ids_df = spark.range(start_id, end_id, numPartitions=1).toDF(ORDER.key)
        state_table.append(
            ids_df.selectExpr("*", "1 AS batch_no", "NULL AS sales_order_date"),
            progress=7,
        )
        compact_state(state_table)

    def refresh_order_count() -> int:
        apply_journal_to_totals(
            daily_table,
            state_table,
            lambda df: df.selectExpr("*", "1 AS orders"),
            ["orders"],
        )
        return daily_table.read().first().orders

    append_and_compact(10, 50_000)
    (large_folder,) = state_table.snapshot().folders
    for order in range(3):
        append_and_compact(order, order + 1)
    assert refresh_order_count() == 49_993
    for order in range(3, 9):
        append_and_compact(order, order + 1)
    assert (
        len(state_table.snapshot().folders) == 3
        and large_folder in state_table.snapshot().folders
    )
    assert {
        state_table.snapshot(n + 1).progress
        for n in range(state_table.snapshot().number)
    } == {7}
    assert (
        refresh_order_count()
        == refresh_order_count()
        == state_table.read().distinct().count()
        == 49_999
    )
