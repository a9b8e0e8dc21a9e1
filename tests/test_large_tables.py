"""Test shuffle volume and file layout for loads and maintenance jobs on large tables."""

import pyarrow.parquet as pq

from tallyhouse.operators.joins import copartition
from tallyhouse.plans.compaction import compact
from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.modes import load
from tallyhouse.plans.restatement import restate_profit
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.moving import moved_by_writes
from tests.sieving import NUM_LINES, make_prefilter_session, write_large_extracts


def test_full_join_partition_count_scales_with_row_count(spark):
    num_rows = 500_000 * (num_partitions := spark.sparkContext.defaultParallelism + 3)
    left_df, right_df = copartition(spark.range(6), spark.range(3, 9), "id", num_rows)
    joined_df = left_df.join(right_df, "id", "full")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 2
        and joined_df.rdd.getNumPartitions() == num_partitions
    )
    assert sorted(row.id for row in joined_df.collect()) == list(range(9))


def test_compaction_clusters_large_fact_by_market_without_shuffle(spark):
    column_exprs = dict.fromkeys(FACT_SALES.columns, "id") | {
        "sales_order_date": "make_date(2015 + id % 2, 1, 1)",
        "country_id": "id % 7",
        "segment_id": "id % 5",
    }
    warehouse = Warehouse(make_prefilter_session(spark))
    ids_df = warehouse.spark.range(NUM_LINES, numPartitions=6)
    sales_df = ids_df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
    )
    original_rows = collect_sorted_rows(warehouse.store(FACT_SALES, sales_df))
    with moved_by_writes() as metrics:
        compact(warehouse)
    assert (
        sum(metrics.shuffled) == 0
        and collect_sorted_rows(warehouse.read(FACT_SALES)) == original_rows
    )

    footers = [
        pq.read_metadata(f.removeprefix("file:"))
        for f in warehouse[FACT_SALES].data_files()
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    for column_index in map(FACT_SALES.columns.index, FACT_SALES.sort_by):
        group_stats = [
            (group, group.column(column_index).statistics) for group in row_groups
        ]
        row_groups = [
            group for group, stats in group_stats if stats.min <= 3 <= stats.max
        ]
    assert (
        len(footers) == 4
        and 0 < sum(group.num_rows for group in row_groups) < NUM_LINES / 4
    )


def test_reload_shuffles_line_items_twice_and_stored_rows_once(spark, tmp_path):
    extracts = Extracts(make_prefilter_session(spark), write_large_extracts(tmp_path))
    warehouse = initialise_warehouse(extracts.as_of(FULL_EXTRACT_BATCH))
    with moved_by_writes() as metrics:
        outcomes_df = load(extracts, warehouse, reload_sales=True).outcomes
    counts = dict(outcomes_df.groupBy("outcome").count().collect())
    assert counts == {"changed": 1, "unchanged": NUM_LINES - 1}
    assert sum(metrics.shuffled) // NUM_LINES <= 3


def test_storing_and_restating_sales_shuffles_line_items_once(spark, tmp_path):
    with moved_by_writes() as metrics:
        metrics.run(
            restate_profit(
                make_prefilter_session(spark), write_large_extracts(tmp_path)
            )
        )
    assert sum(metrics.shuffled) // NUM_LINES <= 1
