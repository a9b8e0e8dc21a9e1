"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import discover_jobs
from tallyhouse.operators.joins import attach, lookup, matching, plan_join, unmatched
from tallyhouse.operators.versions import latest
from tallyhouse.planning import targets
from tallyhouse.plans.publishing import SALES_BY_MARKET, cluster_facts_by_market
from tallyhouse.reports.products import frequent_product_sets, product_pair_affinity
from tallyhouse.sales import CALENDAR_END_DATE
from tallyhouse.schema.table import Field, Partition, Table
from tallyhouse.sources.extracts import Extracts
from tallyhouse.statements import get_job_sql
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql
from tests.samples import CLEAN_BATCH, write_extracts


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@pytest.fixture
def cluster(spark) -> SparkSession:
    """Return a session with thresholds lowered so that small inputs get cluster-scale plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def make_skewed_df(session: SparkSession, hot_key: str = "0") -> DataFrame:
    """Build a DataFrame in which a third of the rows share one hot key."""
    df = session.range(90_000, numPartitions=8)
    return df.selectExpr("id", f"IF(id % 3 = 0, {hot_key}, id) AS key")


@pytest.mark.parametrize("join", [lookup, attach, matching, unmatched])
def test_skew_join_applies_between_aggregations_on_join_key(cluster, join):
    parent_df = latest(
        cluster.range(1000).selectExpr("id AS key", "1 AS value", "1 batch_no"), "key"
    )
    totals_df = join(make_skewed_df(cluster), parent_df, "key").groupBy("key").sum()
    assert "skew=true" in get_executed_plan(totals_df.select(F.max(F.hash("*"))))


def test_skewed_partition_is_written_by_multiple_tasks(cluster):
    fields = (Field("id", "bigint"), Field("key", "bigint"))
    table = Table("hot", fields, partitions=(Partition("part", "sign(key)"),))
    stored_df = Warehouse(cluster).store(table, make_skewed_df(cluster))
    assert sum("part=0" in path for path in stored_df.inputFiles()) > 1


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize("join", [lookup, attach, matching, unmatched])
def test_planned_join_salts_hot_key_without_aqe(cluster, join, hot_key):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    cluster.conf.set("spark.sql.shuffle.partitions", "16")
    df = make_skewed_df(cluster, hot_key)
    parent_df = cluster.range(0, 90_000, 2).toDF("key")
    joined_df = join(df, parent_df, plan_join(df, parent_df))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("id"))
        .collect()
    )
    _, counts, sums = zip(*partition_stats, strict=True)
    assert max(counts) < 10_000
    unsalted_totals = join(df, parent_df, "key").agg(F.count("*"), F.sum("id")).first()
    assert (sum(counts), sum(sums)) == unsalted_totals


def test_planned_join_without_hot_keys_shuffles_each_side_once(cluster):
    df = cluster.range(9000).selectExpr("id", "id % 1000 AS key")
    versions_df = cluster.range(2000).selectExpr(
        "id % 1000 AS key", "id AS value", "id AS batch_no"
    )
    joined_df = lookup(df, latest(versions_df, "key"), plan_join(df, versions_df))
    totals_df = joined_df.groupBy("key").sum("value")
    assert get_executed_plan(totals_df).count("Exchange hashpartitioning") == 2
    assert dict(totals_df.collect()) == {key: 9 * (key + 1000) for key in range(1000)}


def test_only_small_parents_are_broadcast(spark):
    assert plan_join(make_skewed_df(spark), spark.range(1000).toDF("key")).broadcast
    assert not plan_join(
        make_skewed_df(spark), spark.range(10**7).toDF("key")
    ).broadcast


def test_parent_with_small_files_but_many_rows_is_not_broadcast(spark, tmp_path):
    writer = (
        spark.range(5 * 10**6).toDF("key").write.option("parquet.writer.version", "v2")
    )
    writer.parquet(f"{tmp_path}/parent")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("parent/*.parquet")) < 10**6
    )
    assert not plan_join(
        make_skewed_df(spark), spark.read.parquet(f"{tmp_path}/parent")
    ).broadcast


@pytest.mark.parametrize(("length", "is_small"), [(10, True), (20_000, False)])
def test_broadcast_decision_uses_uncompressed_string_size(
    spark, tmp_path, length, is_small
):
    note_expr = f"IF(id = 0, NULL, repeat('x', {length})) AS note"
    spark.range(1000).selectExpr("id AS key", note_expr).write.parquet(
        f"{tmp_path}/parent"
    )
    join_plan = plan_join(
        make_skewed_df(spark), spark.read.parquet(f"{tmp_path}/parent")
    )
    assert join_plan.broadcast == is_small


@pytest.mark.parametrize(
    "name",
    [
        "sales_against_kpi",
        "stale_market_audit",
        "profit_rollup",
        "monthly_sales_trend",
        "price_volume_bridge",
        "promotion_effectiveness",
        "kpi_reached_date",
        "hire_cohort_sales",
        "phase_kpi_by_month",
    ],
)
def test_reports_scan_order_lines_once_without_broadcast(cluster, data_dir, name):
    plan = get_executed_plan(discover_jobs()[name](cluster, f"{data_dir}/sf0.001"))
    assert plan.count("sales_order_line_item.parquet") == 1
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_deduplicates_before_shuffle_and_prunes_unused_columns(cluster, data_dir):
    plan = get_executed_plan(
        discover_jobs()["total_yearly_sales"](cluster, f"{data_dir}/sf0.001")
    )
    assert "partial_max_by(sale_price" in plan
    assert "promotion_id" not in plan and "sales_order_number" not in plan


def test_start_date_filter_is_pushed_down(cluster, data_dir):
    plan = get_executed_plan(
        Extracts(cluster, f"{data_dir}/sf0.001").orders_since(CALENDAR_END_DATE)
    )
    assert f"GreaterThanOrEqual(sales_order_date,{CALENDAR_END_DATE})" in plan


def test_market_filter_prunes_partitions(cluster, tmp_path):
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        cluster_facts_by_market(
            cluster, write_extracts(tmp_path / "source", CLEAN_BATCH), output_dir
        )
    stored_df = cluster.read.parquet(f"{output_dir}/{SALES_BY_MARKET.name}")
    market_df = stored_df.filter("country_id = 1 AND segment_id = 1")
    assert market_df.count() == 3
    assert re.search(
        r"PartitionFilters: \[[^]]*country_id[^]]*segment_id",
        get_executed_plan(market_df),
    )


def test_distributed_kpi_allocation_matches_reference_sql(scattered, data_dir):
    job = targets.allocate_kpi_to_products
    folder = f"{data_dir}/sf0.001"
    assert_results_equal(
        job(scattered, folder).toArrow(), run_sql(folder, get_job_sql(job))
    )


def test_large_order_of_infrequent_products_avoids_pair_explosion(spark, tmp_path):
    # A synthetic order whose products would form five billion pairs.
    purchases = [(1, product_id) for product_id in range(100_000)] + [
        (2, 1),
        (2, 2),
        (3, -1),
        (4, 1),
    ]
    lines = [
        (line_id, order_id, 1, 0, product_id, 1, 5)
        for line_id, (order_id, product_id) in enumerate(purchases)
    ]
    folder = write_extracts(tmp_path, {"sales_order_line_item": lines})
    (pair,) = collect_sorted_rows(product_pair_affinity(spark, folder))
    assert pair == pytest.approx((1, 2, 2, 2 / 3, 4 / 3))
    assert collect_sorted_rows(frequent_product_sets(spark, folder)) == [
        ("1,2", 2, 2, 0.5)
    ]
