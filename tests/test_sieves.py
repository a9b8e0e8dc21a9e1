"""Tests that prefilters preserve results and keep most order lines out of a load's shuffles."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import sieves
from tallyhouse.operators.joins import Link, lookup, matching
from tallyhouse.operators.versions import (
    latest,
    get_latest_matching,
    get_latest_low_shuffle,
)
from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.modes import load
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.sources.extracts import Extracts
from tests.comparing import collect_sorted_rows
from tests.moving import Moved, moved_by_writes
from tests.sieving import NUM_LINES, make_prefilter_session, write_large_extracts


def make_edge_case_ids(session: SparkSession, seed: int) -> DataFrame:
    """Build a DataFrame of null, boundary, consecutive and sparse IDs, with up to five rows each."""
    rng = random.Random(seed)
    ids = [None, -(2**63), 2**63 - 1, *range(-200, 200), *range(0, 2**62, 2**54)]
    rows = [
        (key, n, n) for key in ids for n in range(rng.choice((0, 1, 1, 1, 1, 1, 2, 2)))
    ]
    rows += [(key, n, n) for key in (None, 7, 70) for n in range(2, 5)] + [
        (5000, 1, None)
    ]
    return session.createDataFrame(
        rows, "key bigint, value int, batch_no int"
    ).coalesce(2)


@pytest.mark.parametrize("cell_bits", [22, 3], ids=["roomy", "crowded"])
def test_prefiltered_operators_match_standard_operators(spark, monkeypatch, cell_bits):
    monkeypatch.setattr(sieves, "_CELL_BITS", cell_bits)
    session = make_prefilter_session(spark)
    join_plan = Link("key", "value", heavy=[])
    df = make_edge_case_ids(session, 1)
    ids_df = make_edge_case_ids(session, 2).selectExpr("key", "value AS other")
    ids_df = ids_df.filter("other > 0")

    def filter_even(versions_df: DataFrame) -> DataFrame:
        return versions_df.filter("value % 2 = 0")

    for actual_df, expected_df in [
        (sieves.with_ids(df, ids_df, "key"), df.join(ids_df, "key", "semi")),
        (
            sieves.prefiltered_anti_join(df, ids_df, "key"),
            df.join(ids_df, "key", "anti"),
        ),
        (
            sieves.prefiltered_left_join(df, ids_df, "key"),
            df.join(ids_df, "key", "left"),
        ),
        (
            sieves.build_parent_filter(df, ids_df, join_plan)(df),
            matching(df, ids_df, join_plan),
        ),
        (get_latest_low_shuffle(df, "key"), latest(df, "key")),
        (
            get_latest_low_shuffle(df, "key", filter_even),
            get_latest_matching(df, "key", filter_even),
        ),
    ]:
        assert actual_df.dtypes == expected_df.dtypes
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_initial_load_shuffles_lines_once_and_update_avoids_full_shuffle(
    spark, tmp_path
):
    extracts = Extracts(make_prefilter_session(spark), write_large_extracts(tmp_path))
    with moved_by_writes() as initial_metrics:
        warehouse = initialise_warehouse(extracts.as_of(1))
    with moved_by_writes() as update_metrics:
        load(extracts, warehouse, from_date=date(2016, 12, 1), reload_sales=True)
    fact_df = warehouse.read(FACT_SALES)
    assert collect_sorted_rows(fact_df.groupBy("sale_price").count()) == [
        (50, NUM_LINES - 1),
        (60, 1),
    ]
    assert (
        sum(initial_metrics.shuffled) < 1.6 * NUM_LINES
        and sum(update_metrics.shuffled) < 0.6 * NUM_LINES
    )
    footer = pq.read_metadata(fact_df.inputFiles()[0].removeprefix("file:"))
    assert footer.row_group(0).column(0).compression == "ZSTD"


def test_join_for_writing_uses_one_partition_per_million_rows(spark):
    session = make_prefilter_session(spark)
    num_partitions = session.sparkContext.defaultParallelism + 3
    join_plan = Link("key", "id", heavy=[]).for_writing(
        session.range(num_partitions * 10**6)
    )
    df = session.range(9000).selectExpr("id", "id DIV 3 AS key")
    joined_df = lookup(
        df, session.range(3000).selectExpr("id AS key", "id AS value"), join_plan
    )
    assert joined_df.rdd.getNumPartitions() == num_partitions
    assert sorted(Moved().run(joined_df).shuffled) == [3000, 9000]
