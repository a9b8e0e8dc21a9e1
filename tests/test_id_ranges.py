"""Test that ID range filters cover every ID and enable data skipping between ranges."""

import random

import pytest
from pyspark.sql import DataFrame

from tallyhouse.operators.id_ranges import build_id_range_filter
from tests.comparing import collect_sorted_rows


def make_id_df(spark, ids: list) -> DataFrame:
    return spark.createDataFrame([(value,) for value in ids], "id bigint").coalesce(1)


@pytest.mark.parametrize("max_ranges", [1, 3, 16])
def test_ranges_cover_all_non_null_ids(spark, max_ranges):
    rng = random.Random(max_ranges)
    random_ids = [rng.randrange(-(2**bits), 2**bits) for bits in range(64)]
    ids_df = make_id_df(spark, [*random_ids, -(2**63), 2**63 - 1, 0, 0, None])
    assert collect_sorted_rows(
        ids_df.filter(build_id_range_filter(ids_df, "id", max_ranges))
    ) == collect_sorted_rows(ids_df.dropna())


@pytest.mark.parametrize("ids", [[], [None]])
def test_empty_or_null_ids_match_no_rows(spark, ids):
    assert (
        spark.range(5)
        .filter(build_id_range_filter(make_id_df(spark, ids), "id"))
        .isEmpty()
    )


def test_ranges_exclude_largest_gaps(spark):
    filtered_df = spark.range(100).filter(
        build_id_range_filter(make_id_df(spark, [1, 3, 50, 90, 92]), "id", max_ranges=3)
    )
    assert [value for (value,) in collect_sorted_rows(filtered_df)] == [
        1,
        2,
        3,
        50,
        90,
        91,
        92,
    ]


def test_scan_skips_files_between_distant_ids(spark, tmp_path):
    spark.range(10_000, numPartitions=10).write.parquet(f"{tmp_path}/ids")
    filtered_df = spark.read.parquet(f"{tmp_path}/ids").filter(
        build_id_range_filter(make_id_df(spark, [5, 9995]), "id")
    )
    assert sorted(filtered_df.collect()) == [(5,), (9995,)]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2000
