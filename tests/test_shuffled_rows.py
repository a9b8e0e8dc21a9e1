"""Tests for the number of rows shuffled by individual pipeline steps."""

import pytest
from tallyhouse.plans.recovery import compute_daily_control_totals
from tallyhouse.quality.integrity import compute_column_profile
from tallyhouse.schema.table import Field, Table
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.moving import moved_by_writes
from tests.sieving import make_prefilter_session


def test_column_profile_counts_distinct_integers_without_full_shuffle(spark):
    table = Table(
        "numbers",
        (Field("id", "bigint"), Field("part", "int"), Field("note", "string")),
    )
    exprs = "id", "IF(id < 0, id DIV 2, NULL) AS part", "string(id % 2) AS note"
    warehouse = Warehouse(spark)
    warehouse.store(table, spark.range(-5000, 5000).selectExpr(*exprs))
    with moved_by_writes() as metrics:
        metrics.run(
            profile_df := compute_column_profile(warehouse, [table]).drop("table_name")
        )
    expected_counts = [("id", 10_000, 10_000, 10_000), ("note", 10_000, 10_000, 3)]
    assert collect_sorted_rows(profile_df) == [
        *expected_counts,
        ("part", 10_000, 5000, 2501),
    ]
    assert sum(metrics.shuffled) < 1000


def test_control_totals_detect_duplicate_line_without_full_shuffle(spark):
    exprs = "id % 2 AS sales_order_date", "2 AS sale_price", "1 AS profit"
    fact_df = (
        make_prefilter_session(spark)
        .range(9001)
        .selectExpr("id % 9000 AS sales_order_line_item_id", *exprs)
    )
    with moved_by_writes() as metrics:
        metrics.run(totals_df := compute_daily_control_totals(fact_df))
    assert collect_sorted_rows(totals_df) == [
        (0, 4501, 4500, 9002, 4501),
        (1, 4500, 4500, 9000, 4500),
    ]
    assert sum(metrics.shuffled) < 1500
