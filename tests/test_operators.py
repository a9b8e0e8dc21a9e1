"""Tests comparing the generic operators with brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window

from tallyhouse.operators.baskets import (
    build_baskets,
    count_co_occurrences,
    find_frequent_itemsets,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import attach, lookup, matching, unmatched
from tallyhouse.operators.ranking import percentiles, with_rank
from tallyhouse.operators.series import fill_gaps, exponential_smoothing
from tallyhouse.operators.versions import (
    latest,
    get_latest_matching,
    get_changed_versions,
)
from tests.comparing import collect_sorted_rows

histories = st.dictionaries(
    st.tuples(st.integers(1, 4), st.integers(-1, 3)), st.none() | st.integers(0, 2)
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(history=histories)
def test_latest_version_is_selected_even_if_value_is_null(spark, history):
    rows = [(key, value, batch_no) for (key, batch_no), value in history.items()]
    versions_df = spark.createDataFrame(rows * 2, "id int, value int, batch_no int")
    expected = sorted(
        {key: history[key, batch_no] for key, batch_no in sorted(history)}.items()
    )
    assert collect_sorted_rows(latest(versions_df, "id")) == expected
    filtered_df = get_latest_matching(
        versions_df, "id", lambda df: df.filter("value > 0")
    )
    assert collect_sorted_rows(filtered_df) == [
        (key, value) for key, value in expected if value
    ]


def test_changed_versions_skip_consecutive_duplicates_but_keep_reverts(spark):
    rows = [
        (1, value, batch_no) for batch_no, value in enumerate([None, None, 5, 5, None])
    ]
    versions_df = spark.createDataFrame(rows * 2, "id int, value int, batch_no int")
    assert collect_sorted_rows(
        get_changed_versions(versions_df, "id").select("batch_no")
    ) == [(0,), (2,), (4,)]


def test_null_join_keys_match_only_when_null_safe(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    parent_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert collect_sorted_rows(lookup(df, parent_df, "key")) == [
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert collect_sorted_rows(attach(df, parent_df, "key")) == [(1, "one")]
    assert collect_sorted_rows(attach(df, parent_df, "key", null_safe=True)) == [
        (1, "one"),
        (None, "none"),
    ]
    assert collect_sorted_rows(matching(df, parent_df.union(parent_df), "key")) == [
        (1,)
    ]
    assert collect_sorted_rows(unmatched(df, parent_df, "key")) == [(2,), (None,)]


@pytest.fixture(scope="module")
def amounts() -> list[tuple]:
    """Return ties, near ties, mixed signs and extremes in three groups, plus a single-row group."""
    rng = random.Random(0)
    centres = [0, 0, 1, -1, 10**6, -(10**6), 10**20]
    values = [
        rng.choice(centres) + Decimal(rng.randint(-9, 9)) / 10000 for _ in range(600)
    ]
    return [(rng.choice((1, 2, None)), value) for value in [*values, None]] + [
        (3, Decimal(7))
    ]


def test_ranks(spark, amounts):
    df = spark.createDataFrame(amounts, "g int, value decimal(29,4)")
    ranked = with_rank(df, ["g"], "value", "rank").collect()
    assert Counter(row[:2] for row in ranked) == Counter(amounts)
    for group, value, rank in ranked:
        group_values = [v for g, v in amounts if g == group and v is not None]
        assert rank == (
            None if value is None else 1 + sum(other > value for other in group_values)
        )


def test_percentiles(spark, amounts):
    percents = [1, 50, 90, 99, 100]
    df = spark.createDataFrame(amounts, "g int, value decimal(29,4)")
    result = percentiles(df, ["g"], "value", percents).collect()
    assert len(result) == 4
    for group, count, *actual in result:
        values = sorted(v for g, v in amounts if g == group and v is not None)
        assert count == len(values)
        assert actual == [
            values[math.ceil(count * percent / 100) - 1] for percent in percents
        ]


def test_gaps_are_filled_with_zero(spark):
    rows = [(1, date(2016, 11, 1), 4), (1, date(2017, 1, 1), 2)]
    series_df = spark.createDataFrame(rows, "g int, month date, units int")
    filled_df = fill_gaps(series_df, ["g"], "month", "month", until=date(2017, 2, 1))
    actual = [(day.month, units) for _, day, units in collect_sorted_rows(filled_df)]
    assert actual == [(11, 4), (12, 0), (1, 2), (2, 0)]


def test_smoothing_matches_recurrence_relation(spark):
    values = [9] + [0] * 150 + [30000, 1, 0, 7] * 10
    series_df = spark.createDataFrame(list(enumerate(values)), "age int, value int")
    levels_df = series_df.select(
        "age",
        exponential_smoothing("value", "age", Window.orderBy("age"), 0.2, len(values)),
    )
    level = values[0]
    for value, (_, actual) in zip(values, collect_sorted_rows(levels_df), strict=True):
        level = 0.2 * value + 0.8 * level
        assert math.isclose(actual, level, rel_tol=1e-12)


def test_smoothing_raises_if_weights_would_overflow(spark):
    with pytest.raises(ValueError):
        exponential_smoothing("value", "age", Window.orderBy("age"), 0.99, 200)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(0).sample(range(-100, 200), 300)
    edges = [*pairwise(path_nodes), *[(999, leaf) for leaf in range(500, 600)]]
    edges += [(701, 702), (702, 703), (703, 701), (702, 701), (800, 800), (801, None)]
    components = [sorted(path_nodes), [*range(500, 600), 999], [701, 702, 703]]
    roots_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert collect_sorted_rows(roots_df) == sorted(
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    )


def test_co_occurrences_and_frequent_itemsets(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(0)
    orders = [rng.choices(range(-1, 11), k=rng.randint(1, 9)) for _ in range(80)]
    orders.append(list(range(-1, 25)))
    rows = [(order_id, item) for order_id, items in enumerate(orders) for item in items]
    null_item_rows = [(order_id, None) for order_id in range(500)]
    df = session.createDataFrame(
        [*rows, (None, 1), *null_item_rows], "basket int, item bigint"
    )
    baskets = build_baskets(df, "basket", "item")

    counts = Counter(
        itemset
        for items in orders
        for size in range(1, 5)
        for itemset in combinations(sorted(set(items)), size)
    )
    expected_pairs = sorted(
        (itemset[0], itemset[-1], n)
        for itemset, n in counts.items()
        if len(itemset) <= 2
    )
    assert collect_sorted_rows(count_co_occurrences(baskets)) == expected_pairs
    expected_itemsets = sorted(
        (list(itemset), n)
        for itemset, n in counts.items()
        if len(itemset) > 1 and n >= 5
    )
    assert (
        collect_sorted_rows(find_frequent_itemsets(baskets, min_baskets=5, max_size=4))
        == expected_itemsets
    )
