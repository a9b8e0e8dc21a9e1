"""Exact item co-occurrence counts and frequent itemsets, with no limit on basket size.

A basket is a sorted array of distinct items, so its length is bounded by the catalogue size
regardless of the input row count. Pairs are counted with a matrix product inside each task instead
of being exploded into rows. Larger itemsets grow one item at a time, using only frequent pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import attach, matching, union_all
from tallyhouse.session import materialise


def build_baskets(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Collect each basket's sorted, distinct ``items``. Nulls are dropped, so it may be empty."""
    return (
        df.dropna(subset=[basket_col])
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
        .select("items")
    )


def count_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing both ``item_a`` and ``item_b``, for ``item_a <= item_b``.

    This is the upper triangle of ``X.T @ X`` for the basket-by-item matrix ``X``; the diagonal
    holds each item's basket count. Each Arrow batch emits partial counts, one sparse matrix
    row at a time, and Spark sums them.
    """

    # Nested so that it is serialised with the task and executors do not need this package.
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_lists = batch["items"]
            exploded = pa.table(
                {
                    "item": item_lists.flatten(),
                    "basket": item_lists.value_parent_indices(),
                }
            )
            by_item = exploded.group_by("item", use_threads=False).aggregate(
                [("basket", "list")]
            )
            for item, basket_indices in zip(
                by_item["item"].to_numpy(), by_item["basket_list"], strict=True
            ):
                co_items = item_lists.take(basket_indices.values).flatten().to_numpy()
                paired_items, counts = np.unique(
                    co_items[co_items >= item], return_counts=True
                )
                columns = [np.full(len(paired_items), item), paired_items, counts]
                yield pa.record_batch(columns, names=["item_a", "item_b", "baskets"])

    return (
        baskets.mapInArrow(count_pairs, "item_a bigint, item_b bigint, baskets bigint")
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find each sorted ``itemset`` of 2 to ``max_size`` items in at least ``min_baskets`` baskets.

    ``baskets`` is scanned once per itemset size, so it should be materialised.
    """
    is_frequent = F.col("baskets") >= min_baskets
    pairs = materialise(
        count_co_occurrences(baskets).filter("item_a < item_b").filter(is_frequent)
    )
    paired_items = pairs.groupBy(F.col("item_a").alias("last")).agg(
        F.collect_list("item_b").alias("partners")
    )
    levels = [pairs.selectExpr("array(item_a, item_b) AS itemset", "baskets")]
    singletons = baskets.filter("size(items) > 2").selectExpr(
        "items", "explode(items) AS last"
    )
    occurrences = _extend_itemsets(
        singletons.withColumn("itemset", F.array("last")), paired_items
    )
    for _ in range(2, max_size):
        candidates = _extend_itemsets(occurrences, paired_items)
        counts = candidates.groupBy("itemset").agg(F.count("*").alias("baskets"))
        levels.append(materialise(counts.filter(is_frequent)))
        occurrences = matching(candidates, levels[-1], "itemset")
    return union_all(levels)


def _extend_itemsets(occurrences: DataFrame, paired_items: DataFrame) -> DataFrame:
    """Extend each itemset by each item in its basket that forms frequent pairs with all members."""
    return (
        attach(occurrences.filter("size(items) > 1"), paired_items, "last")
        .selectExpr("itemset", "array_intersect(partners, items) AS items")
        .selectExpr("itemset", "items", "explode(items) AS last")
        .withColumn("itemset", F.concat("itemset", F.array("last")))
    )
