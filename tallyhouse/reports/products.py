"""Product reports: ABC classification and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, sum_amount
from tallyhouse.operators.baskets import (
    build_baskets,
    count_co_occurrences,
    find_frequent_itemsets,
)
from tallyhouse.operators.joins import attach, lookup
from tallyhouse.sales import sales
from tallyhouse.schema.source import ORDER_LINE
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import Extracts

# Cumulative percentages of yearly sales. A product is assigned the first class whose threshold
# has not been reached by the products ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}

# Co-occurrence in fewer orders than this is treated as noise.
MIN_SHARED_ORDERS = 2


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign yearly ABC (Pareto) classes: A for the top 80% of sales, B for the next 15%.

    The rest are class C. A product that crosses a threshold stays in the higher class. Products
    with zero or negative total sales are excluded.
    """
    year_window = Window.partitionBy("calendar_year")
    cumulative_window = year_window.orderBy(F.desc("total_sales"), "product_id")
    when_clauses = " ".join(
        f"WHEN (through - total_sales) * 100 < whole * {percent} THEN '{name}'"
        for name, percent in ABC_THRESHOLDS.items()
    )
    return (
        sales(Extracts(spark, folder))
        .filter("product_id IS NOT NULL")
        .groupBy("calendar_year", "product_id")
        .agg(sum_amount("sale_price").alias("total_sales"))
        .filter("total_sales > 0")
        .withColumn("through", F.sum("total_sales").over(cumulative_window))
        .withColumn("whole", F.sum("total_sales").over(year_window))
        .withColumn("cumulative_share", safe_divide("through", "whole"))
        .withColumn("abc_class", F.expr(f"CASE {when_clauses} ELSE 'C' END"))
        .drop("through", "whole")
    )


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confidence and lift for product pairs ordered together, to guide cross-selling.

    ``confidence`` is the fraction of the first product's orders that also contain the second. A
    ``lift`` above 1 means the pair co-occurs more often than expected by chance.
    """
    baskets = _baskets(Extracts(spark, folder))
    counts = materialise(
        count_co_occurrences(baskets).filter(F.col("baskets") >= MIN_SHARED_ORDERS)
    )
    pairs = counts.filter("item_a < item_b")
    for item_col in ("item_a", "item_b"):
        item_counts = counts.filter("item_a = item_b").selectExpr(
            item_col, f"baskets AS {item_col}_baskets"
        )
        pairs = lookup(pairs, item_counts, item_col)
    confidence = safe_divide("baskets", "item_a_baskets")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets").alias("order_count"),
        confidence.alias("confidence"),
        (confidence * baskets.count() / F.col("item_b_baskets")).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    folder: str,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent product itemsets as candidates for bundling.

    An itemset must appear in at least two orders and meet ``min_support``. Counts are exact. An
    infrequent product cannot be part of a frequent itemset, so it is pruned before baskets are built.
    """
    lines = Extracts(spark, folder).current(ORDER_LINE)
    purchases = lines.filter(
        "units_sold > 0 AND sales_order_id IS NOT NULL AND product_id IS NOT NULL"
    )
    purchases = materialise(purchases.select("sales_order_id", "product_id").distinct())
    order_count = purchases.select("sales_order_id").distinct().count()
    min_orders = max(MIN_SHARED_ORDERS, math.ceil(min_support * order_count))
    frequent_products = (
        purchases.groupBy("product_id").count().filter(F.col("count") >= min_orders)
    )
    purchases = attach(purchases, frequent_products, "product_id")
    baskets = materialise(build_baskets(purchases, "sales_order_id", "product_id"))
    return find_frequent_itemsets(baskets, min_orders, max_size).select(
        F.expr("array_join(CAST(itemset AS array<string>), ',') AS product_ids"),
        F.size("itemset").alias("set_size"),
        F.col("baskets").alias("order_count"),
        (F.col("baskets") / order_count).alias("support"),
    )


def _baskets(source: Extracts) -> DataFrame:
    """Build a basket of products for each order, excluding returns and lines with no units.

    A product that only ever appears in one order cannot co-occur with another in two orders. It is
    pruned before the baskets are built, but its order still counts as a basket.
    """
    item_expr = F.expr(
        "IF(min(sales_order_id) < max(sales_order_id), product_id, NULL) AS item"
    )
    items = source.versions(ORDER_LINE).groupBy("product_id").agg(item_expr)
    purchases = attach(
        source.current(ORDER_LINE).filter("units_sold > 0"), items, "product_id"
    )
    return materialise(build_baskets(purchases, "sales_order_id", "item"))
