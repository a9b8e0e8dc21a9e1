"""Approximate reports with known error bounds, based on mergeable sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sales import get_attributed_sales, sales, get_sales_with_profit
from tallyhouse.schema.source import ORDER_LINE
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import Extracts

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Number of tasks that partially merge the frequent-items sketches before the final merge.
_MERGE_TASKS = 256


def approx_distinct_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct orders and salespeople for each product.

    Each product has one row per year, plus a row with a null year that merges the yearly sketches.
    """
    sketches = (
        sales(Extracts(spark, folder))
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", "calendar_year")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("sales_order_id", _REGISTER_BITS).alias("orders"),
            F.hll_sketch_agg("sales_person_id", _REGISTER_BITS).alias("people"),
        )
    )
    group_cols = ["product_id", "calendar_year"]
    return sketches.groupingSets([group_cols, ["product_id"]], *group_cols).agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("approx_people"),
    )


def approx_profit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of profit per line for each year and country.

    Each estimate is an observed value with a rank error of at most 0.1% of the group's line count.
    """
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "profit", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        get_sales_with_profit(Extracts(spark, folder))
        .groupBy("calendar_year", "country_id")
        .agg(
            F.count("*").alias("line_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def approx_busiest_sellers(
    spark: SparkSession, folder: str, inverse_support: int = 1000
) -> DataFrame:
    """Estimate heavy hitters: salesperson-product pairs in at least ``1 / inverse_support`` of sales.

    There are no false negatives, and no pair below half the threshold is reported. Individual
    pairs are never shuffled: each task keeps a frequent-items sketch of ``10 * inverse_support``
    counters, whose count error is less than a quarter of the threshold.
    """
    num_counters = 10 * inverse_support
    pair_expr = "concat(sales_person_id, ',', product_id)"
    sketch = (
        get_attributed_sales(Extracts(spark, folder))
        .withColumn("merge_task", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(f"approx_top_k_accumulate({pair_expr}, {num_counters}) s"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr(f"approx_top_k_combine(s, {num_counters}) AS s"),
        )
    )
    return (
        sketch.selectExpr(
            "lines", f"inline(approx_top_k_estimate(s, {2 * inverse_support}))"
        )
        .filter(f"count * {inverse_support} >= 0.75 * lines")
        .selectExpr(
            "bigint(split_part(item, ',', 1)) AS sales_person_id",
            "bigint(split_part(item, ',', 2)) AS product_id",
            "count AS approx_lines",
        )
    )


def audit_sample_by_value(
    spark: SparkSession, folder: str, size: int = 2000, seed: int = 0
) -> DataFrame:
    """Sample about ``size`` sales for audit, with probability proportional to absolute amount.

    The sum of amounts weighted by ``sample_weight`` estimates the total. Sampling hashes the line
    ID and seed, so it is deterministic regardless of partitioning or task retries.
    """
    amounts = sales(Extracts(spark, folder)).select(ORDER_LINE.key, "sale_price")
    amounts = materialise(amounts.filter("sale_price <> 0"))
    total_abs_sales = amounts.selectExpr("double(sum(abs(sale_price)))").scalar()
    weight = F.greatest(
        total_abs_sales / F.expr(f"double(abs(sale_price) * {size})"), F.lit(1.0)
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(ORDER_LINE.key, F.lit(seed)), 11) / 2**53
    )
    return amounts.withColumn("sample_weight", weight).filter(
        uniform_hash * F.col("sample_weight") < 1
    )
