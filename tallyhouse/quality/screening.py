"""Detect order lines that cannot be loaded as sales facts, and likely data entry errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_amount
from tallyhouse.functions.text import normalise_order_number
from tallyhouse.operators.constraints import reject_by_rules
from tallyhouse.operators.joins import attach
from tallyhouse.operators.versions import get_earliest_versions
from tallyhouse.plans.enrichment import validate_order_lines
from tallyhouse.sales import COST_RULES, get_sales_with_cost, sales
from tallyhouse.schema.source import ORDER, ORDER_LINE, PROMOTION
from tallyhouse.schema.table import Field, Table
from tallyhouse.schema.warehouse import STAGE_ORDER_LINE
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.warehouse import Warehouse

QUARANTINED_LINES = Table(
    "quarantined_lines", (*STAGE_ORDER_LINE.fields, Field("reason", "string"))
)


def screen_sales_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine order lines that fail validation, recording the rejection reason.

    The reason is the first rule that fails. Rules are checked in this sequence: order and date,
    the line's own values, salesperson, product and promotion, and finally cost.
    """
    source = Extracts(spark, folder)
    invalid_lines = validate_order_lines(source.current(ORDER_LINE), source).filter(
        "reason IS NOT NULL"
    )
    quarantined = Warehouse(spark, output).store(QUARANTINED_LINES, invalid_lines)
    return quarantined.select(ORDER_LINE.key, ORDER.key, "sale_price", "reason")


def cost_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report cost table gaps that prevent sales from loading, by product and country.

    A pair is reported if it has no cost row, multiple cost rows, or one with a null price.
    ``total_sales`` is the sales amount that fixing the gap would allow to load.
    """
    sales_with_cost = get_sales_with_cost(Extracts(spark, folder)).dropna(
        subset=["product_id", "country_id"]
    )
    return (
        reject_by_rules(sales_with_cost, COST_RULES)
        .filter("reason IS NOT NULL")
        .fillna({"cost_rows": 0})
        .groupBy(
            "product_id", "country_id", F.col("reason").alias("problem"), "cost_rows"
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sale_price").alias("total_sales"),
            F.min("sales_order_date").alias("first_date"),
            F.max("sales_order_date").alias("last_date"),
        )
    )


def duplicate_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that reuse the number of an order with a lower ID, with their sales totals.

    These orders may have been entered twice. The comparison ignores case and leading or trailing
    spaces, and blank order numbers never match.
    """
    source = Extracts(spark, folder)
    orders = source.current(ORDER).select(
        ORDER.key, normalise_order_number("sales_order_number").alias("order_number")
    )
    reused_numbers = (
        orders.groupBy("order_number")
        .agg(F.min(ORDER.key).alias("first_order_id"), F.count("*").alias("orders"))
        .filter("orders > 1")
        .drop("orders")
    )
    duplicates = attach(orders, reused_numbers, "order_number").filter(
        "sales_order_id > first_order_id"
    )
    duplicates = materialise(duplicates)
    order_totals = (
        source.lines_of(duplicates)
        .groupBy(ORDER.key)
        .agg(
            F.count("*").alias("line_count"),
            sum_amount("sale_price").alias("total_sales"),
        )
    )
    return duplicates.join(order_totals, ORDER.key, "left").fillna(
        0, ["line_count", "total_sales"]
    )


def promotion_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise, per promotion, the sales whose product or year does not match the promotion.

    A null product or year on a promotion matches any value. A sale with both mismatches is
    counted once in ``wrong_lines``.
    """
    source = Extracts(spark, folder)
    promotions = source.current(PROMOTION).withColumnRenamed(
        "product_id", "offered_product_id"
    )
    product_mismatch = F.expr("product_id <> offered_product_id")
    year_mismatch = F.expr("calendar_year <> promotion_year")
    return (
        attach(sales(source), promotions, PROMOTION.key)
        .filter(product_mismatch | year_mismatch)
        .groupBy(PROMOTION.key)
        .agg(
            F.count_if(product_mismatch).alias("wrong_product_lines"),
            F.count_if(year_mismatch).alias("wrong_year_lines"),
            F.count("*").alias("wrong_lines"),
            F.sum("sale_price").alias("wrong_sales"),
        )
    )


def orders_dated_ahead(
    spark: SparkSession, folder: str, max_days: int = 14
) -> DataFrame:
    """Return new orders dated more than ``max_days`` after the median date of their weekly batch.

    Loading such an order advances the watermark past the orders of later weeks, so correct its
    date first. ``usual_date`` is the median date of a batch's new orders, computed from daily
    counts. There is no upper bound on the dates reported.
    """
    new_orders = get_earliest_versions(
        Extracts(spark, folder).versions(ORDER).drop("sales_order_number"), ORDER.key
    )
    new_orders = materialise(
        new_orders.filter(
            f"batch_no > {FULL_EXTRACT_BATCH} AND sales_order_date IS NOT NULL"
        )
    )
    median_date = F.expr(
        "date_from_unix_date(int(median(unix_date(sales_order_date)))) AS usual_date"
    )
    return (
        attach(new_orders, new_orders.groupBy("batch_no").agg(median_date), "batch_no")
        .withColumn("days_ahead", F.datediff("sales_order_date", "usual_date"))
        .filter(F.col("days_ahead") > max_days)
    )
