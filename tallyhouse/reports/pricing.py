"""Pricing reports: promotion effectiveness, price realisation and price-volume analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import subtract_amounts, safe_divide, sum_amount
from tallyhouse.operators.joins import lookup
from tallyhouse.sales import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    get_sales_with_cost,
    get_market_sales,
    sales,
)
from tallyhouse.schema.source import NO_PROMOTION_ID, PROMOTION
from tallyhouse.sources.extracts import Extracts


def promotion_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each promotion's mean units per line to the product's unpromoted baseline that year.

    A ``unit_lift`` above 1 means more units per line under the promotion; it is null if the
    product had no unpromoted sales. Returns are excluded.
    """
    source = Extracts(spark, folder)
    mean_units = safe_divide("total_units", "line_count")
    is_unpromoted = F.col("promotion_id") == NO_PROMOTION_ID
    product_year_window = Window.partitionBy("calendar_year", "product_id")
    group_cols = ["calendar_year", "product_id", "promotion_id"]
    promoted_sales = (
        sales(source)
        .filter(
            "units_sold > 0 AND product_id IS NOT NULL AND promotion_id IS NOT NULL"
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("units_sold").alias("total_units"),
            F.sum("sale_price").alias("total_sales"),
        )
        .withColumn(
            "baseline_units",
            F.max(F.when(is_unpromoted, mean_units)).over(product_year_window),
        )
        .withColumn("unit_lift", mean_units / F.col("baseline_units"))
        .filter(~is_unpromoted)
    )
    discounts = source.current(PROMOTION).select("promotion_id", "discount")
    measure_cols = promoted_sales.columns[len(group_cols) :]
    return lookup(promoted_sales, discounts, "promotion_id").select(
        *group_cols, "discount", *measure_cols
    )


def price_realisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales as a fraction of list value by year, country and product.

    Only sales with positive units and a positive list price are included. Lines priced above list
    may indicate data entry errors.
    """
    return (
        get_sales_with_cost(Extracts(spark, folder))
        .filter("units_sold > 0 AND rrp > 0")
        .withColumn("list_value", F.expr("units_sold * rrp"))
        .groupBy("calendar_year", "country_id", "product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(sale_price > list_value) AS above_list_lines"),
            F.sum("sale_price").alias("total_sales"),
            sum_amount("list_value").alias("list_value"),
        )
        .withColumn("realisation", safe_divide("total_sales", "list_value"))
    )


def price_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Split year-over-year sales change into volume and price effects by country and product.

    For a product that enters or exits a country, the entire change is attributed to volume.
    """
    group_cols = ["calendar_year", "country_id", "product_id"]
    yearly_totals = (
        get_market_sales(Extracts(spark, folder))
        .filter("units_sold > 0 AND product_id IS NOT NULL AND country_id IS NOT NULL")
        .groupBy(*group_cols)
        .agg(F.sum("sale_price").alias("sales"), F.sum("units_sold").alias("units"))
    )
    # Emit each year's totals twice: once for that year and once as the next year's baseline.
    yoy_totals = (
        yearly_totals.withColumn("is_base", F.explode(F.lit([False, True])))
        .withColumn("calendar_year", F.expr("calendar_year + int(is_base)"))
        .filter(
            F.col("calendar_year").between(
                CALENDAR_START_DATE.year + 1, CALENDAR_END_DATE.year
            )
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("max(sales) FILTER (WHERE NOT is_base) AS sales"),
            F.expr("max(units) FILTER (WHERE NOT is_base) AS units"),
            F.expr("max(sales) FILTER (WHERE is_base) AS base_sales"),
            F.expr("max(units) FILTER (WHERE is_base) AS base_units"),
        )
    )
    sales_change = subtract_amounts("sales", "base_sales")
    volume_effect = safe_divide("(units - base_units) * base_sales", "base_units")
    price_effect = safe_divide("sales * base_units - base_sales * units", "base_units")
    return yoy_totals.select(
        *group_cols,
        sales_change.alias("sales_difference"),
        F.coalesce(volume_effect, sales_change.cast("double")).alias("volume_effect"),
        F.coalesce(price_effect, F.lit(0.0)).alias("price_effect"),
    )
