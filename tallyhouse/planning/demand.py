"""Estimate the demand level for each product and country."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.series import fill_gaps, exponential_smoothing
from tallyhouse.sales import (
    CALENDAR_START_DATE,
    REVIEW_YEAR,
    get_calendar_orders,
    join_lines_to_orders,
    with_market,
)
from tallyhouse.schema.source import ORDER_LINE
from tallyhouse.sources.extracts import Extracts


def smooth_product_demand(
    spark: SparkSession, folder: str, last_year: int = REVIEW_YEAR, alpha: float = 0.2
) -> DataFrame:
    """Exponentially smooth monthly units per product and country, starting at the first sale.

    ``alpha`` is the smoothing factor. Months without sales count as zero, so the level decays.
    Product returns are excluded.
    """
    source = Extracts(spark, folder)
    series_keys = ["product_id", "country_id"]
    orders = get_calendar_orders(source).filter(F.col("calendar_year") <= last_year)
    monthly = (
        join_lines_to_orders(
            source.current(ORDER_LINE), with_market(orders, source), source
        )
        .filter("units_sold > 0 AND product_id IS NOT NULL AND country_id IS NOT NULL")
        .groupBy(
            *series_keys, F.trunc("sales_order_date", "month").alias("month_start")
        )
        .agg(F.sum("units_sold").alias("total_units"))
    )
    window = Window.partitionBy(*series_keys).orderBy("month_start")
    max_months = 12 * (last_year - CALENDAR_START_DATE.year + 1)
    return (
        fill_gaps(
            monthly, series_keys, "month_start", "month", until=date(last_year, 12, 1)
        )
        .withColumn("age", F.row_number().over(window) - 1)
        .withColumn(
            "demand_level",
            exponential_smoothing("total_units", "age", window, alpha, max_months),
        )
        .drop("age")
    )
