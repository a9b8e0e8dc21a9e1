"""Sales time series and order value distribution reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import semester, weekday_count_in_quarter
from tallyhouse.functions.money import safe_divide, sum_amount
from tallyhouse.operators.ranking import percentiles
from tallyhouse.operators.series import fill_gaps
from tallyhouse.sales import (
    MARKET_KEYS,
    get_market_sales,
    aggregate_sales_by_order,
    with_market,
)
from tallyhouse.schema.table import TOTAL_TYPE
from tallyhouse.sources.extracts import Extracts


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly, year-to-date and trailing 12-month sales and YoY growth per market.

    Each market has a row for every month from its first sale to its last. Growth is null unless
    sales were positive in the same month of the prior year.
    """
    monthly_df = (
        get_market_sales(Extracts(spark, folder))
        .groupBy(
            *MARKET_KEYS, F.trunc("sales_order_date", "month").alias("month_start")
        )
        .agg(F.sum("sale_price").alias("total_sales"))
    )
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy("month_start")
    ytd_window = Window.partitionBy(*MARKET_KEYS, F.year("month_start")).orderBy(
        "month_start"
    )
    sales_sum = F.sum("total_sales")
    growth = safe_divide("total_sales - prior_year_sales", "prior_year_sales")
    return (
        fill_gaps(monthly_df, list(MARKET_KEYS), "month_start", "month")
        .withColumn("year_to_date", sales_sum.over(ytd_window).cast(TOTAL_TYPE))
        .withColumn(
            "trailing_sales",
            sales_sum.over(market_window.rowsBetween(-11, 0)).cast(TOTAL_TYPE),
        )
        .withColumn("prior_year_sales", F.lag("total_sales", 12).over(market_window))
        .withColumn("growth", F.when(F.col("prior_year_sales") > 0, growth))
    )


def sales_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, units and sales by quarter and day of week.

    ``sales_per_day`` averages over every occurrence of that weekday in the quarter, including
    days without sales.
    """
    date_col = "sales_order_date"
    return (
        aggregate_sales_by_order(Extracts(spark, folder))
        .groupBy(
            "calendar_year",
            semester(date_col).alias("calendar_semester"),
            F.quarter(date_col).alias("calendar_quarter"),
            F.dayofweek(date_col).alias("day_number_of_week"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.expr("coalesce(sum(order_units), 0) AS total_units"),
            sum_amount("order_value").alias("total_sales"),
            F.min(date_col).alias("some_day"),
        )
        .withColumn("days", weekday_count_in_quarter("some_day"))
        .withColumn("sales_per_day", safe_divide("total_sales", "days"))
        .drop("some_day", "days")
    )


def daily_sales_anomalies(
    spark: SparkSession, folder: str, days: int = 28, max_z_score: float = 3.0
) -> DataFrame:
    """Detect daily sales outliers per country by z-score against the preceding ``days`` days.

    Outliers indicate a demand spike or a faulty load. Days without sales count as 0. A day is
    skipped if its lookback window is incomplete or has zero variance.
    """
    daily_df = (
        get_market_sales(Extracts(spark, folder))
        .filter("country_id IS NOT NULL")
        .groupBy("country_id", "sales_order_date")
        .agg(F.sum("sale_price").alias("total_sales"))
    )
    country_window = Window.partitionBy("country_id").orderBy("sales_order_date")
    lookback_window = country_window.rowsBetween(-days, -1)

    def running_total(days_ago: int) -> Column:
        return F.sum("total_sales").over(
            country_window.rowsBetween(Window.unboundedPreceding, -days_ago)
        )

    rolling_stats = {
        "known_days": F.count("*").over(lookback_window),
        "usual_sales": (running_total(1) - F.zeroifnull(running_total(days + 1))).cast(
            "double"
        )
        / days,
        "spread": F.stddev_samp("amount").over(lookback_window),
    }
    return (
        fill_gaps(daily_df, ["country_id"], "sales_order_date", "day")
        .withColumn("amount", F.col("total_sales").cast("double"))
        .withColumns(rolling_stats)
        .withColumn("z_score", safe_divide("amount - usual_sales", "spread"))
        .filter((F.col("known_days") == days) & (F.abs("z_score") > max_z_score))
        .drop("amount", "known_days", "spread")
    )


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median, 90th and 99th percentile of order value per year and segment.

    Percentiles are discrete: each is an actual order value, with no interpolation.
    """
    source = Extracts(spark, folder)
    orders_df = with_market(aggregate_sales_by_order(source), source)
    percentiles_df = percentiles(
        orders_df, ["calendar_year", "segment_id"], "order_value", [50, 90, 99]
    )
    return percentiles_df.withColumnRenamed("row_count", "order_count")
