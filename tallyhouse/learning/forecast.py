"""Forecast monthly sales per segment with a multiplicative model: level * growth * seasonality.

Growth and seasonality are pooled across segments, because a single large order could dominate
the estimates for a small segment. The level is estimated separately for each segment.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_amount
from tallyhouse.sales import REVIEW_YEAR, get_market_sales
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import Extracts

MONTHS = range(1, 13)

# Exponential decay factor for a segment's level: each year's weight relative to the next year's.
LEVEL_DECAY = 0.6

# Bounds on the annual growth factor, since a short history can produce extreme estimates.
MIN_GROWTH, MAX_GROWTH = 0.5, 2.0


def forecast_year(monthly_sales: DataFrame, year: int) -> DataFrame:
    """Forecast ``year`` from prior years' ``amount`` per segment, year and ``month``.

    The result includes actual sales and a naive baseline: the previous year's total divided by 12.
    """
    history = monthly_sales.filter(F.col("calendar_year") < year)
    growth = _fit_growth_factor(history)
    seasonal_shares = _compute_seasonal_shares(history)
    years_ago = F.when(F.col("calendar_year") < year, year - F.col("calendar_year"))
    weighted_sales = F.sum(
        F.col("amount") * F.pow(F.lit(growth * LEVEL_DECAY), years_ago)
    )
    total_weight = (
        LEVEL_DECAY
        * (1 - F.pow(F.lit(LEVEL_DECAY), F.max(years_ago)))
        / (1 - LEVEL_DECAY)
    )
    monthly_actuals = [
        sum_amount(f"IF(calendar_year = {year} AND month = {m}, amount, NULL)")
        for m in MONTHS
    ]
    segments = monthly_sales.groupBy("segment_id").agg(
        (weighted_sales / total_weight).alias("level"),
        F.array(*monthly_actuals).alias("actual"),
        sum_amount(f"IF(calendar_year = {year - 1}, amount, NULL)").alias("last_year"),
    )
    return (
        segments.filter("level IS NOT NULL")
        .selectExpr("*", "posexplode(actual) AS (offset, actual_sales)")
        .select(
            "segment_id",
            F.expr(f"make_date({year}, offset + 1, 1) AS month_start"),
            (
                F.expr("greatest(level, 0)") * F.get(F.lit(seasonal_shares), "offset")
            ).alias("forecast_sales"),
            "actual_sales",
            F.expr("double(last_year) / 12 AS naive_sales"),
        )
    )


def forecast_monthly_sales(
    spark: SparkSession, folder: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Forecast a year's monthly sales per segment from prior years."""
    monthly_sales = (
        get_market_sales(Extracts(spark, folder))
        .filter("segment_id IS NOT NULL")
        .groupBy(
            "segment_id", "calendar_year", F.month("sales_order_date").alias("month")
        )
        .agg(F.sum("sale_price").alias("amount"))
    )
    return forecast_year(materialise(monthly_sales), year)


def _fit_growth_factor(history: DataFrame) -> float:
    """Fit an exponential trend to yearly totals and return the clipped annual growth factor."""
    yearly_totals = history.groupBy("calendar_year").agg(
        F.sum("amount").alias("amount")
    )
    growth = yearly_totals.selectExpr(
        "exp(regr_slope(ln(amount), calendar_year))"
    ).first()[0]
    return min(max(growth or 1.0, MIN_GROWTH), MAX_GROWTH)


def _compute_seasonal_shares(history: DataFrame) -> list[float]:
    """Return each calendar month's share of total historical sales."""
    monthly_totals = dict(
        history.groupBy("month")
        .agg(F.expr("greatest(double(sum(amount)), 0)"))
        .collect()
    )
    total = sum(sorted(monthly_totals.values()))
    return [
        monthly_totals.get(month, 0.0) / total if total else 1 / 12 for month in MONTHS
    ]
