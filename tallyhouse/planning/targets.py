"""Allocate yearly KPI targets to months and products based on prior-year sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import prorate
from tallyhouse.operators.joins import attach, lookup
from tallyhouse.sales import (
    CALENDAR_END_DATE,
    REVIEW_YEAR,
    get_market_sales,
    get_market_targets,
    get_sales_for_year,
)
from tallyhouse.schema.table import MONEY_TYPE, TOTAL_TYPE
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import Extracts

MONTHS = range(1, 13)

# Materialise the fit at this interval to limit recomputation if an executor is lost.
_PASSES_PER_PLAN = 5


def phase_kpi_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Prorate each target over twelve months by its country's prior-year monthly sales.

    Targets without prior-year sales are split evenly. Rounding is applied to cumulative rather
    than monthly amounts, so the twelve months sum exactly to the target.
    """
    source = Extracts(spark, folder)
    targets = get_market_targets(source).filter(
        F.col("sales_year") <= CALENDAR_END_DATE.year
    )
    uniform_weights = F.lit(list(MONTHS)).cast(f"array<{TOTAL_TYPE}>")
    prev_to_date = F.lag("kpi_to_date", default=0).over(
        Window.partitionBy("kpi_id").orderBy("month")
    )
    return (
        lookup(
            targets,
            _cumulative_monthly_sales(get_market_sales(source)),
            "country_id",
            "sales_year",
        )
        .repartition("kpi_id")
        .withColumn("weights", F.coalesce("weights", uniform_weights))
        .selectExpr(
            "kpi_id",
            "kpi",
            "weights[11] AS whole",
            "posexplode(weights) AS (month, part)",
        )
        .select("kpi_id", "month", prorate("kpi", "part", "whole").alias("kpi_to_date"))
        .select(
            "kpi_id",
            (F.col("month") + 1).alias("month_number"),
            (F.col("kpi_to_date") - prev_to_date).cast(MONEY_TYPE).alias("monthly_kpi"),
            "kpi_to_date",
        )
    )


def allocate_kpi_to_products(
    spark: SparkSession, folder: str, year: int = REVIEW_YEAR, passes: int = 20
) -> DataFrame:
    """Allocate each country's KPI to products while preserving the global product mix.

    Uses iterative proportional fitting: starting from prior-year sales, each pass scales the
    cells to match each product's marginal total and then each country's target.
    """
    source = Extracts(spark, folder)
    country_targets = (
        get_market_targets(source)
        .filter(F.col("sales_year") == year)
        .groupBy("country_id")
        .agg(F.sum("kpi").cast("double").alias("target"))
        .filter("target > 0")
    )
    base_sales = (
        get_sales_for_year(source, year - 1)
        .groupBy("country_id", "product_id")
        .agg(F.sum("sale_price").alias("base_sales"))
        .filter("product_id IS NOT NULL AND base_sales > 0")
    )
    return _fit_proportionally(
        attach(base_sales, country_targets, "country_id"), passes
    )


def _fit_proportionally(cells: DataFrame, passes: int) -> DataFrame:
    """Fit cells to both marginals. Product goals are relative, as targets set the final scale."""
    by_product = Window.partitionBy("product_id")
    by_country = Window.partitionBy("country_id")
    base = F.col("base_sales").cast("double")
    allocated = F.col("allocated_kpi")
    product_fit = allocated * F.col("goal") / F.sum(allocated).over(by_product)
    country_fit = allocated * F.col("target") / F.sum(allocated).over(by_country)
    cells = cells.withColumns(
        {"allocated_kpi": base, "goal": F.sum(base).over(by_product)}
    )
    for iteration in range(passes):
        if iteration % _PASSES_PER_PLAN == 0:
            cells = materialise(cells)
        cells = cells.withColumn("allocated_kpi", product_fit).withColumn(
            "allocated_kpi", country_fit
        )
    return cells.drop("goal", "target")


def _cumulative_monthly_sales(sales: DataFrame) -> DataFrame:
    """Return twelve running totals of positive monthly sales, by country and following year."""
    month = F.month("sales_order_date").alias("month")
    running_totals = [
        F.expr(f"sum(IF(month <= {end_month}, weight, 0))").cast(TOTAL_TYPE)
        for end_month in MONTHS
    ]
    return (
        sales.groupBy(
            "country_id", F.expr("smallint(calendar_year + 1) AS sales_year"), month
        )
        .agg(F.sum("sale_price").alias("weight"))
        .filter("weight > 0")
        .groupBy("country_id", "sales_year")
        .agg(F.array(*running_totals).alias("weights"))
    )
