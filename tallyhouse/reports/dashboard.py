"""Summary tables for the sales dashboard, computed in a single pass over the sales data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, sum_amount
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.reports.yearly import get_reportable_sales
from tallyhouse.sales import MARKET_KEYS, get_market_targets
from tallyhouse.schema.source import COUNTRY, PRODUCT, SALES_PERSON, SEGMENT
from tallyhouse.schema.table import ID_TYPE, TOTAL_TYPE, Field, Partition, Table
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import Warehouse

# Maps each panel to the column it groups by within each year.
PANELS = {
    "year": "calendar_year",
    "month": "month_number",
    "country": "country_id",
    "segment": "segment_id",
    "product": "product_id",
    "sales_person": "sales_person_id",
}

DASHBOARD = Table(
    "dashboard",
    (
        Field("panel", "string"),
        Field("calendar_year", "int"),
        Field("member_id", ID_TYPE),
        Field("member_name", "string"),
        Field("line_count", "bigint"),
        Field("total_units", "bigint"),
        Field("total_sales", TOTAL_TYPE),
        Field("total_profit", TOTAL_TYPE),
        Field("total_kpi", TOTAL_TYPE),
        Field("margin", "double"),
        Field("attainment", "double"),
        Field("growth", "double"),
    ),
    partitions=(Partition("panel"),),
)

_MEMBER_NAME_EXPR = """
    CASE panel WHEN 'year' THEN string(calendar_year)
               WHEN 'month' THEN monthname(make_date(calendar_year, int(member_id), 1))
               ELSE member_name END
"""


def dashboard_measures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store sales, profit, margin, target, attainment and growth for every dashboard panel.

    The grain is one row per panel, year and dimension member. Each panel's sales reconcile with
    the yearly sales report. Targets are not set by month or product, so they are null in those panels.
    """
    source = Extracts(spark, folder)
    stack_args = ", ".join(
        f"'{panel}', bigint({column})" for panel, column in PANELS.items()
    )
    prior_year_window = (
        Window.partitionBy("panel", "member_id")
        .orderBy("calendar_year")
        .rangeBetween(-1, -1)
    )
    ratios = {
        "margin": safe_divide("total_profit", "total_sales"),
        "attainment": F.when(
            F.col("total_kpi") > 0, safe_divide("total_sales", "total_kpi")
        ),
        "growth": F.when(
            F.col("prior_sales") > 0, safe_divide("total_sales", "prior_sales") - 1
        ),
    }
    measures = (
        _union_sales_and_targets(source)
        .selectExpr("*", f"stack({len(PANELS)}, {stack_args}) AS (panel, member_id)")
        .filter("kpi IS NULL OR panel NOT IN ('month', 'product')")
        .groupBy("panel", "calendar_year", "member_id")
        .agg(
            F.count("sale_price").alias("line_count"),
            F.expr("coalesce(sum(units_sold), 0) AS total_units"),
            sum_amount("sale_price").alias("total_sales"),
            sum_amount("profit").alias("total_profit"),
            F.sum("kpi").alias("total_kpi"),
        )
        .withColumn("prior_sales", F.max("total_sales").over(prior_year_window))
        .withColumns(ratios)
    )
    named_measures = lookup(
        measures, _get_member_names(source), "panel", "member_id"
    ).withColumn("member_name", F.expr(_MEMBER_NAME_EXPR))
    return Warehouse(spark, output).store(DASHBOARD, named_measures)


def _union_sales_and_targets(source: Extracts) -> DataFrame:
    sales = get_reportable_sales(source).withColumn(
        "month_number", F.month("sales_order_date")
    )
    targets = get_market_targets(source).selectExpr(
        "sales_year AS calendar_year", *MARKET_KEYS, "sales_person_id", "kpi"
    )
    return sales.unionByName(targets, allowMissingColumns=True)


def _get_member_names(source: Extracts) -> DataFrame:
    dimensions = {
        "country": (COUNTRY, "country_name"),
        "segment": (SEGMENT, "segment_name"),
        "product": (PRODUCT, "product_name"),
        "sales_person": (
            SALES_PERSON,
            "concat_ws(' ', trim(first_name), trim(last_name))",
        ),
    }
    return union_all(
        source.current(table).selectExpr(
            f"'{panel}' AS panel",
            f"{table.key} AS member_id",
            f"{name_expr} AS member_name",
        )
        for panel, (table, name_expr) in dimensions.items()
    )
