"""Yearly sales and yearly KPI target reports by market, and their SQL views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import subtract_amounts, safe_divide, sum_amount
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.sales import MARKET_KEYS, get_sales_with_cost, get_market_targets
from tallyhouse.schema.source import COUNTRY, SEGMENT
from tallyhouse.schema.warehouse import (
    DIM_COUNTRY,
    DIM_SEGMENT,
    FACT_KPI,
    FACT_SALES,
    WAREHOUSE_TABLES,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import Warehouse

SALES_VIEW = "vw_total_yearly_sales"
KPI_VIEW = "vw_total_yearly_kpi"

_NAME_COLUMNS = ("country_name", "segment_name")


def yearly_sales(
    facts_df: DataFrame, countries_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Sum sales by year, country name and segment name."""
    year_col = F.year("sales_order_date").alias("calendar_year")
    return _aggregate_by_market_names(
        facts_df,
        year_col,
        "sale_price",
        "total_yearly_sales",
        countries_df,
        segments_df,
    )


def aggregate_yearly_kpi(
    facts_df: DataFrame, countries_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Sum KPI targets by year, country name and segment name."""
    return _aggregate_by_market_names(
        facts_df,
        F.col("sales_year"),
        "kpi",
        "total_yearly_kpi",
        countries_df,
        segments_df,
    )


def register_views(warehouse: Warehouse, pascal_case: bool = False) -> None:
    """Register the current snapshot of the warehouse tables and both reports as temp views.

    ``pascal_case`` supports queries such as ``SELECT SalePrice FROM FactSales``. It renames all
    columns, as well as the dimension and fact views.
    """
    views = {table.name: warehouse.read(table) for table in WAREHOUSE_TABLES}
    dimension_dfs = views[DIM_COUNTRY.name], views[DIM_SEGMENT.name]
    views[SALES_VIEW] = yearly_sales(views[FACT_SALES.name], *dimension_dfs)
    views[KPI_VIEW] = aggregate_yearly_kpi(views[FACT_KPI.name], *dimension_dfs)
    for name, df in views.items():
        if pascal_case:
            df = df.toDF(*map(_to_pascal_case, df.columns))
            name = _to_pascal_case(name) if name.startswith(("dim_", "fact_")) else name
        df.createOrReplaceTempView(name)


def compare_views(spark: SparkSession) -> DataFrame:
    """Combine the sales and KPI views, adding their difference and the target attainment ratio."""
    sales_col = "total_yearly_sales"
    kpi_col = "total_yearly_kpi"
    targets_df = spark.table(KPI_VIEW).withColumnRenamed("sales_year", "calendar_year")
    return (
        spark.table(SALES_VIEW)
        .unionByName(targets_df, allowMissingColumns=True)
        .groupBy("calendar_year", *_NAME_COLUMNS)
        .agg(F.max(sales_col).alias(sales_col), F.max(kpi_col).alias(kpi_col))
        .withColumn("sales_minus_kpi", subtract_amounts(sales_col, kpi_col))
        .withColumn(
            "attainment",
            F.when(
                F.col(kpi_col) > 0, safe_divide(f"coalesce({sales_col}, 0)", kpi_col)
            ),
        )
    )


def get_reportable_sales(source: Extracts) -> DataFrame:
    """Return the sales that have the line number, units and cost required by the fact table."""
    required_cols = ["sales_order_line_number", "units_sold", "manufacturing_price"]
    return get_sales_with_cost(source).dropna(subset=required_cols)


def total_yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sum source sales by year, country and segment, and register the result as a temp view.

    Only sales eligible for the fact table are included. The report groups by name, so countries
    or segments that share a name are merged, and unknown ones are grouped under a null name.
    """
    source = Extracts(spark, folder)
    report_df = yearly_sales(
        get_reportable_sales(source), source.current(COUNTRY), source.current(SEGMENT)
    )
    report_df.createOrReplaceTempView(SALES_VIEW)
    return spark.table(SALES_VIEW)


def total_yearly_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Sum source targets by year, country and segment, and register the result as a temp view.

    Multiple targets for the same salesperson and year are summed. Targets without a market have
    null country and segment names.
    """
    source = Extracts(spark, folder)
    report_df = aggregate_yearly_kpi(
        get_market_targets(source), source.current(COUNTRY), source.current(SEGMENT)
    )
    report_df.createOrReplaceTempView(KPI_VIEW)
    return spark.table(KPI_VIEW)


def sales_against_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual sales with targets for each market and year.

    Includes markets present in either report. Attainment is null unless the target is positive.
    """
    total_yearly_sales(spark, folder)
    total_yearly_kpi(spark, folder)
    return compare_views(spark)


def warehouse_sales_against_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse and compare sales with targets using the views over its fact tables."""
    register_views(initialise_warehouse(Extracts(spark, folder)))
    return compare_views(spark)


def _to_pascal_case(name: str) -> str:
    return name.title().replace("_", "")


def _aggregate_by_market_names(
    facts_df: DataFrame,
    year_col: Column,
    amount_col: str,
    name: str,
    countries_df: DataFrame,
    segments_df: DataFrame,
) -> DataFrame:
    """Sum by year and market names, pre-aggregating by id to avoid joining every fact row."""
    totals_df = facts_df.groupBy(year_col, *MARKET_KEYS).agg(
        F.sum(amount_col).alias(name)
    )
    enriched_df = lookup(
        lookup(totals_df, countries_df, "country_id"), segments_df, "segment_id"
    )
    return enriched_df.groupBy(totals_df.columns[0], *_NAME_COLUMNS).agg(
        sum_amount(name).alias(name)
    )
