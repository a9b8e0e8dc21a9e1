"""Export detail tables, partitioned by year for dashboards and by market for analysts.

Exports are plain partitioned Parquet, so any tool can read them without this package.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sales import (
    MARKET_KEYS,
    get_calendar_orders,
    get_market_sales,
    get_market_targets,
    sales,
    with_cost,
    with_market,
)
from tallyhouse.schema.source import (
    COUNTRY,
    ORDER,
    PRODUCT,
    PRODUCT_COST,
    PROMOTION,
    SALES_PERSON,
    SEGMENT,
)
from tallyhouse.schema.table import ID_TYPE, MONEY_TYPE, Field, Partition, Table
from tallyhouse.schema.warehouse import STAGE_KPI, STAGE_ORDER_LINE
from tallyhouse.session import run_concurrently, make_scratch_path
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.files import write_and_replace

SALES_WIDE = Table(
    "sales_wide",
    (
        Field("sales_order_line_item_id", ID_TYPE),
        Field("sales_order_id", ID_TYPE),
        Field("sales_order_date", "date"),
        Field("calendar_year", "int"),
        Field("country_name", "string"),
        Field("segment_name", "string"),
        Field("product_name", "string"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("discount", "float"),
        Field("units_sold", "smallint"),
        Field("sale_price", MONEY_TYPE),
        Field("profit", MONEY_TYPE),
    ),
    partitions=(Partition("calendar_year"),),
)

_MARKET_FIELDS = tuple(Field(name, ID_TYPE) for name in MARKET_KEYS)
_MARKET_PARTITIONS = tuple(Partition(name) for name in MARKET_KEYS)

SALES_BY_MARKET = Table(
    "sales_by_market",
    (
        *STAGE_ORDER_LINE.fields,
        Field("sales_order_date", "date"),
        Field("sales_person_id", ID_TYPE),
        *_MARKET_FIELDS,
    ),
    partitions=_MARKET_PARTITIONS,
)
KPI_BY_MARKET = Table(
    "kpi_by_market", (*STAGE_KPI.fields, *_MARKET_FIELDS), partitions=_MARKET_PARTITIONS
)


def export(df: DataFrame, table: Table, output: str) -> DataFrame:
    """Write ``df`` to ``<output>/<table>``, overwriting any previous export, and read it back."""
    spark = df.sparkSession
    path = f"{output.rstrip('/')}/{table.name}"
    partition_columns = [partition.name for partition in table.partitions]
    writer = (
        conform_to_schema(df, table)
        .hint("rebalance", *partition_columns)
        .write.partitionBy(*partition_columns)
    )
    write_and_replace(spark, path, writer.parquet)
    return spark.read.schema(table.ddl).parquet(path).select(*table.columns)


def build_sales_wide(source: Extracts) -> DataFrame:
    """Enrich each sale with profit, discount, and market, product and salesperson names."""
    orders = with_market(get_calendar_orders(source), source)
    orders = lookup(
        orders, source.current(SALES_PERSON), source.link(ORDER, SALES_PERSON)
    )
    sales_df = with_cost(sales(source, orders), source.current(PRODUCT_COST))
    for table in (COUNTRY, SEGMENT, PRODUCT):
        sales_df = lookup(sales_df, source.current(table), table.key)
    return lookup(sales_df, source.current(PROMOTION).drop(PRODUCT.key), PROMOTION.key)


def export_sales_wide(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export a denormalised sales table partitioned by year, overwriting any previous export.

    There is exactly one row per sale; unmatched dimension or cost lookups yield nulls.
    """
    sales_df = build_sales_wide(Extracts(spark, folder))
    return export(sales_df, SALES_WIDE, output or make_scratch_path(spark))


def cluster_facts_by_market(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export sales and KPI targets partitioned by market; return the exported totals per market.

    Partition pruning lets a filter on country and segment read only that market's files.
    """
    source, output = Extracts(spark, folder), output or make_scratch_path(spark)

    def export_and_aggregate(
        fact_name: str, table: Table, df: DataFrame, amount_column: str
    ) -> DataFrame:
        return (
            export(df, table, output)
            .groupBy(F.lit(fact_name).alias("fact_name"), *MARKET_KEYS)
            .agg(
                F.count("*").alias("row_count"),
                F.sum(amount_column).alias("total_amount"),
            )
        )

    totals = run_concurrently(
        spark,
        partial(
            export_and_aggregate,
            "kpi",
            KPI_BY_MARKET,
            get_market_targets(source),
            "kpi",
        ),
        partial(
            export_and_aggregate,
            "sales",
            SALES_BY_MARKET,
            get_market_sales(source),
            "sale_price",
        ),
    )
    return union_all(totals)
