"""Profit and loss reports. Profits that would overflow the sales fact table are included in full."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, sum_amount
from tallyhouse.operators.joins import lookup
from tallyhouse.sales import (
    MARKET_KEYS,
    get_calendar_orders,
    join_lines_to_orders,
    get_sales_with_profit,
    with_cost,
    with_market,
)
from tallyhouse.schema.source import ORDER_LINE, PRODUCT, PRODUCT_COST
from tallyhouse.sources.extracts import Extracts


def profit_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate profit by year and market, with country and year subtotals and a grand total.

    ``grain`` distinguishes subtotals from rows with a null segment. Sales with a null profit are
    excluded.
    """
    rollup_cols = ["calendar_year", *MARKET_KEYS]
    segment_totals = (
        get_sales_with_profit(Extracts(spark, folder), storable=False)
        .groupBy(*rollup_cols)
        .agg(
            F.count("*").alias("lines"),
            F.expr("count_if(profit < 0) AS losses"),
            F.sum("sale_price").alias("sales"),
            F.sum("profit").alias("profit"),
        )
    )
    grain = F.expr(
        "elt(bit_count(grouping_id()) + 1, 'segment', 'country', 'year', 'all')"
    )
    measures = {
        "line_count": F.sum("lines"),
        "loss_lines": F.sum("losses"),
        "total_sales": sum_amount("sales"),
        "total_profit": sum_amount("profit"),
    }
    return (
        segment_totals.rollup(*rollup_cols)
        .agg(
            grain.alias("grain"), *[expr.alias(name) for name, expr in measures.items()]
        )
        .select(
            "grain",
            *rollup_cols,
            *measures,
            safe_divide("total_profit", "total_sales").alias("margin")
        )
    )


def top_products_by_profit(
    spark: SparkSession, folder: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by total profit for each year and country.

    Ties are broken by lowest product ID. Loss-making products can appear if few products were sold.
    """
    source = Extracts(spark, folder)
    group_cols = ["calendar_year", "country_id"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("total_profit"), "product_id"
    )
    top_products = (
        get_sales_with_profit(source, storable=False)
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("sale_price").alias("total_sales"),
            sum_amount("profit").alias("total_profit"),
        )
        .withColumn("profit_rank", F.row_number().over(rank_window))
        .filter(F.col("profit_rank") <= top_n)
    )
    return lookup(top_products, source.current(PRODUCT), "product_id").select(
        *group_cols,
        "profit_rank",
        "product_id",
        "product_name",
        "total_sales",
        "total_profit"
    )


def loss_making_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a negative total profit and a non-null profit on every line.

    Each row includes the ID of the least profitable line as a starting point for investigation.
    """
    source = Extracts(spark, folder)
    orders = with_market(get_calendar_orders(source), source)
    lines = join_lines_to_orders(source.current(ORDER_LINE), orders, source)
    return (
        with_cost(lines, source.current(PRODUCT_COST), storable=False)
        .groupBy("sales_order_id", "sales_order_date", "sales_person_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("profit").alias("known_lines"),
            F.sum("sale_price").alias("total_sales"),
            sum_amount("profit").alias("total_profit"),
            F.min(F.struct("profit", ORDER_LINE.key))[ORDER_LINE.key].alias(
                "worst_line_id"
            ),
        )
        .filter("known_lines = line_count AND total_profit < 0")
        .drop("known_lines")
    )
