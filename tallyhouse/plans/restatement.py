"""Restate profit after cost changes, since it is otherwise only calculated at load time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_profit
from tallyhouse.operators.joins import lookup
from tallyhouse.sales import get_sales_with_profit
from tallyhouse.schema.source import ORDER, ORDER_LINE, PRODUCT_COST
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.warehouse import Warehouse


def restate_sales_fact(warehouse: Warehouse, costs: DataFrame) -> DataFrame:
    """Rewrite the sales fact table with profit recomputed from ``costs``; return the changed lines.

    A line keeps its existing profit if its cost ID has no price. Rows stay in their partitions,
    so the rewrite needs no shuffle.
    """
    fact_table = warehouse[FACT_SALES.with_bookkeeping]
    prices = costs.select(PRODUCT_COST.key, "manufacturing_price")
    new_profit = F.coalesce(
        line_profit("sale_price", "units_sold", "manufacturing_price"), "profit"
    )
    restated = lookup(fact_table.read(), prices, PRODUCT_COST.key).withColumns(
        {"old_profit": F.col("profit"), "profit": new_profit}
    )
    fact_table.overwrite(restated, gather=False)
    return restated.filter("profit <> old_profit").selectExpr(
        FACT_SALES.key, PRODUCT_COST.key, "old_profit", "profit AS new_profit"
    )


def restate_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full extract's sales, restate profit at current costs and return the changes."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse(spark)
    full_extract = extracts.as_of(FULL_EXTRACT_BATCH)
    join_plan = full_extract.link(ORDER_LINE, ORDER).for_writing(
        full_extract.versions(ORDER_LINE)
    )
    warehouse[FACT_SALES].overwrite(get_sales_with_profit(full_extract, link=join_plan))
    return restate_sales_fact(warehouse, extracts.current(PRODUCT_COST))
