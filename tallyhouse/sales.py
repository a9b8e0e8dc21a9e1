"""Business definitions shared by loads, audits and reports.

market  A country and segment pair, resolved by joining a sales region to its region.
sale    An order line with a non-null price and an order date within the calendar range.
cost    The unique cost row for a line's product and country; null if zero or multiple rows match.
profit  A line's sale price minus its units sold times the manufacturing price.
target  A KPI row with a non-null amount and a year no earlier than the calendar's first year.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import exact_profit, line_profit, sum_amount
from tallyhouse.operators.joins import Link, attach, lookup
from tallyhouse.schema.source import (
    KPI,
    ORDER,
    ORDER_LINE,
    PRODUCT_COST,
    REGION,
    SALES_REGION,
)
from tallyhouse.schema.table import Table
from tallyhouse.sources.extracts import Extracts

# Date range covered by the reports. Loads use the warehouse's date dimension instead.
CALENDAR_START_DATE = date(2001, 1, 1)
CALENDAR_END_DATE = date(2017, 12, 31)

# Latest year with complete sales data; the default for yearly reviews and backtests.
REVIEW_YEAR = 2016

MARKET_KEYS = ("country_id", "segment_id")

# Reason codes and SQL predicates for lines with an invalid order date or no usable cost.
DATE_RULES = {
    "no_date": "sales_order_date IS NULL",
    "before_start": f"sales_order_date < DATE '{CALENDAR_START_DATE}'",
    "after_calendar": f"sales_order_date > DATE '{CALENDAR_END_DATE}'",
}
COST_RULES = {
    "no_country": "country_id IS NULL",
    "no_cost": "cost_rows IS NULL",
    "several_costs": "cost_rows > 1",
    "no_cost_price": "manufacturing_price IS NULL",
}
PROFIT_RULES = COST_RULES | {
    "profit_overflow": "profit IS NULL AND sale_price IS NOT NULL AND units_sold IS NOT NULL"
}


def build_calendar_predicate(date_col: str = "sales_order_date") -> str:
    """Build a SQL predicate that checks whether a date is within the reporting period."""
    return f"({date_col} BETWEEN DATE '{CALENDAR_START_DATE}' AND DATE '{CALENDAR_END_DATE}')"


def with_market(rows: DataFrame, source: Extracts, table: Table = ORDER) -> DataFrame:
    """Add the market keys to order or KPI rows, leaving them null if a lookup has no match."""
    sales_regions_df = source.current(SALES_REGION).drop("sales_person_id")
    joined_df = lookup(rows, sales_regions_df, source.link(table, SALES_REGION))
    return lookup(joined_df, source.current(REGION), "region_id").drop("region_id")


def get_unit_costs(costs_df: DataFrame) -> DataFrame:
    """Count ``cost_rows`` per product and country, keeping cost values only for a unique row."""
    unique_cost_exprs = [
        F.expr(f"IF(count(*) = 1, min({name}), NULL) AS {name}")
        for name in ("product_cost_id", "manufacturing_price", "rrp")
    ]
    return costs_df.groupBy("product_id", "country_id").agg(
        F.count("*").alias("cost_rows"), *unique_cost_exprs
    )


def with_cost(
    lines_df: DataFrame, costs_df: DataFrame, storable: bool = True
) -> DataFrame:
    """Add cost and profit to each line. Duplicate cost rows never cause join fan-out.

    With ``storable``, profit is null if it would overflow the sales fact's column type.
    """
    joined_df = lookup(lines_df, get_unit_costs(costs_df), "product_id", "country_id")
    profit_fn = line_profit if storable else exact_profit
    return joined_df.withColumn(
        "profit", profit_fn("sale_price", "units_sold", "manufacturing_price")
    )


def with_date_columns(orders_df: DataFrame) -> DataFrame:
    """Add the year and the date key of the order date."""
    return orders_df.withColumns(
        {
            "calendar_year": F.year("sales_order_date"),
            "date_order_id": date_key("sales_order_date"),
        }
    )


def get_all_orders(source: Extracts) -> DataFrame:
    """Return all orders, regardless of date."""
    return with_date_columns(source.current(ORDER))


def get_calendar_orders(source: Extracts) -> DataFrame:
    """Return the orders dated within the calendar range."""
    return get_all_orders(source).filter(build_calendar_predicate())


def get_orders_for_year(source: Extracts, year: int) -> DataFrame:
    """Return the orders dated in the given year."""
    in_year = F.col("sales_order_date").between(date(year, 1, 1), date(year, 12, 31))
    return source.current(ORDER, lambda versions_df: versions_df.filter(in_year))


def join_lines_to_orders(
    lines_df: DataFrame, orders_df: DataFrame, source: Extracts
) -> DataFrame:
    """Inner join order lines to the given source orders."""
    return attach(lines_df, orders_df, source.link(ORDER_LINE, ORDER))


def sales(
    source: Extracts, orders_df: DataFrame | None = None, link: Link | None = None
) -> DataFrame:
    """Return one row per sale, joined to its order.

    Pass ``orders_df`` to use filtered or enriched orders, and ``link`` to set the join strategy.
    """
    priced_lines_df = source.snapshot(ORDER_LINE).filter("sale_price IS NOT NULL")
    orders_df = get_calendar_orders(source) if orders_df is None else orders_df
    return attach(priced_lines_df, orders_df, link or source.link(ORDER_LINE, ORDER))


def get_market_sales(source: Extracts, link: Link | None = None) -> DataFrame:
    """Return sales with their market, looked up once per order rather than once per line."""
    return sales(source, with_market(get_calendar_orders(source), source), link)


def get_sales_for_year(source: Extracts, year: int) -> DataFrame:
    """Return one year's sales with their market, deduplicating only that year's lines."""
    orders_df = with_market(get_orders_for_year(source, year), source)
    link = source.link(ORDER_LINE, ORDER).for_copies()
    lines_df = source.current(
        ORDER_LINE, lambda versions_df: attach(versions_df, orders_df, link)
    )
    return lines_df.filter("sale_price IS NOT NULL")


def get_attributed_sales(source: Extracts) -> DataFrame:
    """Return the sales with non-null salesperson and product ids."""
    return sales(source).filter(
        "sales_person_id IS NOT NULL AND product_id IS NOT NULL"
    )


def aggregate_sales_by_order(source: Extracts) -> DataFrame:
    """Return the orders that have sales, with their ``order_value`` and ``order_units``.

    Lines are aggregated before the join, so it has one row per order on each side and reuses
    the partitioning of both.
    """
    order_totals_df = (
        source.current(ORDER_LINE)
        .filter("sale_price IS NOT NULL")
        .groupBy(ORDER.key)
        .agg(
            F.sum("sale_price").alias("order_value"),
            F.sum("units_sold").alias("order_units"),
        )
    )
    return order_totals_df.join(get_calendar_orders(source), ORDER.key)


def get_sales_with_cost(
    source: Extracts, storable: bool = True, link: Link | None = None
) -> DataFrame:
    """Return sales with their market and, where available, their cost and profit."""
    return with_cost(
        get_market_sales(source, link), source.current(PRODUCT_COST), storable
    )


def get_sales_with_profit(
    source: Extracts, storable: bool = True, link: Link | None = None
) -> DataFrame:
    """Return the sales with a non-null profit."""
    return get_sales_with_cost(source, storable, link).filter("profit IS NOT NULL")


def get_targets(source: Extracts) -> DataFrame:
    """Return one row per target."""
    return source.current(KPI).filter(
        f"kpi IS NOT NULL AND sales_year >= {CALENDAR_START_DATE.year}"
    )


def get_market_targets(source: Extracts) -> DataFrame:
    """Return targets with the market of their sales region."""
    return with_market(get_targets(source), source, KPI)


def get_calendar_targets(source: Extracts) -> DataFrame:
    """Return the targets for years within the calendar range."""
    return get_targets(source).filter(f"sales_year <= {CALENDAR_END_DATE.year}")


def aggregate_targets_by_person(source: Extracts) -> DataFrame:
    """Return ``total_kpi`` per salesperson and year within the calendar range."""
    return (
        get_calendar_targets(source)
        .filter("sales_person_id IS NOT NULL")
        .groupBy("sales_person_id", "sales_year")
        .agg(F.sum("kpi").alias("total_kpi"))
    )


def get_person_yearly_totals(source: Extracts) -> DataFrame:
    """Return yearly ``total_sales`` (0 if none) and ``total_kpi`` (null if none) per salesperson."""
    targets_df = get_calendar_targets(source).withColumnRenamed(
        "sales_year", "calendar_year"
    )
    return (
        sales(source)
        .unionByName(targets_df, allowMissingColumns=True)
        .filter("sales_person_id IS NOT NULL")
        .groupBy("sales_person_id", "calendar_year")
        .agg(
            sum_amount("sale_price").alias("total_sales"),
            F.sum("kpi").alias("total_kpi"),
        )
    )
