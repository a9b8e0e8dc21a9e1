"""Enrich order lines into sales facts from source tables, without a loaded warehouse.

No line is dropped or duplicated. Invalid lines are flagged with a rejection ``reason``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    Parents,
    reject_by_rules,
    reject_orphans,
    build_value_rules,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.sales import (
    COST_RULES,
    DATE_RULES,
    PROFIT_RULES,
    get_all_orders,
    with_cost,
    with_market,
)
from tallyhouse.schema.source import (
    ORDER,
    ORDER_LINE,
    PRODUCT,
    PRODUCT_COST,
    PROMOTION,
    SALES_PERSON,
)
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.sources.extracts import Extracts

_LINE_VALUE_COLUMNS = (
    "sales_order_line_number",
    "product_id",
    "units_sold",
    "sale_price",
)


def with_order(lines: DataFrame, source: Extracts) -> DataFrame:
    """Left join source order lines to their order and its market."""
    return lookup(
        lines,
        with_market(get_all_orders(source), source),
        source.link(ORDER_LINE, ORDER),
    )


def to_sales_facts(
    joined_lines: DataFrame, source: Extracts, parents: Parents | None = None
) -> DataFrame:
    """Add costs to lines joined to their orders, and validate dates, costs and required values.

    If ``parents`` includes a date dimension, its last day is used as the end of the calendar.
    """
    rules = DATE_RULES | PROFIT_RULES | build_value_rules(FACT_SALES)
    dim_date = (parents or {}).get("date_order_id")
    if dim_date is not None and (
        last_day := dim_date.agg(F.max("full_date")).first()[0]
    ):
        rules["after_calendar"] = f"sales_order_date > DATE '{last_day}'"
    return reject_by_rules(with_cost(joined_lines, source.current(PRODUCT_COST)), rules)


def validate_order_lines(lines: DataFrame, source: Extracts) -> DataFrame:
    """Validate order lines more strictly than ``to_sales_facts``.

    The salesperson, product and promotion must also exist in the source.
    """
    orders = with_market(get_all_orders(source), source)
    parents = {SALES_PERSON.key: source.current(SALES_PERSON)}
    orders = reject_orphans(orders, parents, source.link(ORDER, SALES_PERSON))
    orders = orders.withColumn("known_person", F.isnull("reason")).drop("reason")
    rules = {
        "no_order": "known_person IS NULL",
        **DATE_RULES,
        "missing_value": " OR ".join(f"{name} IS NULL" for name in _LINE_VALUE_COLUMNS),
        "unknown_person": "NOT known_person",
    }
    validated = reject_by_rules(
        lookup(lines, orders, source.link(ORDER_LINE, ORDER)), rules
    )
    validated = reject_orphans(
        validated, {t.key: source.current(t) for t in (PRODUCT, PROMOTION)}
    )
    return reject_by_rules(
        with_cost(validated, source.current(PRODUCT_COST)), COST_RULES
    )
