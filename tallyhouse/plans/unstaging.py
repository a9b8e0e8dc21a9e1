"""Upsert staged rows into dimension and fact tables, validating them against the warehouse.

Each upsert function returns the outcome of every staged row. Columns excluded from updates are
declared in the table definitions.
"""

from pyspark.sql import DataFrame

from tallyhouse.operators.constraints import reject_by_rules, reject_orphans
from tallyhouse.operators.joins import lookup, plan_join
from tallyhouse.sales import PROFIT_RULES, with_date_columns, with_cost
from tallyhouse.schema.warehouse import (
    DIM_PROMOTION,
    DIM_SALES_PERSON,
    FACT_KPI,
    FACT_PRODUCT_COST,
    FACT_SALES,
    FACT_SALES_REGION,
    STAGE_KPI,
    STAGE_ORDER,
    STAGE_ORDER_LINE,
    STAGE_PRODUCT_COST,
    STAGE_PROMOTION,
    STAGE_REGION,
    STAGE_SALES_PERSON,
    STAGE_SALES_REGION,
)
from tallyhouse.storage.loading import upsert
from tallyhouse.storage.warehouse import Warehouse


def unstage_people(warehouse: Warehouse) -> DataFrame:
    """Upsert salespeople."""
    return upsert(warehouse[DIM_SALES_PERSON], warehouse.read(STAGE_SALES_PERSON))


def unstage_promotions(warehouse: Warehouse) -> DataFrame:
    """Upsert promotions."""
    staged = warehouse.read(STAGE_PROMOTION)
    return upsert(warehouse[DIM_PROMOTION], staged, warehouse.parents(DIM_PROMOTION))


def unstage_costs(warehouse: Warehouse) -> DataFrame:
    """Upsert product costs."""
    staged = warehouse.read(STAGE_PRODUCT_COST)
    return upsert(
        warehouse[FACT_PRODUCT_COST], staged, warehouse.parents(FACT_PRODUCT_COST)
    )


def unstage_sales_regions(warehouse: Warehouse) -> DataFrame:
    """Upsert sales regions, enriched with market keys from the staged regions."""
    staged = lookup(
        warehouse.read(STAGE_SALES_REGION), warehouse.read(STAGE_REGION), "region_id"
    )
    return upsert(
        warehouse[FACT_SALES_REGION], staged, warehouse.parents(FACT_SALES_REGION)
    )


def unstage_kpi(warehouse: Warehouse) -> DataFrame:
    """Upsert KPI targets, enriched with market keys from the loaded sales regions."""
    staged = _join_warehouse_market(warehouse.read(STAGE_KPI), warehouse)
    return upsert(
        warehouse[FACT_KPI], staged, warehouse.parents(FACT_KPI, "sales_person_id")
    )


def upsert_staged_sales(
    warehouse: Warehouse, clear_quarantine: bool = False
) -> DataFrame:
    """Upsert order lines as sales facts, enriched with order, market, cost and profit.

    Date and salesperson foreign keys are validated once per order to avoid shuffling the lines by
    salesperson. Country, segment, product and cost come from validated rows and need no check.
    """
    headers = warehouse.read(STAGE_ORDER)
    lines = warehouse.read(STAGE_ORDER_LINE.with_bookkeeping)
    order_parents = warehouse.parents(FACT_SALES, "date_order_id", "sales_person_id")
    person_join_plan = plan_join(headers, order_parents["sales_person_id"])
    orders = reject_orphans(
        with_date_columns(_join_warehouse_market(headers, warehouse)),
        order_parents,
        person_join_plan,
    )
    lines_with_orders = lookup(
        lines, orders, plan_join(lines, headers).for_writing(lines)
    )
    facts = reject_by_rules(
        with_cost(lines_with_orders, warehouse.read(FACT_PRODUCT_COST)), PROFIT_RULES
    )
    line_parents = warehouse.parents(FACT_SALES, "promotion_id")
    fact_table = warehouse[FACT_SALES]
    return upsert(
        fact_table, facts, line_parents, ids=lines, clear_quarantine=clear_quarantine
    )


def _join_warehouse_market(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    markets = warehouse.read(FACT_SALES_REGION).drop("sales_person_id")
    return lookup(staged, markets, plan_join(staged, markets))
