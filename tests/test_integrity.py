"""Test that loading dirty source data causes no row loss or constraint violations."""

from collections import Counter
from datetime import date

import pytest

from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.lookups import refresh_lookups
from tallyhouse.plans.modes import load, upsert_master_data
from tallyhouse.quality.integrity import (
    count_constraint_violations,
    summarise_rejections,
)
from tallyhouse.schema.warehouse import DIMENSIONS, FACT_SALES, FACTS
from tallyhouse.sources.extracts import Extracts
from tests.comparing import query, collect_sorted_rows
from tests.samples import write_messy_extracts

# SQL FROM clauses selecting each table's initial-load input from the full extract.
INPUT_RELATIONS = {
    "dim_date": "calendar_csv WHERE line_no > 1",
    "dim_country": "old_country",
    "dim_segment": "old_market_segment",
    "dim_product": "old_product",
    "dim_sales_person": "old_sales_person",
    "dim_promotion": "old_promotion WHERE coalesce(promotion_year >= 2001, true)",
    "fact_sales_region": "old_sales_region",
    "fact_kpi": "old_sales_kpi WHERE sales_year >= 2001",
    "fact_product_cost": "old_product_cost",
    "fact_sales": "old_line WHERE calendar_year >= 2001",
}


@pytest.fixture
def extracts(spark, tmp_path) -> Extracts:
    return Extracts(spark, write_messy_extracts(tmp_path, seed=1))


def test_row_counts_reconcile_and_constraints_hold_after_later_loads(extracts):
    warehouse = initialise_warehouse(extracts.as_of(1))
    rejected_counts = Counter()
    for table_name, _, row_count, _ in summarise_rejections(warehouse).collect():
        rejected_counts[table_name] += row_count
    for table in DIMENSIONS + FACTS:
        [(input_count,)] = query(
            extracts.folder, f"SELECT count(*) FROM {INPUT_RELATIONS[table.name]}"
        )
        assert (
            warehouse.read(table).count() + rejected_counts[table.name] == input_count
        )
    assert rejected_counts[FACT_SALES.name] and not warehouse.read(FACT_SALES).isEmpty()

    refresh_lookups(extracts, warehouse)
    upsert_master_data(extracts, warehouse)
    load(extracts, warehouse, "rebuild", date(2014, 1, 1), reload_sales=True)
    assert (
        collect_sorted_rows(
            count_constraint_violations(warehouse).filter("violations > 0")
        )
        == []
    )
