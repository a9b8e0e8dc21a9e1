"""Tests for the load modes, using extracts small enough to verify by hand."""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.plans.all_or_nothing import load_whole_batches
from tallyhouse.plans.compaction import compact
from tallyhouse.plans.date_dimension import append_new_days, generate_calendar_extension
from tallyhouse.plans.lookups import load_lookups, refresh_lookups
from tallyhouse.plans.modes import load, upsert_master_data
from tallyhouse.plans.parking import reload_rejected, retry_quarantined_lines
from tallyhouse.plans.recovery import SimulatedFailure, stop_in_sales_write
from tallyhouse.plans.refreshing import refresh_table
from tallyhouse.plans.restatement import restate_sales_fact
from tallyhouse.plans.sharing import publish_views
from tallyhouse.plans.weekly import load_pending_batches
from tallyhouse.quality.integrity import (
    count_constraint_violations,
    summarise_rejections,
)
from tallyhouse.reports.yearly import register_views
from tallyhouse.schema.warehouse import (
    DIM_COUNTRY,
    DIMENSIONS,
    FACT_KPI,
    FACT_PRODUCT_COST,
    FACT_SALES,
    FACT_SALES_REGION,
    FACTS,
    STAGING_TABLES,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.stored_table import ConstraintViolationError
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.samples import CLEAN_BATCH, CLEAN_FACTS, write_extracts


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Path:
    extracts = Extracts(
        spark, write_extracts(tmp_path_factory.mktemp("tidy"), CLEAN_BATCH)
    )
    root = tmp_path_factory.mktemp("loaded")
    warehouse = Warehouse(spark, str(root), strict=True)
    warehouse.create_tables()
    load(extracts, warehouse, "Initialise", calendar_file=extracts.calendar_file())
    return root


@pytest.fixture
def warehouse(spark, loaded, tmp_path) -> Warehouse:
    return Warehouse(spark, str(shutil.copytree(loaded, tmp_path / "warehouse")))


@pytest.fixture
def source_with(spark, tmp_path):
    """Return a factory for extracts holding the clean batch plus a batch of the given rows."""
    return lambda **batch: Extracts(
        spark, write_extracts(tmp_path / "source", CLEAN_BATCH, batch)
    )


def get_profits(warehouse: Warehouse) -> dict[int, Decimal]:
    return dict(warehouse.read(FACT_SALES).select(FACT_SALES.key, "profit").collect())


def get_rejection_reasons(warehouse: Warehouse) -> dict[int, str]:
    return dict(
        warehouse[FACT_SALES].quarantine().select(FACT_SALES.key, "reason").collect()
    )


def get_commit_numbers(warehouse: Warehouse) -> dict[str, int]:
    return {
        table.name: warehouse[table].snapshot().number for table in DIMENSIONS + FACTS
    }


def test_initial_load_populates_tables_and_views(spark, warehouse):
    assert collect_sorted_rows(warehouse.read(FACT_SALES)) == CLEAN_FACTS
    assert [warehouse.read(table).count() for table in STAGING_TABLES] == [
        2,
        2,
        3,
        3,
        3,
        5,
        3,
        4,
    ]
    register_views(warehouse)
    assert collect_sorted_rows(spark.sql("SELECT * FROM vw_total_yearly_sales")) == [
        (2015, "Canada", "Government", 200),
        (2016, "Canada", "Government", 125),
        (2016, "Mexico", "Enterprise", 44),
    ]
    assert collect_sorted_rows(spark.sql("SELECT * FROM vw_total_yearly_kpi")) == [
        (2015, "Canada", "Government", 1000),
        (2016, "Canada", "Government", Decimal("1750.5")),
        (2016, "Mexico", "Enterprise", 800),
        (2016, None, None, 70),
    ]


def test_views_support_pascal_case_names(spark, warehouse):
    register_views(warehouse, pascal_case=True)
    star_join_sql = """SELECT CountryName, CalendarQuarter, SUM(SalePrice) FROM FactSales s
              JOIN DimDate ON DateID = DateOrderID JOIN DimCountry c ON c.CountryID = s.CountryID
              WHERE CalendarYear = 2016 GROUP BY CountryName, CalendarQuarter"""
    assert collect_sorted_rows(spark.sql(star_join_sql)) == [
        ("Canada", 1, 125),
        ("Mexico", 1, 44),
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT SUM(TotalYearlySales) FROM vw_total_yearly_sales")
    ) == [(369,)]


@pytest.mark.parametrize("mode", ["full", "initialise"])
def test_unknown_mode_or_missing_calendar_raises(warehouse, source_with, mode):
    with pytest.raises(ValueError):
        load(source_with(), warehouse, mode)


def test_load_without_new_data_reprocesses_last_day_without_changes(
    warehouse, source_with
):
    folders_before = warehouse[FACT_SALES].snapshot().folders
    run = load(source_with(), warehouse)
    assert run.start_date == date(2016, 2, 29)
    assert collect_sorted_rows(run.outcomes.groupBy("outcome").count()) == [
        ("unchanged", 3)
    ]
    assert warehouse[FACT_SALES].snapshot().folders == folders_before


def test_updates_before_watermark_require_sales_reload(warehouse, source_with):
    updates = [(21, 2, 1, 1, 1, 10, 999), (31, 3, 1, 0, 1, 5, 110)]
    source = source_with(sales_order_line_item=updates)
    load(source, warehouse, "rebuild", date(2015, 1, 1))
    assert get_profits(warehouse).items() >= {21: 170, 31: 95}.items()
    load(source, warehouse, "rebuild", date(2015, 1, 1), reload_sales=True)
    assert get_profits(warehouse)[21] == 969


def test_order_updates_preserve_market_without_duplicating_lines(
    warehouse, source_with
):
    orders = [(2, "SO2", "2016-03-01", 1, 10), (4, "SO4", "2016-02-29", None, 10)]
    load(source_with(sales_order=orders), warehouse)
    assert collect_sorted_rows(warehouse.read(FACT_SALES)) == [
        (21, 20160301, date(2016, 3, 1), *CLEAN_FACTS[0][3:]),
        *CLEAN_FACTS[1:3],
        (41, 20160229, date(2016, 2, 29), 2, 2, None, 1, 100, 0, 4, 1, 2, 44, 38),
    ]


def test_rebuild_loads_new_promotions_and_preserves_kpi_market(warehouse, source_with):
    source = source_with(
        promotion=[(3, 1, 2016, 0.25)],
        sales_kpi=[(4, 2, 10, 2016, 900), (1, 1, 10, 2015, 1)],
        sales_order_line_item=[(33, 3, 3, 3, 1, 1, 20)],
    )
    load(source, warehouse)
    assert get_rejection_reasons(warehouse) == {33: "unknown_promotion"}
    load(source, warehouse, "rebuild", date(2016, 1, 1))
    assert get_profits(warehouse)[33] == 17
    targets = collect_sorted_rows(warehouse.read(FACT_KPI).filter("kpi_id IN (1, 4)"))
    assert targets == [(1, 1, 1, 1, 2015, 1000), (4, 2, 2, 2, 2016, 900)]


def test_invalid_lines_are_quarantined_and_loaded_once_valid(warehouse, source_with):
    source = source_with(
        product_cost=[(103, 200, 2, 5, 15)],
        sales_order=[(5, "SO5", "2018-01-02", 1, 10), (6, "SO6", "2016-03-01", 7, 10)],
        sales_order_line_item=[
            (line_id, line_id // 10, 2, 0, 200, 1, 15) for line_id in (42, 52, 62)
        ],
    )
    load(source, warehouse)
    assert collect_sorted_rows(warehouse.read(FACT_SALES)) == CLEAN_FACTS
    assert collect_sorted_rows(summarise_rejections(warehouse)) == [
        ("fact_sales", "no_cost", 1, 42),
        ("fact_sales", "unknown_date_order", 1, 52),
        ("fact_sales", "unknown_sales_person", 1, 62),
    ]
    upsert_master_data(source, warehouse)
    for _ in range(2):
        retry_quarantined_lines(source, warehouse, warehouse.parents(FACT_SALES))
    assert [row[0] for row in collect_sorted_rows(warehouse.read(FACT_SALES))] == [
        21,
        31,
        32,
        41,
        42,
    ]
    assert get_rejection_reasons(warehouse) == {
        52: "after_calendar",
        62: "unknown_sales_person",
    }


def test_master_data_upsert_leaves_profit_unchanged_until_restated(
    warehouse, source_with
):
    source = source_with(product_cost=[(100, 1, 2, 4, 20)], sales_region=[(20, 1, 1)])
    changes_df = upsert_master_data(source, warehouse).filter("outcome <> 'unchanged'")
    assert collect_sorted_rows(changes_df) == [
        ("product_cost", 100, "changed"),
        ("sales_region", 20, "changed"),
    ]
    assert (20, 2, 2, 1) in collect_sorted_rows(warehouse.read(FACT_SALES_REGION))
    assert (100, 1, 1, 4, 20) in collect_sorted_rows(warehouse.read(FACT_PRODUCT_COST))
    assert collect_sorted_rows(warehouse.read(FACT_SALES)) == CLEAN_FACTS

    restated_df = restate_sales_fact(warehouse, warehouse.read(FACT_PRODUCT_COST))
    assert collect_sorted_rows(restated_df) == [(21, 100, 170, 160), (31, 100, 85, 80)]
    expected = [
        (*CLEAN_FACTS[0][:-1], 160),
        (*CLEAN_FACTS[1][:-1], 80),
        *CLEAN_FACTS[2:],
    ]
    assert collect_sorted_rows(warehouse.read(FACT_SALES)) == expected


def test_lookups_reject_second_load_but_allow_refresh(warehouse, source_with):
    source = source_with(
        country=[(2, "Peru"), (3, "CANADA "), (4, "Mexico"), (5, "Chile")]
    )
    with pytest.raises(ConstraintViolationError):
        load_lookups(source, warehouse)
    assert collect_sorted_rows(warehouse.read(DIM_COUNTRY)) == CLEAN_BATCH["country"]
    refresh_lookups(source, warehouse)
    assert collect_sorted_rows(warehouse.read(DIM_COUNTRY)) == [
        (1, "Canada"),
        (2, "Peru"),
        (5, "Chile"),
    ]
    rejected_df = warehouse[DIM_COUNTRY].quarantine().select("country_id", "reason")
    assert collect_sorted_rows(rejected_df) == [
        (3, "repeated_name"),
        (4, "name_in_use"),
    ]


def test_failed_load_does_not_commit_rows_or_advance_watermark(
    spark, warehouse, source_with
):
    source = source_with(
        sales_order=[(5, "SO5", "2017-01-05", 1, 10)],
        sales_order_line_item=[(51, 5, 1, 0, 1, 1, 20), (31, 3, 1, 0, 1, 5, 110)],
    )
    with pytest.raises(SimulatedFailure):
        load(source, Warehouse(spark, warehouse.root, after_write=stop_in_sales_write))
    assert any(
        "order_year=2017" in path for path in warehouse[FACT_SALES].unused_folders()
    )
    assert collect_sorted_rows(warehouse.read(FACT_SALES)) == CLEAN_FACTS
    assert load(source, warehouse).start_date == date(2016, 2, 29)
    assert warehouse.read(FACT_SALES).count() == 5
    assert get_profits(warehouse).items() >= {31: 95, 51: 17}.items()


def test_future_dated_order_makes_next_weekly_run_skip_new_orders(
    spark, warehouse, tmp_path
):
    def make_batch(order_id: int, order_date: str) -> dict:
        lines = [
            (order_id * 10, order_id, 1, 0, 1, 1, 20),
            (order_id * 10 + 1, order_id, 2, 0, 1, 1, None),
        ]
        return {
            "sales_order": [(order_id, "SO", order_date, 1, 10)],
            "sales_order_line_item": lines,
        }

    folder = write_extracts(
        tmp_path / "source",
        CLEAN_BATCH,
        make_batch(5, "2017-06-01"),
        make_batch(6, "2016-03-14"),
    )
    load_pending_batches(Extracts(spark, folder).as_of(2), warehouse)
    log_df = load_pending_batches(Extracts(spark, folder), warehouse)
    assert [row[:7] for row in collect_sorted_rows(log_df)] == [
        (2, date(2016, 2, 29), 5, 1, 1, 3, 5),
        (3, date(2017, 6, 1), 2, 1, 0, 1, 5),
    ]
    rejected_df = warehouse[FACT_SALES].quarantine().select(FACT_SALES.key, "run")
    assert collect_sorted_rows(rejected_df) == [(51, "batch 2"), (51, "batch 3")]


def test_invalid_line_rejects_only_its_own_batch(spark, tmp_path):
    invalid_batch = {
        "sales_order_line_item": [(33, 3, 3, 0, 1, 1, 20), (42, 4, 2, 0, 200, 1, 15)]
    }
    valid_batch = {"sales_order_line_item": [(31, 3, 1, 0, 1, 5, 110)] * 2}
    unstaged_batch = {"sales_order_line_item": [(12, 1, 2, 0, 1, None, None)]}
    extracts = Extracts(
        spark,
        write_extracts(
            tmp_path, CLEAN_BATCH, invalid_batch, valid_batch, unstaged_batch
        ),
    )
    warehouse = Warehouse(spark)
    assert collect_sorted_rows(load_whole_batches(extracts, warehouse)) == [
        (1, 4, 0, True, 4, 369),
        (2, 2, 1, False, 4, 369),
        (3, 1, 0, True, 4, 379),
        (4, 0, 0, True, 4, 379),
    ]
    violations_df = (
        warehouse[FACT_SALES].quarantine().select(FACT_SALES.key, "reason", "run")
    )
    assert collect_sorted_rows(violations_df) == [(42, "no_cost", "batch 2")]


def test_detects_violations_in_rows_that_bypassed_validation(spark, warehouse):
    # Synthetic rows that would fail validation in any load.
    countries = [(1, "x" * 29), (3, "mexico "), (4, None)]
    warehouse[DIM_COUNTRY].append(spark.createDataFrame(countries, DIM_COUNTRY.ddl))
    regions = [(40, 9, None, 1), (41, 9, 1, 1)]
    warehouse[FACT_SALES_REGION].append(
        spark.createDataFrame(regions, FACT_SALES_REGION.ddl)
    )
    results = collect_sorted_rows(count_constraint_violations(warehouse))
    assert [row for row in results if row[2]] == [
        ("dim_country", "missing_country_name", 1),
        ("dim_country", "repeated_country_id", 2),
        ("dim_country", "repeated_country_name", 2),
        ("dim_country", "too_long_country_name", 1),
        ("fact_sales_region", "unknown_country_id", 2),
    ]
    assert sum(rule.startswith("unknown_") for _, rule, _ in results) == 16


@pytest.mark.parametrize("options", [{}, {"mode": "rebuild", "reload_sales": True}])
def test_load_is_idempotent_for_facts_and_quarantine(warehouse, source_with, options):
    invalid_lines = [(33, 3, 3, 0, 1, 1, None), (34, 3, 4, 0, 1, -1, "999999999999999")]
    source = source_with(
        sales_order_line_item=[*invalid_lines, (31, 3, 1, 0, 1, 5, 110)]
    )
    load(source, warehouse, **options)
    commits_before = get_commit_numbers(warehouse)
    load(source, Warehouse(warehouse.spark, warehouse.root, run="again"), **options)
    assert get_commit_numbers(warehouse) == commits_before
    assert get_rejection_reasons(warehouse) == {
        33: "missing_sale_price",
        34: "profit_overflow",
    }


@pytest.mark.parametrize("from_warehouse", [True, False])
def test_quarantined_sales_load_after_calendar_extension(
    warehouse, source_with, from_warehouse
):
    source = source_with(
        sales_order=[(5, "SO5", "2019-01-02", 1, 10)],
        sales_order_line_item=[(51, 5, 1, 0, 1, 1, 20), (52, 5, 2, 9, 1, 1, 20)],
    )
    load(source, warehouse)
    for _ in range(2):
        append_new_days(warehouse, generate_calendar_extension(source))
    if from_warehouse:
        reload_rejected(source, warehouse)
    else:
        retry_quarantined_lines(source, warehouse, warehouse.parents(FACT_SALES))
    assert get_profits(warehouse)[51] == 17
    assert collect_sorted_rows(summarise_rejections(warehouse)) == [
        ("fact_sales", "unknown_promotion", 1, 52)
    ]


def test_refresh_table_modifies_only_the_named_table(warehouse, source_with):
    source = source_with(country=[(3, "Peru")], product_cost=[(103, 1, 3, 5, 15)])
    commits_before = get_commit_numbers(warehouse)
    with pytest.raises(ValueError, match="none of the tables"):
        refresh_table(source, warehouse, "fact_sales")
    for _ in range(2):
        refresh_table(source, warehouse, "fact_product_cost")
    assert get_commit_numbers(warehouse) == commits_before | {
        "fact_product_cost": commits_before["fact_product_cost"] + 1
    }
    refresh_table(source, warehouse, "dim_country")
    outcomes_df = (
        refresh_table(source, warehouse, "fact_product_cost").groupBy("outcome").count()
    )
    assert collect_sorted_rows(outcomes_df) == [("inserted", 1), ("unchanged", 3)]


def test_published_views_reflect_loads_and_compaction(spark, warehouse, source_with):
    publish_views(warehouse, "shared")
    compact(warehouse)
    assert all(warehouse.read(table).isEmpty() for table in STAGING_TABLES)
    markets_df = warehouse.read(FACT_SALES).selectExpr(
        "input_file_name() AS file", "country_id"
    )
    assert markets_df.distinct().groupBy("file").count().filter("count > 1").isEmpty()
    assert (
        collect_sorted_rows(spark.newSession().table("shared.fact_sales"))
        == CLEAN_FACTS
    )

    updates = [(31, 3, 1, 0, 1, 5, 110), (33, 3, 3, 0, 1, None, 7)]
    load(source_with(sales_order_line_item=updates), warehouse)
    spark.sql("DROP DATABASE shared CASCADE")
    reader_session = spark.newSession()
    for statement in Path(warehouse.root, "shared.sql").read_text().splitlines():
        reader_session.sql(statement)
    assert collect_sorted_rows(
        reader_session.table("shared.vw_total_yearly_sales")
    ) == [
        (2015, "Canada", "Government", 200),
        (2016, "Canada", "Government", 135),
        (2016, "Mexico", "Enterprise", 44),
    ]
