"""Test merge-on-read: updates to large packed tables soft-delete old rows without file rewrites."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.modes import get_latest_order_date, load
from tallyhouse.plans.sharing import publish_views
from tallyhouse.schema.table import Field, Table
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.loading import upsert
from tallyhouse.storage.stored_table import StoredTable
from tallyhouse.storage.warehouse import Warehouse
from tests.samples import CLEAN_BATCH, write_extracts
from tests.sieving import NUM_LINES, make_prefilter_session, write_large_extracts

NOTES = Table(
    "notes",
    (Field("id", "bigint"), Field("note", "string", required=True)),
    packed=True,
)
INITIAL_ROWS = dict.fromkeys(range(-50_000, 50_000, 1000), "first")


@pytest.fixture
def notes(spark, tmp_path) -> StoredTable:
    table = Warehouse(make_prefilter_session(spark), str(tmp_path / "a warehouse"))[
        NOTES
    ]
    table.overwrite(
        table.spark.range(-50_000, 50_000, 1000, 4).selectExpr("id", "'first' AS note")
    )
    return table


def change(table: StoredTable, updates: dict) -> None:
    staged_df = table.spark.createDataFrame(
        list(updates.items()), NOTES.ddl
    ).localCheckpoint()
    upsert(table, staged_df, ids=staged_df)


def test_sparse_updates_do_not_rewrite_files(notes):
    original_files = set(notes.data_files())
    original_df = notes.read()
    query = notes.reading_query()
    expected = dict(INITIAL_ROWS)
    for updates in (
        {-50_000: "a", -1000: "a", 0: "a", 49_000: "a"},
        {0: "b", 1: "b", 1000: None},
    ):
        change(notes, updates)
        expected |= {key: note for key, note in updates.items() if note}
        notes.free_space()
        assert sorted(notes.read().collect()) == sorted(expected.items())
        assert sorted(notes.spark.sql(query).collect()) == sorted(expected.items())
    assert original_files < set(notes.data_files()) and notes.unused_folders() == []
    assert (
        dict(original_df.collect()) == INITIAL_ROWS and notes.quarantine().count() == 1
    )


def test_bulk_update_purges_soft_deleted_rows_from_all_files(notes):
    small_update = {-50_000: "a"}
    bulk_update = dict.fromkeys(range(30_000, 50_000, 1000), "b")
    change(notes, small_update)
    assert notes.snapshot().hidden
    change(notes, bulk_update)
    notes.free_space()
    assert notes.snapshot().hidden is None
    assert sorted(notes.read().collect()) == sorted(
        (INITIAL_ROWS | small_update | bulk_update).items()
    )
    assert notes.spark.read.parquet(*notes.data_files()).count() == len(INITIAL_ROWS)


def test_latest_order_date_ignores_year_with_only_soft_deleted_rows(spark, tmp_path):
    orders = [(1, "SO", date(2015, 3, 1), 1, 10), (2, "SO", date(2016, 3, 1), 1, 10)]
    lines = [(line_id, 1 if line_id else 2, 1, None, 1, 1, 50) for line_id in range(20)]
    full_batch = CLEAN_BATCH | {"sales_order": orders, "sales_order_line_item": lines}
    update_batch = {"sales_order": [(2, "SO", date(2015, 4, 1), 1, 10)]}
    extracts = Extracts(
        make_prefilter_session(spark),
        write_extracts(tmp_path, full_batch, update_batch),
    )
    warehouse = initialise_warehouse(extracts.as_of(FULL_EXTRACT_BATCH))
    load(extracts, warehouse, reload_sales=True)
    assert (
        warehouse[FACT_SALES].snapshot().hidden
        and warehouse.read(FACT_SALES).count() == 20
    )
    assert get_latest_order_date(warehouse) == date(2015, 4, 1)


def test_republished_views_exclude_rows_soft_deleted_by_rebuild(spark, tmp_path):
    extracts = Extracts(make_prefilter_session(spark), write_large_extracts(tmp_path))
    warehouse = initialise_warehouse(
        extracts.as_of(FULL_EXTRACT_BATCH), str(tmp_path / "warehouse")
    )
    script = Path(warehouse.root, "renewed.sql")
    script.write_text("-- An outdated script, made up for this test.\n")
    publish_views(warehouse, "renewed")
    assert warehouse[FACT_SALES].reading_query() in script.read_text()
    assert len(list(Path(warehouse.root, "_replaced").glob("renewed.sql-*"))) == 1

    original_folders = warehouse[FACT_SALES].snapshot().folders
    load(extracts, warehouse, "rebuild")
    assert set(original_folders) < set(warehouse[FACT_SALES].snapshot().folders)
    totals_df = spark.newSession().sql(
        "SELECT count(*), sum(sale_price) FROM renewed.fact_sales"
    )
    assert totals_df.first() == (NUM_LINES, 50 * NUM_LINES + 10)
