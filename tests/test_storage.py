"""Tests for stored table upserts, quarantine, and interrupted or concurrent writes."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.schema.table import Field, Partition, Table
from tallyhouse.schema.warehouse import WAREHOUSE_TABLES
from tallyhouse.storage.files import Folder
from tallyhouse.storage.loading import upsert
from tallyhouse.storage.stored_table import ConstraintViolationError, StoredTable
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import collect_sorted_rows

ITEMS = Table(
    "items",
    (
        Field("id", "bigint"),
        Field("year", "int", required=True),
        Field("origin", "string", set_once=True, max_length=3),
        Field("note", "string"),
    ),
    partitions=(Partition("year"),),
)
INITIAL_ROWS = [
    (1, 2014, "a", "x"),
    (2, 2015, None, "x"),
    (3, 2016, "c", "x"),
    (4, 2016, "d", "x"),
]


@pytest.fixture
def items(spark, tmp_path) -> StoredTable:
    table = Warehouse(spark, str(tmp_path / "a warehouse"), run="test")[ITEMS]
    table.overwrite(spark.createDataFrame(INITIAL_ROWS, ITEMS.ddl))
    return table


def upsert_rows(table: StoredTable, *rows: tuple) -> dict[int, str]:
    staged_df = table.spark.createDataFrame(list(rows), ITEMS.ddl)
    return dict(
        upsert(table, staged_df, ids=staged_df).select("id", "outcome").collect()
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_upsert_classifies_rows_by_outcome(spark, items, broadcast_limit):
    items.spark = spark.newSession()
    items.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    moved_row = (2, 2016, "ignored", None)
    invalid_row = (4, None, "d", "y")
    new_row = (5, 2017, "e", "y")
    outcomes = upsert_rows(items, moved_row, INITIAL_ROWS[2], invalid_row, new_row)
    assert outcomes == {2: "changed", 3: "unchanged", 4: "rejected", 5: "inserted"}
    assert collect_sorted_rows(items.read()) == [
        INITIAL_ROWS[0],
        (2, 2016, None, None),
        *INITIAL_ROWS[2:],
        new_row,
    ]
    assert collect_sorted_rows(items.quarantine()) == [
        (*invalid_row, "missing_year", "test")
    ]


def test_upsert_stores_one_row_for_key_with_valid_and_rejected_versions(spark, items):
    invalid_rows = [(key, 2016, "z", "y", "spoilt") for key in (3, 3, 4, 4)]
    versions = [*invalid_rows, (3, 2016, "z", "y", None)]
    upsert(items, spark.createDataFrame(versions, f"{ITEMS.ddl}, reason string"))
    assert collect_sorted_rows(items.read()) == [
        *INITIAL_ROWS[:2],
        (3, 2016, "c", "y"),
        INITIAL_ROWS[3],
    ]
    assert items.quarantine().count() == 4


def test_upsert_rewrites_only_affected_partitions_and_skips_no_op_writes(items):
    folders_before = items.folders_by("year")
    upsert_rows(items, *INITIAL_ROWS)
    assert items.folders_by("year") == folders_before
    upsert_rows(items, (3, 2016, "c", "y"))
    folders_after = items.folders_by("year")
    assert [
        year for year in folders_before if folders_after[year] != folders_before[year]
    ] == ["2016"]


def test_one_changed_row_rewrites_one_file(spark, items):
    initial_df = spark.range(40, numPartitions=4).selectExpr(
        "id", "2015 + id % 2 AS year", "'a' AS origin", "'x' AS note"
    )
    items.overwrite(initial_df, gather=False)
    files_before = set(items.read().inputFiles())
    upsert_rows(
        items,
        (3, 2016, "a", "y"),
        (13, 2016, "a", "x"),
        (2, 2015, "a", "x"),
        (4, None, "a", ""),
    )
    (replaced_file,) = files_before - set(items.read().inputFiles())
    assert len(files_before) == 8 and "year=2016" in replaced_file
    items.free_space()
    assert collect_sorted_rows(items.read()) == [
        (i, 2015 + i % 2, "a", "xy"[i == 3]) for i in range(40)
    ]
    assert spark.read.parquet(*items.data_files()).count() == 40


def test_free_space_deletes_only_files_from_current_run(spark, items):
    next_run_table = Warehouse(spark, str(Path(items.path).parent))[ITEMS]
    previous_run_files = set(next_run_table.data_files())
    for _ in range(2):
        next_run_table.overwrite(next_run_table.read())
    next_run_table.free_space()
    assert set(next_run_table.data_files()) > previous_run_files
    assert spark.read.parquet(*next_run_table.data_files()).count() == 2 * len(
        INITIAL_ROWS
    )


def test_strict_mode_aborts_upsert_on_any_invalid_row(items):
    items.strict = True
    with pytest.raises(ConstraintViolationError):
        upsert_rows(items, (5, 2017, "e", "y"), (6, 2017, "too long", "y"))
    assert collect_sorted_rows(items.read()) == INITIAL_ROWS
    assert collect_sorted_rows(items.quarantine().select("id", "reason")) == [
        (6, "too_long_origin")
    ]
    assert upsert_rows(items, (5, 2017, "e", "y")) == {5: "inserted"}


def test_task_failure_leaves_table_unchanged(items):
    failing_df = items.read().withColumn(
        "note", F.expr("IF(id = 4, raise_error('lost'), 'y')")
    )
    with pytest.raises(Exception, match="lost"):
        items.overwrite(failing_df, gather=False)
    assert collect_sorted_rows(items.read()) == INITIAL_ROWS


def test_interrupt_before_commit_leaves_table_unchanged(items, monkeypatch):
    def interrupt_commit(*_):
        # Simulate a partially written commit file.
        Path(items.path, "_commits", "0000000002.json.abc.draft").write_text('{"numb')
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish_text", interrupt_commit)
        upsert_rows(items, (1, 2016, "a", "y"))
    assert collect_sorted_rows(items.read()) == INITIAL_ROWS
    assert upsert_rows(items, (1, 2016, "a", "y")) == {1: "changed"}
    assert collect_sorted_rows(items.read()) == [(1, 2016, "a", "y"), *INITIAL_ROWS[1:]]


def test_existing_commit_cannot_be_overwritten(spark, items):
    with pytest.raises(FileExistsError):
        Folder(spark, items.path).publish_text("_commits/0000000001.json", "{}")
    assert collect_sorted_rows(items.read()) == INITIAL_ROWS


def test_old_snapshot_is_readable_until_unused_folders_are_removed(items):
    old_snapshot_df = items.read()
    upsert_rows(items, (3, 2016, "c", "y"), (9, None, None, None))
    assert collect_sorted_rows(old_snapshot_df) == INITIAL_ROWS
    current_rows = collect_sorted_rows(items.read())
    assert len(items.unused_folders()) == 1
    shutil.rmtree(items.unused_folders()[0])
    assert collect_sorted_rows(items.read()) == current_rows
    assert items.quarantine().count() == 1


def test_empty_tables_are_written_with_declared_schema(spark):
    warehouse = Warehouse(spark)
    warehouse.create_tables()
    for table in WAREHOUSE_TABLES:
        (folder,) = warehouse[table].snapshot().folders
        actual_dtypes = spark.read.parquet(f"{warehouse[table].path}/{folder}").dtypes
        assert actual_dtypes == [(field.name, field.type) for field in table.fields]
