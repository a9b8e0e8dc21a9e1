"""Tests for the calendar file, the JDBC reader and the scratch directory."""

from datetime import date
from types import SimpleNamespace

import pytest

from tallyhouse.plans.date_dimension import (
    generate_calendar_days,
    extend_calendar,
    load_calendar,
)
from tallyhouse.schema.source import ORDER, SOURCE_TABLES
from tallyhouse.schema.warehouse import DIM_DATE
from tallyhouse.session import make_scratch_path
from tallyhouse.sources.calendar_file import read_calendar_file, write_calendar_file
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.stored_table import ConstraintViolationError
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.samples import CLEAN_BATCH, calendar_line, calendar_lines, write_extracts

SOURCE_COLUMN_MAPPING = {
    "sales_order_id": "SalesOrderID",
    "sales_order_date": "SalesOrderDate",
}


def replace_csv_field(day: int, field_index: int, value: str) -> str:
    fields = calendar_line(date(2016, 1, day)).split(",")
    fields[field_index] = value
    return ",".join(fields)


def test_calendar_lines_are_parsed_without_unquoting_or_trimming(spark, tmp_path):
    # Deliberately malformed lines, mapped to the expected rejection reason (None if accepted).
    cases = {
        calendar_line(date(2016, 1, 2)) + "\r": None,
        replace_csv_field(3, 3, '"Sunday"'): None,
        replace_csv_field(4, 2, "0255"): None,
        replace_csv_field(5, 3, "a\rb"): None,
        calendar_line(date(2016, 1, 6)) + "\r\r": "missing_calendar_semester",
        "": "wrong_field_count",
        replace_csv_field(7, 3, '"a,b"'): "wrong_field_count",
        replace_csv_field(8, 4, ""): "missing_spanish_day_name_of_week",
        replace_csv_field(9, 2, " 1"): "missing_day_number_of_week",
        replace_csv_field(10, 2, "256"): "out_of_range_day_number_of_week",
        replace_csv_field(11, 1, "2016-02-30"): "missing_full_date",
        replace_csv_field(12, 1, "2016-1-12"): "missing_full_date",
        replace_csv_field(13, 0, "2147483648"): "missing_date_id",
        replace_csv_field(14, 7, "Thur"): "too_long_day_name_of_week_abbr",
        calendar_line(date(2016, 1, 14)): None,
        replace_csv_field(15, 0, "20160102"): "repeated_date_id",
        replace_csv_field(16, 1, "2016-01-15"): "repeated_full_date",
    }
    path = tmp_path / "calendar.csv"
    path.write_bytes("\n".join([calendar_line(date(2016, 1, 1)), *cases]).encode())
    assert (
        dict(
            read_calendar_file(spark, str(path)).select("line_text", "reason").collect()
        )
        == cases
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = calendar_lines(date(2016, 1, 1), date(2016, 2, 29))
    path = tmp_path / "calendar.csv"
    path.write_text(
        "\n".join(lines + [line.replace("Tag", "Copy") for line in lines]), "utf-8"
    )
    valid_df = read_calendar_file(session, str(path)).filter("reason IS NULL")
    assert collect_sorted_rows(valid_df.groupBy("german_day_name_of_week").count()) == [
        ("Tag", 60)
    ]


def test_calendar_extension_loads_only_once(spark, tmp_path):
    base_path = str(tmp_path / "old")
    extension_path = str(tmp_path / "new")
    base_df = generate_calendar_days(spark, date(2017, 12, 1), date(2017, 12, 31))
    write_calendar_file(base_df, base_path)
    future_batch = {"sales_order": [(5, "SO5", "2019-03-01", 1, 10)]}
    extension_df = extend_calendar(
        spark,
        write_extracts(tmp_path / "source", CLEAN_BATCH, future_batch),
        extension_path,
    )

    warehouse = Warehouse(spark)
    load_calendar(warehouse, base_path)
    load_calendar(warehouse, extension_path)
    snapshot_before = warehouse[DIM_DATE].snapshot()
    with pytest.raises(ConstraintViolationError):
        load_calendar(warehouse, extension_path)
    assert warehouse[DIM_DATE].snapshot() == snapshot_before
    assert extension_df.count() == 730
    assert collect_sorted_rows(warehouse.read(DIM_DATE)) == collect_sorted_rows(
        base_df.union(extension_df)
    )


def test_extend_calendar_overwrites_previous_output(spark, tmp_path):
    output_path = tmp_path / "days.csv"
    for year in (2019, 2018):
        future_batch = {"sales_order": [(5, "SO5", f"{year}-03-01", 1, 10)]}
        extend_calendar(
            spark, write_extracts(tmp_path / str(year), future_batch), str(output_path)
        )
    assert len(output_path.read_text("utf-8").splitlines()) == 1 + 365


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory) -> str:
    """Populate an embedded Derby database and return its JDBC URL; no server is started."""
    folder = tmp_path_factory.mktemp("database")
    extracts = Extracts(spark, write_extracts(folder, CLEAN_BATCH))
    url = f"jdbc:derby:{folder}/sales;create=true"
    edge_cases = [
        (5, "", date(2017, 1, 1), None, None),
        (900, " so 9 ", date(2017, 1, 2), 1, 1),
    ]
    edge_cases += [(7, None, date(2017, 1, 1), 1, 1), (8, "SO8", None, 1, 1)]
    tables = {table.name: extracts.current(table) for table in SOURCE_TABLES}
    tables["odd_orders"] = spark.createDataFrame(
        edge_cases, ORDER.ddl
    ).withColumnsRenamed(SOURCE_COLUMN_MAPPING)
    tables["doubled_orders"] = spark.createDataFrame(edge_cases * 2, ORDER.ddl)
    for name, df in tables.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)
    return url


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert make_scratch_path(session).startswith("hdfs:///shared/tallyhouse-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        make_scratch_path(make_fake_cluster_session({}))


def test_local_session_sets_default_checkpoint_dir_once():
    session = make_fake_cluster_session({})
    context = session.sparkContext
    checkpoint_dirs = []
    context.master, context.setCheckpointDir = "local[2]", checkpoint_dirs.append
    context.getCheckpointDir = lambda: checkpoint_dirs[0] if checkpoint_dirs else None
    first_path = make_scratch_path(session)
    second_path = make_scratch_path(session)
    assert len(checkpoint_dirs) == 1 and first_path != second_path
    assert first_path.startswith(checkpoint_dirs[0]) and second_path.startswith(
        checkpoint_dirs[0]
    )
