"""End-to-end CLI tests, from warehouse creation to reporting."""

from datetime import date

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import discover_jobs
from tests.comparing import collect_sorted_rows
from tests.samples import CLEAN_BATCH, calendar_lines, write_extracts


def test_create_load_refresh_verify_and_query(spark, tmp_path, capsys):
    warehouse_path, report_path, calendar_path = (
        str(tmp_path / name) for name in ("dw", "report", "days.csv")
    )
    lines = calendar_lines(date(2015, 1, 1), date(2016, 12, 31))
    (tmp_path / "days.csv").write_text(
        "\n".join([*lines, "a made-up broken line"]), "utf-8"
    )
    initial_extracts = write_extracts(tmp_path / "first", CLEAN_BATCH)
    updated_extracts = write_extracts(
        tmp_path / "second", CLEAN_BATCH, {"country": [(2, "México")]}
    )

    main(["create", warehouse_path])
    main(
        [
            "load",
            initial_extracts,
            warehouse_path,
            "--mode",
            "INITIALISE",
            "--calendar-file",
            calendar_path,
        ]
    )
    main(["refresh", updated_extracts, warehouse_path])
    main(["weekly", updated_extracts, warehouse_path])
    main(["verify", warehouse_path])
    main(["unused", warehouse_path])
    query = "SELECT country_name, sum(total_yearly_sales) FROM vw_total_yearly_sales GROUP BY 1"
    main(["sql", warehouse_path, query, "--output", report_path])

    assert collect_sorted_rows(spark.read.parquet(report_path)) == [
        ("Canada", 325),
        ("México", 44),
    ]
    stdout = capsys.readouterr().out
    assert "dim_date: 1 rejected as wrong_field_count" in stdout
    assert f"{warehouse_path}/stage_region/write=" in stdout


def test_jobs_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(["run", "total_yearly_kpi", write_extracts(tmp_path, CLEAN_BATCH)])
    assert "1750.5000" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "nothing", str(tmp_path)])


def test_missing_warehouse_raises_error(spark, tmp_path):
    for command in (["verify"], ["load", write_extracts(tmp_path, CLEAN_BATCH)]):
        with pytest.raises(FileNotFoundError, match="no warehouse"):
            main([*command, str(tmp_path / "nowhere")])
