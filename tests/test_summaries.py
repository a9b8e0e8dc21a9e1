"""Tests for summary tables and exports."""

import pytest

from tallyhouse.plans.publishing import export_sales_wide
from tallyhouse.plans.yearly_summary import (
    YEARLY_SALES,
    maintain_yearly_sales,
    update_summary,
)
from tallyhouse.reports.dashboard import PANELS, dashboard_measures
from tallyhouse.sources.extracts import Extracts
from tallyhouse.statements import get_job_sql
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.totals import stream_yearly_sales
from tests.comparing import assert_results_equal, query, collect_sorted_rows, run_sql
from tests.samples import CLEAN_BATCH, write_extracts, write_messy_extracts


def test_summary_updates_are_incremental_and_idempotent(spark, tmp_path):
    folder = write_messy_extracts(tmp_path, seed=3)
    extracts = Extracts(spark, folder)
    warehouse = Warehouse(spark)
    first_df, second_df, third_df = (
        update_summary(extracts.as_of(n), warehouse) for n in (1, 2, 3)
    )
    changes = first_df.union(second_df).union(third_df).toArrow()
    assert_results_equal(changes, run_sql(folder, get_job_sql(maintain_yearly_sales)))
    assert update_summary(extracts, warehouse).isEmpty()
    summary = warehouse.read(YEARLY_SALES).toArrow()
    assert_results_equal(summary, run_sql(folder, get_job_sql(stream_yearly_sales)))


def test_export_overwrites_previous_output(spark, tmp_path):
    output_path = str(tmp_path / "export")
    export_sales_wide(
        spark, write_extracts(tmp_path / "first", CLEAN_BATCH), output_path
    )
    null_date_batch = {"sales_order": [(2, "SO2", None, 1, 10)]}
    export_df = export_sales_wide(
        spark,
        write_extracts(tmp_path / "second", CLEAN_BATCH, null_date_batch),
        output_path,
    )
    assert collect_sorted_rows(export_df.groupBy("calendar_year").count()) == [
        (2016, 3)
    ]
    parquet_df = spark.read.parquet(f"{output_path}/sales_wide")
    assert collect_sorted_rows(parquet_df.groupBy("calendar_year").count()) == [
        (2016, 3)
    ]


def test_dashboard_panel_totals_match_report_totals(spark, extracts_folder):
    ((*sales_totals, total_kpi),) = query(
        extracts_folder,
        """SELECT count(*), sum(sale_price), sum(profit), (SELECT sum(kpi) FROM now_target)
           FROM now_sale WHERE profit IS NOT NULL AND sales_order_line_number IS NOT NULL""",
    )
    grouped_by_panel = dashboard_measures(spark, extracts_folder).groupBy("panel")
    assert collect_sorted_rows(
        grouped_by_panel.sum("line_count", "total_sales", "total_profit", "total_kpi")
    ) == [
        (panel, *sales_totals, None if panel in ("month", "product") else total_kpi)
        for panel in sorted(PANELS)
    ]


def test_dashboard_measures_for_single_country(spark, tmp_path):
    dashboard_df = dashboard_measures(spark, write_extracts(tmp_path, CLEAN_BATCH))
    (canada,) = dashboard_df.filter(
        "member_name = 'Canada' AND calendar_year = 2016"
    ).collect()
    assert (canada.line_count, canada.total_units, canada.total_sales) == (2, 8, 125)
    ratios = (canada.margin, canada.attainment, canada.growth)
    assert ratios == pytest.approx((79.6298 / 125, 125 / 1750.5, -0.375))
