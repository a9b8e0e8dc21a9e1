"""Tests for the ML models: output rows, holdout-year accuracy and data leakage."""

import math
import shutil
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.learning.attainment import predict_kpi_attainment
from tallyhouse.learning.forecast import forecast_monthly_sales
from tallyhouse.learning.prices import estimate_missing_prices
from tallyhouse.schema.source import ORDER_LINE, SOURCE_TABLES
from tallyhouse.statements import prepend_ctes
from tests.comparing import assert_results_equal, query, collect_sorted_rows, run_sql

PAIR_COUNTS_SQL = """SELECT sales_person_id, product_id, count(*) FROM now_sale
           WHERE sales_person_id IS NOT NULL AND product_id IS NOT NULL AND {} GROUP BY ALL"""


def has_patterns(folder: str) -> bool:
    """Return True for the sample extracts, which have learnable patterns; messy ones are random."""
    return folder.endswith("sf0.01")


def test_forecast_monthly_sales(spark, extracts_folder):
    totals = defaultdict(int)
    sql = "SELECT segment_id, sales_order_date, sale_price FROM now_sale WHERE segment_id NOTNULL"
    for segment, order_date, price in query(extracts_folder, sql):
        totals[segment, order_date.year, order_date.month] += price
    train_segments = sorted({segment for segment, year, _ in totals if year < 2016})
    rows = collect_sorted_rows(forecast_monthly_sales(spark, extracts_folder))

    assert [(r[0], r[1].month) for r in rows] == [
        (s, m) for s in train_segments for m in range(1, 13)
    ]
    for segment, month, forecast, actual, naive in rows:
        assert 0 <= forecast < math.inf
        assert actual == totals[segment, 2016, month.month]
        assert naive == pytest.approx(
            float(sum(totals[segment, 2015, m] for m in range(13))) / 12
        )
    if has_patterns(extracts_folder):
        forecast, actual, naive = np.array([row[2:] for row in rows], float).T
        assert abs(forecast - actual).sum() < 0.8 * abs(naive - actual).sum()


def test_predict_kpi_attainment(spark, extracts_folder):
    expected = query(
        extracts_folder,
        """SELECT sales_person_id, sum(kpi), sum(kpi) <= (
               SELECT coalesce(sum(sale_price), 0) FROM now_sale s
               WHERE s.sales_person_id = t.sales_person_id AND calendar_year = 2016)
           FROM now_target t WHERE sales_year = 2016 AND sales_person_id IS NOT NULL
           GROUP BY 1 HAVING sum(kpi) > 0 ORDER BY 1""",
    )
    rows = collect_sorted_rows(predict_kpi_attainment(spark, extracts_folder))
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] <= 1 for row in rows)
    if has_patterns(extracts_folder):
        pos_scores, neg_scores = (
            [row[3] for row in rows if row[2] is label] for label in (True, False)
        )
        assert np.greater.outer(pos_scores, neg_scores).mean() >= 0.65


def test_estimate_missing_prices(spark, extracts_folder):
    expected = query(
        extracts_folder,
        """SELECT sales_order_line_item_id, sale_price FROM now_line
           WHERE units_sold > 0 AND product_id IS NOT NULL AND calendar_year BETWEEN 2001 AND 2017
             AND (sale_price IS NULL OR calendar_year >= 2016) ORDER BY 1""",
    )
    rows = collect_sorted_rows(estimate_missing_prices(spark, extracts_folder))
    assert [row[:2] for row in rows] == expected
    assert all(0 < row[2] < math.inf for row in rows)
    if has_patterns(extracts_folder):
        errors = [
            abs(estimate / float(price) - 1)
            for _, price, estimate in rows
            if price and price > 0
        ]
        assert np.mean(np.array(errors) <= 0.1) >= 0.8


@pytest.fixture(scope="module")
def other_future(data_dir, tmp_path_factory) -> str:
    """Copy the smallest sample, replacing prices from 2016 onward with a dummy value or null."""
    sample_dir = f"{data_dir}/sf0.001"
    folder = tmp_path_factory.mktemp("future")
    for table in SOURCE_TABLES:
        shutil.copyfile(
            f"{sample_dir}/{table.name}.parquet", folder / f"{table.name}.parquet"
        )
    is_holdout = "sales_order_id IN (SELECT sales_order_id FROM now_sale WHERE calendar_year > 2015)"
    price_expr = f"if({is_holdout}, if(product_id > 60, NULL, 777), sale_price)"
    lines_sql = (
        f"SELECT * REPLACE ({price_expr} AS sale_price) FROM sales_order_line_item"
    )
    pq.write_table(
        run_sql(sample_dir, prepend_ctes(lines_sql)),
        folder / f"{ORDER_LINE.name}.parquet",
    )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (forecast_monthly_sales, "actual_sales"),
        (predict_kpi_attainment, "reached"),
        (estimate_missing_prices, "sale_price"),
    ],
)
def test_holdout_year_does_not_leak_into_predictions(
    spark, data_dir, other_future, job, outcome
):
    baseline_df, perturbed_df = (
        job(spark, f).drop(outcome) for f in (f"{data_dir}/sf0.001", other_future)
    )
    assert_results_equal(perturbed_df.toArrow(), baseline_df.toArrow())
