"""Test that sketch-based estimates and the audit sample stay within their error bounds."""

import pytest

from tallyhouse.reports import estimates
from tests.comparing import query, collect_sorted_rows


def test_distinct_reach(spark, extracts_folder):
    exact_rows = query(
        extracts_folder,
        """SELECT product_id, calendar_year, count(*), count(DISTINCT sales_order_id),
                  count(DISTINCT sales_person_id)
           FROM now_sale WHERE product_id IS NOT NULL
           GROUP BY product_id, ROLLUP (calendar_year) ORDER BY ALL""",
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_distinct_reach(spark, extracts_folder)
    )
    for row, expected in zip(approx_rows, exact_rows, strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


def test_profit_quantiles(spark, extracts_folder):
    exact_rows = query(
        extracts_folder,
        """SELECT calendar_year, country_id, list(profit ORDER BY profit)
           FROM now_sale WHERE profit IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_profit_quantiles(spark, extracts_folder)
    )
    for row, (year, country_id, profits) in zip(approx_rows, exact_rows, strict=True):
        n = len(profits)
        assert row[:3] == (year, country_id, n)
        for quantile, value in zip((0.05, 0.5, 0.95), row[3:], strict=True):
            ranks = [rank for rank, profit in enumerate(profits, 1) if profit == value]
            assert any(abs(rank - quantile * n) <= n / 100 + 1 for rank in ranks)


@pytest.mark.parametrize("one_in", [1000, 200])
def test_busiest_sellers(spark, extracts_folder, one_in):
    exact_rows = query(
        extracts_folder,
        """SELECT sales_person_id, product_id, count(*) FROM now_sale
           WHERE sales_person_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL""",
    )
    exact_counts = {row[:2]: row[2] for row in exact_rows}
    threshold = sum(exact_counts.values()) / one_in
    result_df = estimates.approx_busiest_sellers(spark, extracts_folder, one_in)
    approx_counts = {row[:2]: row[2] for row in collect_sorted_rows(result_df)}
    assert (
        approx_counts.keys()
        >= {pair for pair, count in exact_counts.items() if count >= threshold}
        != set()
    )
    for pair, count in approx_counts.items():
        assert exact_counts[pair] >= threshold / 2 >= abs(count - exact_counts[pair])


def test_audit_sample(spark, extracts_folder):
    amounts = dict(
        query(extracts_folder, "SELECT #1, abs(sale_price)::DOUBLE FROM now_sale")
    )
    turnover = sum(amounts.values())
    inclusion_probs = {
        line_id: min(1, amount * 2000 / turnover) for line_id, amount in amounts.items()
    }
    sample = collect_sorted_rows(
        estimates.audit_sample_by_value(spark, extracts_folder)
    )
    weights = {line_id: weight for line_id, _, weight in sample}

    assert len(weights) == len(sample)
    assert weights.keys() >= {
        line_id for line_id, prob in inclusion_probs.items() if prob == 1
    }
    assert weights == pytest.approx(
        {line_id: 1 / inclusion_probs[line_id] for line_id in weights}
    )
    estimate = sum(weight * amounts[line_id] for line_id, weight in weights.items())
    assert estimate == pytest.approx(turnover, rel=0.1)


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, scattered, data_dir):
    folder = f"{data_dir}/sf0.001"
    sample = collect_sorted_rows(estimates.audit_sample_by_value(spark, folder))
    assert (
        collect_sorted_rows(estimates.audit_sample_by_value(scattered, folder))
        == sample
    )
    assert (
        collect_sorted_rows(estimates.audit_sample_by_value(spark, folder, seed=1))
        != sample
    )
