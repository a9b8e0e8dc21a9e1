"""Tests for write amplification when rebuilding a large sales fact table."""

from tallyhouse.plans.loads import load_rebuild
from tests.sieving import NUM_LINES, make_prefilter_session, write_large_extracts


def test_rebuild_writes_only_changed_lines(spark, tmp_path):
    fact_df = load_rebuild(
        make_prefilter_session(spark), write_large_extracts(tmp_path)
    )
    assert fact_df.selectExpr("count(*)", "sum(sale_price)").first() == (
        NUM_LINES,
        50 * NUM_LINES + 10,
    )
    outcome_dirs = {
        file.split("/")[-2] for file in fact_df.inputFiles() if "/outcome=" in file
    }
    assert outcome_dirs == {"outcome=inserted", "outcome=changed"}
