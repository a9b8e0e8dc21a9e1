import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.quality_classifier import (
    drop_low_quality,
    fit_isotonic_regression,
    score_quality,
)
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from tallyhouse.llm.text_statistics import compute_text_counts
from tallyhouse.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_low_quality_text,
    generate_prose,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": len(repeated_positions),
    }


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.none() | st.text("ab #é\n\r\u00a0\U0001f600", max_size=60), min_size=1)
)
def test_text_counts_match_brute_force(texts):
    counts = compute_text_counts(Texts.of(pa.array(texts, pa.string())))
    for row_index, text in enumerate(texts):
        expected = compute_expected_counts(text)
        assert {name: counts[name][row_index] for name in expected} == expected


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_squared_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_robust_covariance_recovers_correlation_with_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([3, -2], covariance, 24_000)
    outliers = rng.normal([6, -6], 0.3, (6000, 2))
    scopes = ["spoilt"] * 30_000 + ["sound"] * 24_000
    points = pa.table({"scope": scopes, "point": [*inliers, *outliers, *inliers]})
    fitted = RobustCovariance([0.01, 0.01]).fit(spark.createDataFrame(points)).collect()
    estimates = {
        row.scope: np.linalg.inv(np.reshape(row.precision, (2, 2))) for row in fitted
    }
    assert all(row.centre == pytest.approx([3, -2], abs=0.05) for row in fitted)
    assert estimates["sound"] == pytest.approx(covariance, abs=0.05)
    assert estimates["spoilt"] / estimates["spoilt"][0, 0] == pytest.approx(
        covariance, abs=0.05
    )


def test_detects_outliers_per_group(spark):
    rows = [(i, generate_prose(i, 60 + i)) for i in range(120)]
    rows += [(200 + i, generate_low_quality_text(i, 80)) for i in range(18)]
    rows += [(300 + i, generate_prose(i, 90).upper()) for i in range(60)]
    rows += [
        (400, generate_prose(1, 90).upper()),
        (401, generate_prose(2, 70_000)),
        (402, "ha " * 80),
    ]
    rows += [
        (403, generate_prose(3, 49)),
        (404, generate_prose(4, 50)),
        (404, generate_prose(4, 50)),
        *EDGE_CASE_ROWS,
    ]
    sources = ["headlines" if 300 <= (i or 0) < 400 else None for i, _ in rows]
    docs = documents(spark, rows, lang=[None] * len(rows), source=sources)
    results = apply_quality_rules(docs).collect()
    kept_ids = sorted(row.doc_id for row in results if row.kept)
    assert kept_ids == [*range(120), *range(300, 360), 401, 404, 404]
    assert len(results) == len(rows) and all(row.kept is not None for row in results)
    counts = [(doc_id, compute_expected_counts(text)) for doc_id, text in rows]
    expected_failed_ids = {
        i for i, c in counts if c["n_words"] < max(50, 2 * c["n_repeat_words"])
    }
    assert (
        {row.doc_id for row in results if row.base_failed}
        == expected_failed_ids
        > {402, 403}
    )


def test_small_source_falls_back_to_language_statistics(spark):
    rows = [(i, generate_prose(i, 100)) for i in range(60)] + [
        (100 + i, generate_low_quality_text(3 * i, 100)) for i in range(5)
    ]
    docs = documents(
        spark, rows, lang=["xx"] * 65, source=["large"] * 60 + ["small"] * 5
    )
    assert sorted(r.doc_id for r in apply_quality_rules(docs).collect() if r.kept) == [
        *range(60)
    ]


def test_rules_handle_inputs_with_no_valid_documents(spark):
    assert apply_quality_rules(documents(spark, [], lang=[], source=[])).collect() == []
    (row,) = apply_quality_rules(
        documents(spark, [(1, None)], lang=["a"], source=["b"])
    ).collect()
    assert (row.base_failed, row.kept, row.distance) == (True, False, None)


def test_isotonic_regression_pools_violators_by_weight():
    knots, levels = fit_isotonic_regression(
        np.arange(4.0), np.array([0, 1, 1, 2.0]), np.array([1, 1, 3, 2.0])
    )
    assert (knots, levels) == ((0, 1.75, 3), (0, 0.5, 1))


def test_classifier_uses_only_training_labels(spark):
    rows = [
        (
            i,
            (
                generate_prose(i, 20 + i)
                if i % 4
                else generate_low_quality_text(i, 20 + i)
            ),
        )
        for i in range(400)
    ]
    # Flip every held-out label so that any leakage into training is detectable.
    labels = [(i, int(bool(i % 4) != is_held_out(i))) for i in range(400)]
    labels += [(None, 1), (1, None), labels[2], (10**9, 0)]
    docs = documents(spark, [*rows, (500, generate_prose(0, 70_000)), *EDGE_CASE_ROWS])
    scored = score_quality(docs, spark.createDataFrame(labels, LABEL_SCHEMA)).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    labelled = [row for row in scored if row.doc_id in range(400)]
    assert all(row.held_out == is_held_out(row.doc_id) for row in labelled)
    assert all((row.score >= 0.3) == bool(row.doc_id % 4) for row in labelled)

    train_labels = spark.createDataFrame(
        [x for x in labels[:400] if not is_held_out(x[0])], LABEL_SCHEMA
    )
    retrained_scores = sorted(
        row.score for row in score_quality(docs, train_labels).collect()
    )
    assert retrained_scores == pytest.approx(
        sorted(row.score for row in scored), abs=1e-6
    )


def test_empty_labels_leave_all_rows_unchanged(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    assert {row.score for row in score_quality(docs, empty_labels).collect()} == {0.5}
    assert sort_rows(drop_low_quality(docs, empty_labels)) == sort_rows(docs)
    assert score_quality(documents(spark, []), empty_labels).collect() == []
