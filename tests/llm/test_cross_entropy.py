import math
from collections import Counter

import pytest

from tallyhouse.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_low_quality_text,
    generate_prose,
    split_words,
)

ID_SCHEMA = "doc_id long"


def compute_expected_losses(rows, target_ids, order, weight):
    word_counts = Counter(
        word for i, text in rows if i in target_ids for word in split_words(text)
    )
    doc_tokens = [
        [
            *[" start"] * (order - 1),
            *[w if word_counts[w] >= 2 else " ?" for w in split_words(text)],
            " end",
        ]
        for _, text in rows
    ]
    ngrams_by_doc = [
        [tuple(t[i - order : i]) for i in range(order, len(t) + 1)] for t in doc_tokens
    ]

    def compute_loss(
        doc_ngrams: list[tuple], train_ngrams: list[tuple], scale: float
    ) -> float:
        ngram_counts = Counter(
            ngram[-n:] for ngram in train_ngrams for n in range(1, order + 1)
        )
        context_counts = Counter(
            ngram[-n:-1] for ngram in train_ngrams for n in range(2, order + 1)
        )
        bits = 0.0
        for ngram in doc_ngrams:
            likelihood = max(scale * ngram_counts[ngram[-1:]], 0.5) / max(
                scale * len(train_ngrams), 1
            )
            for n in range(2, order + 1):
                likelihood = scale * ngram_counts[ngram[-n:]] + weight * likelihood
                likelihood /= scale * context_counts[ngram[-n:-1]] + weight
            bits -= math.log2(likelihood)
        return bits / len(doc_ngrams)

    for row_index, doc_ngrams in enumerate(ngrams_by_doc):
        other_ngrams = [
            (rows[i][0], ngram)
            for i, ngrams in enumerate(ngrams_by_doc)
            if i != row_index
            for ngram in ngrams
        ]
        target = [ngram for doc_id, ngram in other_ngrams if doc_id in target_ids]
        background = [ngram for _, ngram in other_ngrams]
        yield len(doc_ngrams), compute_loss(doc_ngrams, target, 1), compute_loss(
            doc_ngrams, background, len(target) / len(background)
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_brute_force(spark, order):
    rows = [(i, generate_prose(i % 25, 10 + 3 * i)) for i in range(30)] + EDGE_CASE_ROWS
    target_ids = {*range(0, 30, 2), 9001, 9005}
    target_df = spark.createDataFrame(
        [(i,) for i in [*target_ids, 0, None, 777]], ID_SCHEMA
    )
    docs = documents(spark, rows)
    scored = cross_entropy_difference(docs, target_df, order, prior_weight=5).collect()
    actual = sorted(
        (row.n_tokens, row.target_loss, row.background_loss) for row in scored
    )
    expected = sorted(compute_expected_losses(rows, target_ids, order, weight=5))
    assert actual == [pytest.approx(row) for row in expected]
    assert all(row.in_target == (row.doc_id in target_ids) for row in scored)


def test_counts_every_occurrence_of_heavily_duplicated_rows(spark):
    rows = [(i, generate_prose(i, 40)) for i in range(10)] + [
        (2, generate_prose(2, 30)),
        (None, generate_prose(3, 20)),
    ] * 45
    target_df = spark.createDataFrame([(1,), (2,)], ID_SCHEMA)
    scored = cross_entropy_difference(
        documents(spark, rows), target_df, block_bytes=2000
    ).collect()
    actual = sorted(
        (row.n_tokens, row.target_loss, row.background_loss) for row in scored
    )
    assert actual == [
        pytest.approx(row)
        for row in sorted(compute_expected_losses(rows, {1, 2}, 2, 500))
    ]


def test_unseen_prose_scores_lower_than_low_quality_text(spark):
    rows = [
        (i, generate_prose(i, 150) if i % 4 else generate_low_quality_text(i, 150))
        for i in range(300)
    ]
    rows.append((301, generate_prose(301, 70_000)))
    target_df = spark.createDataFrame([(i,) for i in range(150) if i % 4], ID_SCHEMA)
    docs = documents(spark, rows)
    scored = cross_entropy_difference(docs, target_df).filter("NOT in_target").collect()
    prose_scores = [row.score for row in scored if row.doc_id % 4]
    assert max(prose_scores) < min(row.score for row in scored if row.doc_id % 4 == 0)


def test_handles_empty_inputs(spark):
    empty_target_df = spark.createDataFrame([], ID_SCHEMA)
    scored = cross_entropy_difference(
        documents(spark, EDGE_CASE_ROWS), empty_target_df
    ).collect()
    assert [row.score for row in scored] == [0] * len(EDGE_CASE_ROWS)
    assert (
        cross_entropy_difference(documents(spark, []), empty_target_df).collect() == []
    )
