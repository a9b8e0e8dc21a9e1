import re

import pytest

from tallyhouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
    generate_prose,
)

BENCHMARK_SCHEMA = "item_id long, text string"
LONG_ITEM = generate_words(1, 30)
BENCHMARK = [
    (2, " ".join(LONG_ITEM)),
    (10, " ".join(LONG_ITEM[5:20])),
    (10, "a second text under one id"),
    (3, "Two Words"),
    (3, "Two Words"),
    (4, "ÉCLAIR"),
    (5, "la " * 12),
    (None, "an item without an id"),
    (6, None),
    (7, " ?! "),
]
ROWS = [
    (
        1,
        f"{generate_prose(2, 40)} {', '.join(LONG_ITEM).title()} {generate_prose(3, 40)}",
    ),
    (2, " ".join(LONG_ITEM[:9])),
    (3, " ".join(LONG_ITEM[9:19])),
    (4, " ".join(reversed(LONG_ITEM))),
    (5, "two_WORDS! Éclair éclair, a second text under one id; two words"),
    (6, "la " * 9),
    (7, "la " * 3000),
    (8, "Here is an item without an id."),
    (9, f"{generate_prose(4, 70_000)} {' '.join(LONG_ITEM[-10:])}"),
    (10, "two words"),
    (10, "two words"),
    (10, "words two"),
    (None, "two words"),
    *EDGE_CASE_ROWS,
]


def split_normalised_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def compute_expected_matches(rows, benchmark, width):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = split_normalised_words(text)
        for i in range(max(len(words) - width + 1, min(len(words), 1))):
            item_ids_by_ngram.setdefault(words[i : i + width], set()).add(item_id)
    for doc_id, text in rows:
        words = split_normalised_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in item_ids_by_ngram:
                    matched_positions |= set(range(i, i + length))
                    matched_ids |= item_ids_by_ngram[words[i : i + length]]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(window_words=4, shingle_words=2)]
)
def test_contamination_matches_brute_force(spark, matching):
    benchmark = spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
    result = find_contamination(documents(spark, ROWS), benchmark, matching)
    expected = compute_expected_matches(ROWS, BENCHMARK, matching.window_words)
    assert sort_rows(result) == sort_rows(expected)


def test_partial_matches_respect_containment_threshold(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j")], BENCHMARK_SCHEMA)
    docs = documents(spark, [(1, "x b c d e f g h i x"), (2, "x b c d x f g h i x")])
    result = find_contamination(
        docs, benchmark, MatchConfig(shingle_words=1, containment=0.8)
    )
    assert sort_rows(result) == [(1, 10, [*range(10)], ["1"]), (2, 10, [], [])]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    result = drop_contaminated(
        documents(spark, ROWS), spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
    )
    expected_matches = compute_expected_matches(ROWS, BENCHMARK, 10)
    clean_rows = [
        row for row, match in zip(ROWS, expected_matches, strict=True) if not match[2]
    ]
    assert sort_rows(result) == sort_rows(documents(spark, clean_rows))


def test_handles_empty_inputs(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert sort_rows(result) == [(1, 2, [], [])]
    benchmark = spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
    assert find_contamination(documents(spark, []), benchmark).collect() == []
