"""Test byte-level and word-level substring deduplication against a brute-force reference."""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pytest

from tallyhouse.llm.blocks import BlockedCorpus
from tallyhouse.llm.repeated_bytes import remove_repeated_bytes
from tallyhouse.llm.repeated_windows import CountMinSketch, remove_repeated_windows
from tests.llm.corpora import (
    documents,
    sort_rows,
    is_earlier,
    generate_overlapping_rows,
    generate_prose,
    split_words,
)


def compute_removal_masks(
    rows: list[tuple[int | None, Sequence]], width: int
) -> list[list[bool]]:
    first_doc_ids = {}
    for doc_id, tokens in rows:
        for i in range(len(tokens) - width + 1):
            if not is_earlier(first_doc_ids.get(tokens[i : i + width]), doc_id):
                first_doc_ids[tokens[i : i + width]] = doc_id
    masks = [[False] * len(tokens) for _, tokens in rows]
    for (doc_id, tokens), mask in zip(rows, masks, strict=True):
        for i in range(len(tokens) - width + 1):
            if is_earlier(first_doc_ids[tokens[i : i + width]], doc_id):
                mask[i : i + width] = [True] * width
    return masks


def without_repeated_bytes(rows, width):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for (doc_id, data), mask in zip(
        rows, compute_removal_masks(rows, width), strict=True
    ):
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), mask.__getitem__)
            if removed
        ]
        retained = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        yield doc_id, len(data), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], retained


def without_repeated_words(rows, width):
    rows = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    for (doc_id, words), mask in zip(
        rows, compute_removal_masks(rows, width), strict=True
    ):
        retained = [
            word for word, removed in zip(words, mask, strict=True) if not removed
        ]
        yield doc_id, len(words), sum(mask), " ".join(retained)


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (50, {}),
        (50, {"common_from": 3, "block_bytes": 2000, "memory_tuples": 200}),
        (8, {"common_from": 20}),
    ],
)
def test_byte_dedup_matches_brute_force(spark, width, layout):
    rows = generate_overlapping_rows(seed=width)
    result_df = remove_repeated_bytes(documents(spark, rows), width, **layout)
    assert sort_rows(result_df) == sort_rows(without_repeated_bytes(rows, width))


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (13, {}),
        (13, {"sketch": CountMinSketch(width=16, depth=2), "block_bytes": 2000}),
        (1, {}),
    ],
)
def test_word_dedup_matches_brute_force_despite_sketch_collisions(spark, width, layout):
    rows = generate_overlapping_rows(seed=width)
    result_df = remove_repeated_windows(documents(spark, rows), width, **layout)
    assert sort_rows(result_df) == sort_rows(without_repeated_words(rows, width))


@pytest.mark.parametrize(
    ("remove", "by_hand", "width"),
    [
        (remove_repeated_bytes, without_repeated_bytes, 50),
        (remove_repeated_windows, without_repeated_words, 13),
    ],
)
def test_heavily_duplicated_rows_each_produce_an_output_row(
    spark, remove, by_hand, width
):
    rows = (
        generate_overlapping_rows(seed=3)
        + [(-5, generate_prose(1, 30)), (None, generate_prose(1, 40)), (7, None)] * 150
    )
    result_df = remove(documents(spark, rows), width, block_bytes=8000)
    assert sort_rows(result_df) == sort_rows(by_hand(rows, width))


@pytest.mark.parametrize("hot_id", ["0", "NULL"])
def test_hot_key_does_not_create_oversized_blocks(spark, hot_id):
    docs_df = spark.range(30_000, numPartitions=4).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id", "repeat('x', 36) AS text"
    )
    block_sizes_df = BlockedCorpus(docs_df, block_bytes=50_000).map(
        lambda block: {"held": [len(block.rows)], "copies": [block.copies.sum()]},
        "held long, copies long",
    )
    row_counts, copy_counts = zip(*block_sizes_df.collect(), strict=True)
    assert (
        max(row_counts) <= 500
        and max(copy_counts) < 3000
        and sum(copy_counts) == 30_000
    )


def test_long_documents_are_not_truncated(spark):
    shared_suffix = generate_prose(3, 40)
    rows = [
        (1, f"{generate_prose(1, 60_000)} {shared_suffix}"),
        (2, f"{generate_prose(2, 60_000)} {shared_suffix}"),
    ]
    rows += [
        (3, "z" * 150_000),
        (4, "z" * 150_001),
        (5, "yo " * 40_000),
        (6, "yo " * 40_001),
    ]
    docs_df = documents(spark, rows)
    assert sort_rows(remove_repeated_bytes(docs_df)) == sort_rows(
        without_repeated_bytes(rows, 50)
    )
    assert sort_rows(remove_repeated_windows(docs_df)) == sort_rows(
        without_repeated_words(rows, 13)
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_handles_empty_table_and_null_or_empty_text(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    assert [
        row[1] for row in remove(documents(spark, [(1, None), (2, "")])).collect()
    ] == [0, 0]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_all_passes_reuse_one_document_shuffle(spark, data_dir, remove):
    result_df = remove(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_sketch_never_underestimates_and_rarely_overestimates():
    fingerprints = (
        np.random.default_rng(0).integers(0, 100_000, 20_000).astype(np.uint32)
    )
    counts = Counter(fingerprints.tolist())
    exact = np.minimum([counts[value] for value in fingerprints.tolist()], 2)
    estimates = CountMinSketch(width=1 << 17).estimates(
        fingerprints, np.ones(20_000, np.uint8)
    )
    assert (estimates >= exact).all()
    assert 0 < (estimates > exact).mean() < 0.01
