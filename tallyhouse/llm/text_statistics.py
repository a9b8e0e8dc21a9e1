"""Per-document text statistics and the features derived from them for quality models."""

import string

import numpy as np
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.arrays import (
    to_binary_array,
    count_true_per_segment,
    covered,
    matrix_to_list_array,
    lengths_to_segment_ids,
)
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.texts import WHITESPACE, Texts, Words, map_texts

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)
FEATURE_NAMES = (
    "length",
    "word_length",
    "symbols",
    "letters",
    "capitals",
    "dup_lines",
    "distinct_words",
    "repeat_words",
)

# Characters that are common in markup and spam but rare in prose.
_SYMBOLS = b"#*$%&|<>"
# Continuation and leading bytes of multi-byte UTF-8 characters.
_CONTINUING = range(0x80, 0xC0)
_LEADING = range(0xC0, 0x100)
_REPEAT_WORDS = 3


def compute_document_statistics(
    docs: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Return ``doc_id``, ``extra_cols``, ``COUNT_COLUMNS`` and ``features`` for each document."""

    def compute_batch_statistics(texts: Texts) -> dict:
        counts = compute_text_counts(texts)
        return counts | {"features": matrix_to_list_array(compute_features(counts))}

    schema = ", ".join(
        [*[f"{name} long" for name in COUNT_COLUMNS], "features array<double>"]
    )
    return map_texts(select_texts(docs, *extra_cols), compute_batch_statistics, schema)


def compute_text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text.

    Words are split on ASCII whitespace. Characters are code points, and all non-ASCII characters
    count as letters. Blank lines are ignored, and a line is a duplicate if it equals an earlier
    one. Repeat words are those in a word trigram that occurs at least twice in the text.
    """

    def count_bytes(*byte_values: int) -> np.ndarray:
        return np.add.reduceat(
            texts.is_among(byte_values), texts.offsets[:-1], dtype=np.int64
        )

    words = Words.of(texts)
    counts = (
        words.counts,
        texts.lengths + 1 - count_bytes(*WHITESPACE, *_CONTINUING),
        count_bytes(*_SYMBOLS),
        count_bytes(*string.ascii_letters.encode(), *_LEADING),
        count_bytes(*string.ascii_uppercase.encode()),
        *_line_counts(texts),
        *_repetition_counts(words),
    )
    return dict(zip(COUNT_COLUMNS, counts, strict=True))


def compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order.

    Sizes get a log transform and proportions an arcsine square root transform, which makes both
    approximately normal and stabilises their variance.
    """

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    def arcsine_ratio(numerator: str, denominator: str) -> np.ndarray:
        return np.arcsin(np.sqrt(ratio(numerator, denominator)))

    return np.column_stack(
        [
            np.log1p(counts["n_words"]),
            np.log1p(ratio("word_chars", "n_words")),
            arcsine_ratio("n_symbols", "word_chars"),
            arcsine_ratio("n_letters", "word_chars"),
            arcsine_ratio("n_capitals", "word_chars"),
            arcsine_ratio("n_dup_lines", "n_lines"),
            arcsine_ratio("n_distinct_words", "n_words"),
            arcsine_ratio("n_repeat_words", "n_words"),
        ]
    )


def _line_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    line_offsets = np.append(0, np.flatnonzero(texts.data == ord("\n")) + 1)
    lengths = np.diff(line_offsets)
    non_blank = (
        count_true_per_segment(texts.is_among(WHITESPACE), line_offsets) < lengths
    )
    line_ids = (
        to_binary_array(texts.data, lengths)
        .dictionary_encode()
        .indices.to_numpy()[non_blank]
    )
    row_ids = texts.row_at(line_offsets[:-1][non_blank])
    n_lines = np.bincount(row_ids, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        np.unique(row_ids << 32 | line_ids) >> 32, minlength=len(texts)
    )


def _repetition_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct and repeat words per text, extending only n-grams that repeat within it."""
    row_ids = lengths_to_segment_ids(words.counts)
    starts = np.arange(len(row_ids))
    ngram_ids = row_ids
    n_distinct = None
    for offset in range(_REPEAT_WORDS):
        in_bounds = starts + offset < words.offsets[row_ids[starts] + 1]
        starts = starts[in_bounds]
        keys = ngram_ids[in_bounds] << 32 | words.ids[starts + offset]
        keys, ngram_ids, ngram_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        if offset == 0:
            n_distinct = np.bincount(keys >> 32, minlength=len(words.counts))
        is_repeated = ngram_counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    repeat_word_mask = covered(starts, starts + _REPEAT_WORDS, len(row_ids))
    return n_distinct, count_true_per_segment(repeat_word_mask, words.offsets)
