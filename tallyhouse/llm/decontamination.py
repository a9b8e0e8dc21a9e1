"""Benchmark decontamination using a prefix-filtered set join.

Each benchmark item is split into word windows, and each window into short shingles. If a match
requires ``k`` of a window's ``n`` shingles, it must include at least one of any ``n - k + 1`` of
them. Each window is therefore indexed by only that many shingles, the rarest in the corpus. Joining
a text shingle to this index gives a candidate window position. Candidates are dropped if the text
is too short or the window is out of bounds, and the rest are verified by exact word comparison.

The benchmark can be any size: only a bounded-size Bloom filter is broadcast, and it discards
shingles that cannot match before the shuffle.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, lengths_to_segment_ids, concat_ranges
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.corpus import (
    ROW_KEY,
    text_hash,
    select_texts,
    join_row_results,
    exclude_rows,
)
from tallyhouse.llm.texts import Texts, Words, map_texts, window_hashes
from tallyhouse.operators.joins import attach, lookup
from tallyhouse.session import materialise

# After ASCII lowercasing, words consist of digits, lowercase letters and non-ASCII characters.
_WORD_REGEX = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_PROBE_SCHEMA = (
    "struct<shingle: long, position: long, first: long, context: array<string>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark windows against documents.

    A window spans ``window_words`` words, or the whole item if it is shorter. It matches when at
    least a ``containment`` fraction of its shingles appear at the same relative offsets in a text.
    A containment of 1 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "widths must be positive, and containment above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the words in each document that overlap with the ``text`` of a ``benchmark`` item.

    For each input row, returns ``doc_id``, ``n_words``, ``hit_words`` (the word positions covered
    by any matching window) and ``item_ids`` (the matching items' IDs as sorted strings).

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    Items may be duplicated or share windows; each ID is listed once, and items with a null ID flag
    words without being listed. Duplicate rows get equal results. Extra columns are ignored. An
    empty benchmark leaves all documents clean, and empty ``docs`` returns no rows.
    """
    word_counts, matches = _find_benchmark_matches(docs, benchmark, config)
    return join_row_results(word_counts, matches).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    return exclude_rows(docs, _find_benchmark_matches(docs, benchmark, config)[1])


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its ``n_words``, and the matches aggregated by ``ROW_KEY``."""
    item_windows = materialise(_build_item_windows(benchmark, config.window_words))
    shingles = materialise(_build_window_shingles(item_windows, config))
    prefixes = materialise(
        _prefixes(shingles, _count_shingle_frequencies(docs, shingles))
    )

    extract_probes = partial(_extract_probes, _Screen(prefixes), config.window_words)
    schema = f"n_words long, probes array<{_PROBE_SCHEMA}>"
    doc_probes = materialise(
        map_texts(select_texts(docs, text_hash()), extract_probes, schema)
    )

    in_bounds = F.expr("length <= n_words AND start >= 0 AND start + length <= n_words")
    matches = (
        attach(
            doc_probes.select(*ROW_KEY, "n_words", F.inline("probes")),
            prefixes,
            "shingle",
        )
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(F.when(in_bounds, _count_aligned_shingles()) >= F.col("needed"))
        .select(*ROW_KEY, "start", "length", "phrase")
    )
    spans_sql = "collect_set(struct(start, length))"
    positions_sql = f"flatten(transform({spans_sql}, s -> sequence(s.start, s.start + s.length - 1)))"
    matches_by_row = attach(matches, item_windows, "phrase").groupBy(*ROW_KEY)
    return doc_probes.drop("probes"), matches_by_row.agg(
        F.expr(f"sort_array(array_distinct({positions_sql})) AS hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _build_item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return one row per ``item_id`` and distinct window, as a space-separated ``phrase``."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_REGEX), 0).alias("words")
    return (
        benchmark.select(F.col("item_id").cast("string"), words)
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {width} + 1, 1))) AS first",
        )
        .selectExpr(
            "item_id", f"array_join(slice(words, first, {width}), ' ') AS phrase"
        )
        .distinct()
    )


def _build_window_shingles(item_windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode distinct windows into ``shingle`` and ``offset``, with match threshold ``needed``."""

    def compute_shingles(phrases: Texts) -> dict:
        words = Words.of(phrases)
        widths = np.minimum(words.counts, config.shingle_words)
        counts = words.counts - widths + 1
        hashes = words.digests()[0][words.ids]
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for width in np.unique(widths).tolist():
            width_mask = widths[lengths_to_segment_ids(counts)] == width
            shingles[width_mask] = window_hashes(hashes, starts[width_mask], width)
        return {
            "length": words.counts,
            "width": widths,
            "needed": np.ceil(np.round(counts * config.containment, 9)).astype(
                np.int64
            ),
            "shingles": to_list_array(shingles.view(np.int64), counts),
        }

    phrases = item_windows.selectExpr("phrase", "phrase AS text").distinct()
    schema = "length long, width long, needed long, shingles array<long>"
    windows = map_texts(phrases, compute_shingles, schema)
    return windows.selectExpr(
        "* EXCEPT (shingles)", "posexplode(shingles) AS (offset, shingle)"
    )


def _count_shingle_frequencies(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Count each shingle's occurrences in the corpus, omitting shingles that never occur."""
    screen = _Screen(shingles)

    def extract_candidates(texts: Texts) -> dict:
        words = Words.of(texts, _NORMALISATION_TABLE)
        candidates, starts = screen.apply(words)
        return {
            "shingles": to_list_array(
                candidates, np.diff(starts.searchsorted(words.offsets))
            )
        }

    candidates = map_texts(
        docs.select("text"), extract_candidates, "shingles array<long>"
    )
    return (
        candidates.selectExpr("explode(shingles) AS shingle").groupBy("shingle").count()
    )


def _prefixes(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select just enough of each window's rarest shingles that every match must include one."""
    by_frequency = Window.partitionBy("phrase").orderBy("count", "shingle", "offset")
    ranked = lookup(shingles, frequencies, "shingle").withColumn(
        "rank", F.rank().over(by_frequency)
    )
    return ranked.filter("rank <= (length - width + 1) - needed + 1").drop(
        "rank", "count"
    )


def _extract_probes(screen: "_Screen", reach: int, texts: Texts) -> dict:
    """Extract each text's candidate prefix shingles, with context words starting at ``first``."""
    words = Words.of(texts, _NORMALISATION_TABLE)
    shingles, starts = screen.apply(words)
    counts = np.diff(starts.searchsorted(words.offsets))
    doc_starts = words.offsets[:-1].repeat(counts)
    doc_ends = words.offsets[1:].repeat(counts)
    context_starts = np.maximum(starts - reach + 1, doc_starts)
    lengths = np.minimum(starts + reach, doc_ends) - context_starts
    context = words.vocabulary.take(
        words.ids[concat_ranges(context_starts, lengths)]
    ).cast(pa.string())
    probes = pa.StructArray.from_arrays(
        [
            shingles,
            starts - doc_starts,
            context_starts - doc_starts,
            to_list_array(context, lengths),
        ],
        ["shingle", "position", "first", "context"],
    )
    return {"n_words": words.counts, "probes": to_list_array(probes, counts)}


def _count_aligned_shingles() -> Column:
    """Count the window's shingles that match the text exactly when aligned at ``start``."""
    expected_sql = "slice(split(phrase, ' '), int(i), int(width))"
    actual_sql = "slice(context, int(start - first + i), int(width))"
    return F.expr(
        f"size(filter(sequence(1, length - width + 1), i -> {expected_sql} = {actual_sql}))"
    )


class _Screen:
    """A Bloom filter over shingle hashes, together with the shingle widths to probe."""

    def __init__(self, shingles: DataFrame):
        self._filter = BloomFilter(shingles.select("shingle"))
        self._widths = shingles.agg(F.collect_set("width")).first()[0]

    def apply(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles that pass the filter and their word offsets, sorted by offset."""
        hashes = words.digests()[0][words.ids]
        candidates = [np.empty((2, 0), np.int64)]
        for width in self._widths:
            starts = words.windows(width)[0]
            shingles = window_hashes(hashes, starts, width).view(np.int64)
            hits = self._filter.passing(shingles)
            candidates.append(np.stack([shingles[hits], starts[hits]]))
        shingles, starts = np.hstack(candidates)
        sort_order = np.argsort(starts, kind="stable")
        return shingles[sort_order], starts[sort_order]
