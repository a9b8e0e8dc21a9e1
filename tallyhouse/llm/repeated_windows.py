"""Substring deduplication: remove word sequences that also occur in an earlier document.

Grouping every window would shuffle several times the corpus size, although most windows are unique,
so a count-min sketch is used as a prefilter. Each block of documents sketches its own windows, the
sketches are summed, and a window's estimated count is the minimum of its counters. The sketch never
underestimates, so grouping only windows estimated to be in two or more documents misses nothing.

The sketch width scales with the corpus, and the full sketch is never collected. It is sharded so
that all of a window's counters are in the same shard. A block's local sketch is mostly zeros, so it
is shuffled in sparse form: increments, each with a 32-bit fingerprint that selects its counters.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    count_true_per_segment,
    covered,
    run_start_mask,
    to_list_array,
    mix64,
    find_run_bounds,
)
from tallyhouse.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    Keys,
    make_records,
    assign_shards,
)
from tallyhouse.llm.texts import Words, window_hashes

_INCREMENT_DTYPE = np.dtype([("fingerprint", "<u4"), ("amount", "u1")])
_CANDIDATE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("rank", "<i8")])
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept string"

# Counters saturate at this value, since they only need to distinguish unique from repeated windows.
_REPEAT_THRESHOLD = 2
_SLICE_SIZE = 1 << 18


@dataclass(frozen=True)
class CountMinSketch:
    """Dimensions of one sketch shard: ``depth`` rows of ``width`` one-byte counters."""

    width: int = 1 << 23
    depth: int = 3

    def estimates(self, fingerprints: np.ndarray, increments: np.ndarray) -> np.ndarray:
        """Merge sparse sketches and return each entry's estimated count, capped at 2."""
        counters = np.zeros((self.depth, self.width), np.uint8)
        for start in range(0, len(increments), _SLICE_SIZE):
            batch_slice = slice(start, start + _SLICE_SIZE)
            for row_index, row in enumerate(counters):
                cells = self._cells(fingerprints[batch_slice], row_index).repeat(
                    increments[batch_slice]
                )
                cells, counts = np.unique(cells, return_counts=True)
                row[cells] = np.minimum(row[cells] + counts, _REPEAT_THRESHOLD)
        row_estimates = [
            row[self._cells(fingerprints, row_index)]
            for row_index, row in enumerate(counters)
        ]
        return np.minimum.reduce(row_estimates)

    def _cells(self, fingerprints: np.ndarray, row_index: int) -> np.ndarray:
        return assign_shards(
            mix64(fingerprints + np.uint64(row_index << 32)), self.width
        ).astype(np.int32)


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 13,
    *,
    sketch: CountMinSketch = CountMinSketch(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the space-joined ``kept`` words for each row.
    Texts are split on ASCII whitespace, and windows are matched against the original input. The
    second pass compares windows by 128-bit hash. The sketch dimensions and block size only affect
    performance.

    Nothing is removed from null, empty or short texts. Repeats within one id are kept, so duplicate
    rows get identical results. Null ids sort last. Extra columns are ignored, and empty input
    returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    blocks = BlockedCorpus(docs, block_bytes)
    build_windows = partial(_BlockWindows, width=window_words, shards=blocks.shards)
    estimates_df = blocks.ask(
        lambda block: build_windows(block).sparse_sketch(),
        _INCREMENT_DTYPE,
        lambda entries, _: sketch.estimates(entries["fingerprint"], entries["amount"]),
    )
    duplicate_flags_df = blocks.ask(
        lambda block: build_windows(block).candidates(),
        _CANDIDATE_DTYPE,
        _has_earlier_occurrence,
        estimates_df,
    )
    return blocks.map_rows(
        lambda block: build_windows(block).cleaned(),
        _RESULT_SCHEMA,
        estimates_df,
        duplicate_flags_df,
    )


class _BlockWindows:
    """A block's word windows and the block-local step of each deduplication pass."""

    def __init__(self, block: Block, width: int, shards: int):
        self._block = block
        self._width = width
        self._shards = shards
        self._words = Words.of(block.texts)
        self._digests = self._words.digests()
        self._starts, rows = self._words.windows(width)
        self._ranks = block.ranks[rows]
        self._high = window_hashes(
            self._digests[0][self._words.ids], self._starts, width
        )
        self._keys = Keys.of(self._high, shards)

    def sparse_sketch(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's increments per sketch shard, counting a window once per document."""
        increments = np.minimum(self._keys.holders(self._ranks), _REPEAT_THRESHOLD)
        return self._keys.shard, make_records(
            _INCREMENT_DTYPE, self._keys.fingerprint, increments
        )

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct candidate window with its lowest document rank in the block."""
        _, candidates, is_first = self._suspects()
        return (
            assign_shards(candidates["high"][is_first], self._shards),
            candidates[is_first],
        )

    def cleaned(self) -> dict:
        """Return the block's texts without windows found in an earlier document of any block."""
        starts, candidates, is_first = self._suspects()
        ranks = candidates["rank"]
        group_ids = np.cumsum(is_first) - 1
        duplicate_starts = starts[
            self._block.received(1, bool)[group_ids]
            | (ranks > ranks[is_first][group_ids])
        ]
        words = self._words
        drop_mask = covered(
            duplicate_starts, duplicate_starts + self._width, len(words.ids)
        )
        n_removed = count_true_per_segment(drop_mask, words.offsets)
        retained_words = words.vocabulary.cast(pa.string()).take(words.ids[~drop_mask])
        return {
            "doc_id": self._block.rows["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "kept": pc.binary_join(
                to_list_array(retained_words, words.counts - n_removed), " "
            ),
        }

    def _suspects(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate windows sorted by hash: starts, records and a first-occurrence mask."""
        is_candidate = (
            self._block.received(0, np.uint8)[self._keys.index] >= _REPEAT_THRESHOLD
        )
        starts = self._starts[is_candidate]
        low_hashes = window_hashes(
            self._digests[1][self._words.ids], starts, self._width
        )
        candidates = make_records(
            _CANDIDATE_DTYPE,
            self._high[is_candidate],
            low_hashes,
            self._ranks[is_candidate],
        )
        order = np.lexsort((low_hashes, candidates["high"]))
        candidates = candidates[order]
        return (
            starts[order],
            candidates,
            run_start_mask(candidates["high"], candidates["low"]),
        )


def _has_earlier_occurrence(candidates: np.ndarray, _blocks: np.ndarray) -> np.ndarray:
    """Flag each candidate whose window occurs with a lower document rank in any block."""
    order = np.lexsort((candidates["low"], candidates["high"]))
    group_starts, group_ends = find_run_bounds(
        run_start_mask(candidates["high"][order], candidates["low"][order])
    )
    ranks = candidates["rank"][order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ranks > np.repeat(
        np.minimum.reduceat(ranks, group_starts), group_ends - group_starts
    )
    return is_duplicate
