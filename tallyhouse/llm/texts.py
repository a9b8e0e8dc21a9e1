"""Many texts as one array of bytes, and their words, so that tasks need no loop over either."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_by_weight,
    find_true_runs,
)

WHITESPACE = b" \t\n\v\f\r"

# Working arrays take some thirty times the text that they are made from.
BATCH_BYTES = 2 << 20
# What a row counts for beside its text, so that empty texts cannot pile up without bound.
ROW_BYTES = 64

_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts laid end to end in ``data``, each followed by a line feed."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """The texts of a string or binary column; null is empty."""
        values = [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        return cls(
            np.frombuffer(b"\n".join([*values, b""]), np.uint8),
            lengths_to_offsets(lengths + 1),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def translated(self, table: bytes) -> np.ndarray:
        """The data with every byte replaced by its entry in a table of 256."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def is_among(self, members: Iterable[int]) -> np.ndarray:
        """Which bytes are one of the given."""
        return self.translated(np.isin(np.arange(256), list(members)).tobytes()).view(
            bool
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Some byte ranges as a binary column."""
        return to_binary_array(
            self.data[concat_ranges(starts, ends - starts)], ends - starts
        )


@dataclass(frozen=True)
class Words:
    """The words of some texts as ``ids`` into their ``vocabulary``, with ``offsets`` per text."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, table: bytes = _WHITESPACE_TO_SPACE) -> "Words":
        """Split at ASCII white space, or wherever a translation ``table`` leaves a blank."""
        data = texts.translated(table)
        inside = data != ord(" ")
        starts, ends = find_true_runs(inside)
        return cls.indexed(to_binary_array(data[inside], ends - starts), starts, texts)

    @classmethod
    def indexed(cls, words: pa.Array, starts: np.ndarray, texts: Texts) -> "Words":
        """Number words that were cut from the texts at the ascending positions ``starts``."""
        coded = words.dictionary_encode()
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(coded.indices.to_numpy(), coded.dictionary, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the text of every run of ``width`` words within one text."""
        fitting = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], fitting), lengths_to_segment_ids(
            fitting
        )

    def digests(self) -> np.ndarray:
        """Two independent 64-bit hashes of each vocabulary word, as two rows."""
        digests = b"".join(map(xxhash.xxh3_128_digest, self.vocabulary.to_pylist()))
        return np.ascontiguousarray(np.frombuffer(digests, "<u8").reshape(-1, 2).T)


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """A hash of the ``width`` words, in their order, from each start on."""
    count = max(len(word_hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += word_hashes[offset : offset + count]
    return mix64(combined[starts])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``limit`` bytes of a column at most."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[part] for part in split_by_weight(sizes + ROW_BYTES, limit))


def map_texts(docs: DataFrame, step: Callable[[Texts], dict], schema: str) -> DataFrame:
    """Replace ``text`` by the columns that ``step`` computes, one value per text.

    ``schema`` declares those columns. The other columns pass through, and nothing is shuffled.
    """
    passed = docs.drop("text").dtypes

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            kept = {name: batch[name] for name, _ in passed}
            yield pa.record_batch(kept | step(Texts.of(batch["text"])))

    return docs.mapInArrow(apply, ", ".join([*map(" ".join, passed), schema]))
