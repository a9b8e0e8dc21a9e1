"""A batch-oriented priority queue that holds a bounded number of entries in memory.

Excess entries spill to anonymous temporary files in the executor's local spill directory. Like
Spark's own sort spill files, they belong to a single task attempt and are deleted when it ends.
"""

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_MERGE_FAN_IN = 6
_EMPTY_ENTRIES = np.empty((0, 2), np.int64)


class SpillableArray:
    """A flat array written in chunks that spills to disk once it exceeds ``memory`` elements."""

    def __init__(self, dtype: type | np.dtype, memory: int):
        self._dtype, self._room = dtype, memory
        self._held = [np.empty(0, dtype)]
        self._file = None

    def append(self, chunk: np.ndarray) -> None:
        self._held.append(np.ascontiguousarray(chunk, self._dtype).ravel())
        self._room -= chunk.size
        if self._room < 0:
            self._file = self._file or _create_spill_file()
            self._file.writelines(self._held)
            self._held = []

    def finish(self) -> np.ndarray:
        """Return the complete array, memory-mapped if it spilled to disk."""
        if not self._file:
            return np.concatenate(self._held)
        with self._file as file:
            file.flush()
            return np.frombuffer(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), self._dtype
            )


def spool_chunks(chunks: Iterable[np.ndarray], dtype: type, memory: int) -> np.ndarray:
    """Concatenate chunks into one flat array using a ``SpillableArray``."""
    buffer = SpillableArray(dtype, memory)
    for chunk in chunks:
        buffer.append(chunk)
    return buffer.finish()


def iter_pages(
    array: np.ndarray | range, page_size: int
) -> Iterator[np.ndarray | range]:
    """Iterate over an array or range in consecutive slices of up to ``page_size`` elements."""
    return (
        array[start : start + page_size] for start in range(0, len(array), page_size)
    )


def make_entries(keys: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Build queue entries as an array of (key, value) rows."""
    entries = np.empty((len(keys), 2), np.int64)
    entries[:, 0], entries[:, 1] = keys, values
    return entries


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys`` ascending, preserving the order of ties."""
    return np.ascontiguousarray(keys).argsort(kind="stable")


@dataclass
class _SortedRun:
    """A sorted run of entries that has been through ``merges`` merge passes."""

    tuples: np.ndarray
    merges: float


class DiskPriorityQueue:
    """A min-priority queue of (key, value) entries that breaks ties by insertion order.

    The smallest entries are kept in a short sorted head. The rest are buffered and then flushed to
    sorted runs, oldest first, which are merged whenever enough reach the same merge level. Each of
    these structures holds roughly ``memory`` entries at most before spilling to disk.
    """

    def __init__(self, memory: int, sorted_chunks: Iterable[np.ndarray] = ()):
        """Create a queue, optionally loaded with chunks of entries already in ascending order."""
        self._memory = memory
        self._head = _EMPTY_ENTRIES
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._runs = [_SortedRun(self._spooled(sorted_chunks), merges=float("inf"))]

    def push(self, entries: np.ndarray) -> None:
        """Add entries in any order."""
        if (
            len(self._head)
            and (belongs_in_head := entries[:, 0] < self._head[-1, 0]).any()
        ):
            self._head = _sort_entries(
                [self._head, entries.compress(belongs_in_head, axis=0)]
            )
            entries = entries.compress(~belongs_in_head, axis=0)
            if len(self._head) > 2 * self._memory:
                self._runs.insert(
                    0, _SortedRun(self._spooled([self._head]), float("inf"))
                )
                self._head = _EMPTY_ENTRIES
        self._buffer.append(entries)
        self._buffered += len(entries)
        if self._buffered > self._memory:
            self._flush()

    def front(self, count: int) -> np.ndarray:
        """Peek at up to ``count`` of the smallest entries, in order; empty only if the queue is."""
        if not len(self._head):
            self._flush()
            self._runs = [run for run in self._runs if len(run.tuples)]
            self._head = self._take_first(self._runs, 2 * count)
        return self._head[:count]

    def drop(self, count: int) -> None:
        """Remove the first ``count`` entries returned by the preceding ``front`` call."""
        self._head = self._head[count:]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all entries in sorted chunks."""
        while len(chunk := self.front(self._memory)):
            self.drop(len(chunk))
            yield chunk

    def _flush(self) -> None:
        if self._buffered:
            self._runs.append(
                _SortedRun(self._spooled([_sort_entries(self._buffer)]), merges=0)
            )
        self._buffer, self._buffered = [], 0
        runs = self._runs
        while (
            len(runs) >= _MERGE_FAN_IN
            and runs[-_MERGE_FAN_IN].merges == runs[-1].merges
        ):
            merged = self._spooled(self._merged(runs[-_MERGE_FAN_IN:]))
            runs[-_MERGE_FAN_IN:] = [_SortedRun(merged, runs[-1].merges + 1)]

    def _merged(self, runs: list[_SortedRun]) -> Iterator[np.ndarray]:
        while len(chunk := self._take_first(runs, self._memory)):
            yield chunk

    def _take_first(self, runs: list[_SortedRun], count: int) -> np.ndarray:
        """Pop and merge all entries up to the smallest first-page boundary across the runs."""
        page_size = max(1, min(count, self._memory // max(len(runs), 1)))
        page_ends = [
            (r.tuples[page_size - 1, 0], i)
            for i, r in enumerate(runs)
            if len(r.tuples) > page_size
        ]
        cutoff_key, cutoff_run = min(
            page_ends, default=(np.iinfo(np.int64).max, len(runs))
        )
        chunks = []
        for i, run in enumerate(runs):
            n_taken = run.tuples[:page_size, 0].searchsorted(
                cutoff_key, "left" if i > cutoff_run else "right"
            )
            if n_taken:
                chunks.append(run.tuples[:n_taken])
                run.tuples = run.tuples[n_taken:]
        return (
            chunks[0] if len(chunks) == 1 else _sort_entries([_EMPTY_ENTRIES, *chunks])
        )

    def _spooled(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        return spool_chunks(chunks, np.int64, 2 * self._memory).reshape(-1, 2)


def _sort_entries(chunks: list[np.ndarray]) -> np.ndarray:
    entries = np.concatenate(chunks)
    return entries.take(stable_argsort(entries[:, 0]), axis=0)


def _create_spill_file() -> BinaryIO:
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir if os.path.isdir(spill_dir) else None)
