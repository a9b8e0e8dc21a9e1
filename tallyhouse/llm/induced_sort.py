"""Build one shard's suffix array and longest common prefix (LCP) array in bounded memory.

Implements induced sorting (SA-IS; Nong, Zhang and Chan, 2009) with priority queues, as in Bingmann,
Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix is *L-type* if it is greater than the next suffix, and *S-type* otherwise. An S-type suffix
that follows an L-type one is a leftmost S-type (*LMS*) suffix, called a valley in method names.
Given the sorted LMS suffixes, an ascending sweep sorts the L-type suffixes: popping a suffix from
the queue pushes its predecessor. A descending sweep does the same for the S-type suffixes. Running
both sweeps on unsorted LMS suffixes sorts the LMS substrings. Their ranks form a reduced text of at
most half the length, which is suffix-sorted recursively to order the LMS suffixes.

A queue entry's key packs the suffix's first symbol and that symbol's run length. Its value packs
the suffix's position and its LCP, in bytes, with the previous entry. LCPs are induced too: the LCP
of two suffixes with the same leading run is the length of that run plus the minimum LCP between
the suffixes that induced them. Only the first entry per key in a step needs a direct comparison
with its neighbour.

Entries stream through the queues. Each level's text is a memory-mapped file paged by the operating
system, so heap usage does not grow with the shard size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import run_start_mask, concat_ranges
from tallyhouse.llm.disk_queue import (
    DiskPriorityQueue,
    iter_pages,
    spool_chunks,
    stable_argsort,
    make_entries,
)

# Chunks of suffix positions, with each suffix's LCP in bytes against the one yielded before it.
SuffixChunks = Iterator[tuple[np.ndarray, np.ndarray]]

_LCP_BITS = 16
_UNKNOWN_LCP = (1 << _LCP_BITS) - 1
_REPEAT_BITS = 32
# Replaces the run length so that seeds sort after induced entries with the same symbol.
_SEED_MARKER = (1 << _REPEAT_BITS) - 1
_INFINITY = np.iinfo(np.int64).max
_UP, _DOWN = 1, -1
_MIN_STEP = 256


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one level of the recursion.

    ``offsets`` maps each symbol to its byte offset in the original text; it is None at the top
    level. ``run_starts`` holds the start of each run of two or more equal symbols.
    """

    symbols: np.ndarray
    offsets: np.ndarray | None
    run_starts: np.ndarray

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.offsets is None else self.offsets.take(positions)

    def keys_at(self, positions: np.ndarray, direction: int) -> np.ndarray:
        return self.symbols.take(positions) * np.int64(direction << _REPEAT_BITS)

    def repeats_up_to(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the run of equal symbols ending at each position."""
        run_lengths = np.ones(len(positions), np.int64)
        equals_previous = self.symbols.take(positions) == self.symbols.take(
            positions - 1
        )
        if len(run_indices := (equals_previous & (positions > 0)).nonzero()[0]):
            run_ends = positions[run_indices]
            run_lengths[run_indices] += (
                run_ends - self.run_starts[self.run_starts.searchsorted(run_ends) - 1]
            )
        return run_lengths


class SuffixSorter:
    """Sorts the suffixes of a text supplied as chunks of bytes.

    LCPs are capped at ``limit`` bytes, and heap-allocated arrays hold about ``memory`` entries.
    """

    def __init__(self, chunks: Iterable[np.ndarray], limit: int, memory: int):
        if not 0 < limit < _UNKNOWN_LCP:
            raise ValueError(f"the limit must lie between 1 and {_UNKNOWN_LCP - 1}")
        padded = spool_chunks(
            chain(chunks, [np.zeros(limit, np.uint8)]), np.uint8, memory
        )
        self._text = padded[:-limit]
        self._prefixes = sliding_window_view(padded, limit)
        self._limit, self._memory = limit, memory

    def descending(self) -> SuffixChunks:
        """Iterate over all suffixes in descending lexicographic order."""
        return (
            self._sort(self._level(self._text, None)) if len(self._text) else iter(())
        )

    def _sort(self, level: _RecursionLevel) -> SuffixChunks:
        seeds = DiskPriorityQueue(
            self._memory, self._reversed(level, self._sorted_valleys(level), _UP)
        )
        for positions, lcp, _ in self._both_sweeps(level, seeds, measure=True):
            yield positions, lcp

    def _sorted_valleys(self, level: _RecursionLevel) -> SuffixChunks:
        """Yield the LMS suffixes in descending order, recursing on the reduced text if needed."""
        lms_positions = spool_chunks(
            self._valleys(level.symbols), np.int64, self._memory
        )
        if not len(lms_positions):
            return
        lms_descending = spool_chunks(
            self._by_substring(level, lms_positions), np.int64, self._memory
        )
        rank_queue, n_distinct = self._ranked(
            level.symbols, lms_positions, lms_descending[::-1]
        )
        if n_distinct == len(lms_positions):
            for page in iter_pages(lms_descending, self._memory):
                yield page, np.full(len(page), _UNKNOWN_LCP)
            return
        if n_distinct > np.iinfo(np.int32).max:
            raise ValueError(
                "the shard has too many distinct substrings; use smaller shards"
            )
        ranks = spool_chunks(
            (entries[:, 1] for entries in rank_queue.drain()), np.int32, self._memory
        )
        offsets = spool_chunks(
            map(level.byte_at, iter_pages(lms_positions, self._memory)),
            np.int64,
            self._memory,
        )
        for lms_indices, lcp in self._sort(self._level(ranks, offsets)):
            yield lms_positions[lms_indices], lcp

    def _by_substring(
        self, level: _RecursionLevel, lms_positions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the LMS positions in descending order of their LMS substrings."""
        seeds = DiskPriorityQueue(self._memory)
        for page in iter_pages(lms_positions, self._memory):
            seeds.push(
                make_entries(level.keys_at(page, _UP) + _SEED_MARKER, page << _LCP_BITS)
            )
        for positions, _, is_s_type in self._both_sweeps(level, seeds, measure=False):
            s_positions = positions.compress(is_s_type & (positions > 0))
            yield s_positions.compress(
                level.symbols.take(s_positions - 1) > level.symbols.take(s_positions)
            )

    def _both_sweeps(
        self, level: _RecursionLevel, lms_queue: DiskPriorityQueue, measure: bool
    ) -> Iterator[tuple]:
        """Induce L-type suffixes from the LMS seeds, then all suffixes in descending order."""
        last_position = np.array([len(level.symbols) - 1])
        lms_queue.push(
            _make_run_entries(
                level.keys_at(last_position, _UP) + 1,
                last_position,
                level.repeats_up_to(last_position),
            )
        )
        ascending_sweep = self._sweep(level, lms_queue, _UP, measure)
        l_suffixes = (
            (positions.compress(is_l_type), lcp.compress(is_l_type))
            for positions, lcp, is_l_type in ascending_sweep
        )
        seeds = DiskPriorityQueue(
            self._memory, self._reversed(level, l_suffixes, _DOWN)
        )
        return self._sweep(level, seeds, _DOWN, measure)

    def _sweep(
        self,
        level: _RecursionLevel,
        queue: DiskPriorityQueue,
        direction: int,
        measure: bool,
    ) -> Iterator[tuple]:
        """Drain the queue, yielding positions, LCPs and a mask of the induced suffixes.

        Each step pops, as one batch, the entries that sort before anything induced in that step.
        """
        batch_size = _MIN_STEP
        previous_offset = np.array([len(self._text)])
        while len(batch := queue.front(min(batch_size, self._memory))):
            keys = batch[:, 0].copy()
            positions = batch[:, 1] >> _LCP_BITS
            induced_keys = level.keys_at(positions - 1, direction) + 1
            sources = ((induced_keys > keys) & (positions > 0)).nonzero()[0]
            induced_keys = induced_keys.take(sources)
            count = keys.searchsorted(induced_keys.min(initial=_INFINITY), "right")
            sources = sources[: sources.searchsorted(count)]
            run_ends = positions.take(sources) - 1
            run_lengths = level.repeats_up_to(run_ends)
            if run_lengths.sum() > self._memory:
                sources = sources[
                    : max(1, run_lengths.cumsum().searchsorted(self._memory))
                ]
                count = sources[-1] + 1
            queue.drop(count)
            if count < len(batch) or count == batch_size:
                batch_size = max(2 * count, batch_size // 2, _MIN_STEP)

            entries = _make_run_entries(
                *[
                    array[: len(sources)]
                    for array in (induced_keys, run_ends, run_lengths)
                ]
            )
            positions = positions[:count]
            lcp = batch[:count, 1].astype(np.uint16)
            if measure:
                byte_offsets = np.concatenate(
                    [previous_offset, level.byte_at(positions)]
                )
                unknown_indices = (lcp == _UNKNOWN_LCP).nonzero()[0]
                lcp[unknown_indices] = self._compared(
                    byte_offsets[unknown_indices], byte_offsets[unknown_indices + 1]
                )
                sources, previous_offset = (
                    sources.repeat(run_lengths[: len(sources)]),
                    byte_offsets[-1:],
                )
                entries = self._inheriting(level, entries, sources, byte_offsets, lcp)
            queue.push(entries)
            yield positions, lcp, (keys[:count] & _SEED_MARKER) != _SEED_MARKER

    def _inheriting(
        self,
        level: _RecursionLevel,
        entries: np.ndarray,
        sources: np.ndarray,
        byte_offsets: np.ndarray,
        lcp: np.ndarray,
    ) -> np.ndarray:
        """Fill in the LCP of each induced entry that follows another with the same key.

        ``sources`` holds the batch index of the suffix that induced each entry. ``byte_offsets``
        holds the offset of the previous batch's last suffix, followed by those of this batch.
        """
        sort_order = stable_argsort(entries[:, 0])
        entries = entries.take(sort_order, axis=0)
        range_starts = sources[sort_order] + 1
        min_lcp = np.minimum.reduceat(np.append(lcp, np.uint16(0)), range_starts)[:-1]
        run_bytes = byte_offsets[range_starts[1:]] - level.byte_at(
            entries[1:, 1] >> _LCP_BITS
        )
        same_key = entries[1:, 0] == entries[:-1, 0]
        entries[1:, 1] -= same_key * (
            _UNKNOWN_LCP - np.minimum(run_bytes + min_lcp, self._limit)
        )
        return entries

    def _compared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct byte comparison."""
        mismatches = np.ones((len(left), self._limit + 1), bool)
        np.not_equal(
            self._prefixes[left], self._prefixes[right], out=mismatches[:, :-1]
        )
        return np.minimum(
            mismatches.argmax(axis=1), len(self._text) - np.maximum(left, right)
        )

    def _reversed(
        self, level: _RecursionLevel, suffixes: SuffixChunks, direction: int
    ) -> Iterator[np.ndarray]:
        """Reverse sorted suffixes into seed entries for a sweep in the opposite direction."""
        packed = (positions << _LCP_BITS | lcp for positions, lcp in suffixes)
        values = spool_chunks(
            chain(packed, [np.array([_UNKNOWN_LCP])]), np.int64, self._memory
        )[::-1]
        for start in range(0, len(values) - 1, self._memory):
            page = values[start : start + self._memory + 1]
            keys = level.keys_at(page >> _LCP_BITS, direction) + _SEED_MARKER
            lcp = np.where(
                keys[1:] == keys[:-1], page[:-1] & _UNKNOWN_LCP, _UNKNOWN_LCP
            )
            yield make_entries(keys[1:], page[1:] & ~_UNKNOWN_LCP | lcp)

    def _ranked(
        self, symbols: np.ndarray, lms_positions: np.ndarray, lms_ascending: np.ndarray
    ) -> tuple[DiskPriorityQueue, int]:
        """Return a queue of LMS substring ranks keyed by position, and the distinct rank count."""
        queue, rank = DiskPriorityQueue(self._memory), 0
        queue.push(make_entries(lms_ascending[:1], rank))
        for start in range(0, len(lms_ascending) - 1, self._memory):
            page = np.array(lms_ascending[start : start + self._memory + 1])
            next_indices = np.minimum(
                lms_positions.searchsorted(page) + 1, len(lms_positions) - 1
            )
            # Only the last LMS substring has length 1, so it always gets a unique rank.
            lengths = lms_positions[next_indices] - page + 1
            ranks = rank + np.cumsum(self._differ_from_previous(symbols, page, lengths))
            queue.push(make_entries(page[1:], ranks))
            rank = int(ranks[-1])
        return queue, rank + 1

    def _differ_from_previous(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        differs = lengths[1:] != lengths[:-1]
        pending, n_compared = np.flatnonzero(~differs), 0
        while len(pending):
            width = max(1, min(n_compared, self._memory // len(pending)))
            offsets = np.minimum(
                np.arange(n_compared, n_compared + width), lengths[pending, None] - 1
            )
            left = starts[pending, None] + offsets
            right = starts[pending + 1, None] + offsets
            differs[pending] = has_mismatch = (symbols[left] != symbols[right]).any(
                axis=1
            )
            n_compared += width
            pending = pending[~has_mismatch & (lengths[pending] > n_compared)]
        return differs

    def _valleys(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        for bounds in self._run_edges(symbols):
            inner_bounds = bounds[(bounds > 0) & (bounds < len(symbols))]
            is_decreasing = symbols[inner_bounds] < symbols[inner_bounds - 1]
            yield inner_bounds[:-1][is_decreasing[:-1] & ~is_decreasing[1:]]

    def _level(
        self, symbols: np.ndarray, offsets: np.ndarray | None
    ) -> _RecursionLevel:
        run_starts = (
            bounds[:-1][np.diff(bounds) > 1] for bounds in self._run_edges(symbols)
        )
        return _RecursionLevel(
            symbols, offsets, spool_chunks(run_starts, np.int64, self._memory)
        )

    def _run_edges(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the boundaries of all runs of equal symbols, in chunks that overlap by one."""
        bounds = np.zeros(1, np.int64)
        for start in range(0, len(symbols), self._memory):
            changes = np.flatnonzero(
                run_start_mask(symbols[start : start + self._memory + 1])
            )[1:]
            yield (bounds := np.append(bounds[-1:], start + changes))
        yield np.append(bounds[-1:], len(symbols))


def _make_run_entries(
    keys: np.ndarray, run_ends: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    """Build queue entries for all suffixes starting in the given runs (``run_ends`` inclusive)."""
    if run_lengths.max(initial=1) > 1:
        offsets = concat_ranges(0, run_lengths)
        keys = keys.repeat(run_lengths) + offsets
        run_ends = run_ends.repeat(run_lengths) - offsets
    return make_entries(keys, run_ends << _LCP_BITS | _UNKNOWN_LCP)
