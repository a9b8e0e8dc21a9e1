"""Suffix-array deduplication: remove byte substrings that also occur in an earlier document.

The corpus is too large for one suffix array, so it is sharded to co-locate equal substrings:

1. Each substring has an *anchor* (minimizer): the minimum hash of its k-grams, with k about two
   thirds of its length. Equal substrings have equal anchors, so a substring whose anchor occurs in
   no other document cannot be a duplicate.
2. Each shared anchor gets a *route* (partition key) from its first occurrence. Adjacent substrings
   with the same route are merged into one passage, so duplicate text is shuffled about once per
   copy. Substrings with a very common anchor are routed by longer k-grams instead, to reduce skew.
3. Each shard sorts the suffixes of its distinct passages by external induced sorting. Equal
   substrings are then adjacent with a long common prefix, and only the earliest document's are kept.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    covered,
    run_start_mask,
    to_list_array,
    mix64,
    concat_ranges,
    find_run_bounds,
    find_true_runs,
)
from tallyhouse.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Block,
    BlockedCorpus,
    Keys,
    serialise_records,
    make_records,
)
from tallyhouse.llm.corpus import choose_num_partitions
from tallyhouse.llm.disk_queue import (
    DiskPriorityQueue,
    SpillableArray,
    iter_pages,
    spool_chunks,
    make_entries,
)
from tallyhouse.llm.induced_sort import SuffixChunks, SuffixSorter
from tallyhouse.llm.texts import Texts, split_batches

_OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("place", "u1"), ("holders", "u1")]
)
_SPAN_DTYPE = np.dtype([("start", "<i8"), ("end", "<i8")])
_ORIGIN_DTYPE = np.dtype(
    [("rank", "<i8"), ("block", "<i8"), ("start", "<i8"), ("length", "<i8")]
)
_PASSAGE_SCHEMA = (
    "route long, rank long, block long, start long, length long, passage binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Reserved route values for single-document anchors and very common anchors.
_UNSHARED, _COMMON = 0, 1
# Long texts get a new route at this byte interval, to distribute their copies across shards.
_ROUTE_BYTES = 4096
# Substrings with a common anchor are routed by k-grams this many bytes shorter than the substring.
_COMMON_SLACK = 7
_WORD_BYTES = 8
_CACHED_BYTES = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    common_from: int = 1000,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = 16 << 20,
    memory_tuples: int = 1 << 18,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end exclusive) and the
    ``kept`` bytes for each row. Texts are UTF-8, and removal may split a multi-byte character.
    Substrings never cross document boundaries and are matched against the original input.

    Nothing is removed from null, empty or short texts. Repeats within one id are kept, so duplicate
    rows get identical results. Null ids sort last. Extra columns are ignored, and empty input
    returns no rows.

    The remaining parameters only affect performance: an anchor is common if it occurs in about
    ``common_from`` documents or more, each shard handles ``shard_bytes`` of the corpus, and its
    sort keeps arrays of about ``memory_tuples`` entries in memory regardless of shard size.
    """
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {_WORD_BYTES}")
    blocks = BlockedCorpus(docs, block_bytes)
    anchor_kwargs = {"length": min_bytes, "shards": blocks.shards}
    routes_df = blocks.ask(
        partial(_collect_anchor_occurrences, **anchor_kwargs),
        _OCCURRENCE_DTYPE,
        partial(_assign_routes, common_from),
    )
    # Sort by hash so that equal passages are adjacent but similar ones are not: lexicographically
    # sorted input creates long chains of suffixes that have to be induced one at a time.
    duplicate_spans_df = (
        blocks.map(
            partial(_extract_passages, **anchor_kwargs), _PASSAGE_SCHEMA, routes_df
        )
        .repartition(
            choose_num_partitions(docs.sparkSession, blocks.size, shard_bytes), "route"
        )
        .sortWithinPartitions(F.xxhash64("passage"), "passage", "rank")
        .mapInArrow(
            partial(_search_shard, length=min_bytes, memory=memory_tuples),
            MESSAGE_SCHEMA,
        )
    )
    return blocks.map_rows(_remove_repeated_spans, _RESULT_SCHEMA, duplicate_spans_df)


def _sliding_reduce(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``span`` to ``width`` positions by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(29)
    hashes += right
    hashes *= GOLDEN_RATIO_64
    return hashes


def _find_anchor_runs(
    texts: Texts, length: int, part: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor of each run of consecutive substrings sharing an anchor."""
    part, data = max(part, _WORD_BYTES), texts.data
    n_substrings = max(len(data) - length + 1, 0)
    is_run_start = np.zeros(n_substrings, bool)
    crosses_boundary = np.zeros(len(data), bool)
    tail_lengths = np.minimum(texts.lengths + 1, length)
    crosses_boundary[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = (
        True
    )
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, n_substrings, _CACHED_BYTES):
        chunk = data[start : start + _CACHED_BYTES + length - 1]
        words = np.ndarray(
            len(chunk) - _WORD_BYTES + 1, "<u8", chunk, strides=(1,)
        ).copy()
        kgram_hashes = _sliding_reduce(words, _WORD_BYTES, part, _combine_hashes)
        min_hashes = _sliding_reduce(kgram_hashes, 1, length - part + 1, np.minimum)
        chunk_slice = slice(start, start + len(min_hashes))
        is_run_start[chunk_slice] = run_start_mask(
            min_hashes, crosses_boundary[chunk_slice]
        )
        anchors.append(min_hashes[is_run_start[chunk_slice]])
    starts, ends = find_run_bounds(is_run_start)
    in_bounds = ~crosses_boundary[starts]
    return starts[in_bounds], ends[in_bounds], mix64(np.concatenate(anchors)[in_bounds])


def _find_block_anchors(
    block: Block, length: int, shards: int
) -> tuple[np.ndarray, np.ndarray, Keys]:
    starts, ends, anchors = _find_anchor_runs(
        block.texts, length, part=length * 16 // 25
    )
    return starts, ends, Keys.of(anchors, shards)


def _collect_anchor_occurrences(
    block: Block, length: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor in the block with a hash of its first position and its document count."""
    starts, _, keys = _find_block_anchors(block, length, shards)
    rows = block.texts.row_at(starts)
    doc_counts = np.minimum(keys.holders(block.ranks[rows]), 255)
    rows = rows[keys.first]
    starts = starts[keys.first]
    position_buckets = rows + (starts - block.texts.offsets[rows]) // _ROUTE_BYTES
    return keys.shard, make_records(
        _OCCURRENCE_DTYPE, keys.fingerprint, position_buckets % 256, doc_counts
    )


def _assign_routes(
    common_from: int, sightings: np.ndarray, blocks: np.ndarray
) -> np.ndarray:
    _, first_indices, inverse = np.unique(
        sightings["fingerprint"], return_index=True, return_inverse=True
    )
    doc_counts = np.bincount(inverse, sightings["holders"])
    routes = 2 + (
        (
            blocks[first_indices].astype(np.int64) << 8
            | sightings["place"][first_indices]
        )
        & 0x7FFFFFFF
    )
    routes[doc_counts >= common_from] = _COMMON
    routes[doc_counts == 1] = _UNSHARED
    return routes.astype(np.uint32)[inverse]


def _find_candidate_ranges(
    block: Block, length: int, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and route of each byte range in the block that may have duplicates."""
    starts, ends, keys = _find_block_anchors(block, length, shards)
    routes = block.received(0, np.uint32)[keys.index].astype(np.int64)
    is_run_start = run_start_mask(routes)
    is_run_start[1:] |= starts[1:] != ends[:-1]
    run_starts, run_ends = find_run_bounds(is_run_start)
    starts = starts[run_starts]
    ends = ends[run_ends - 1] + length - 1
    routes = routes[run_starts]

    is_common = routes == _COMMON
    is_routed = routes > _COMMON
    common_passages = Texts.of(block.texts.cut(starts[is_common], ends[is_common]))
    inner_starts, inner_ends, anchors = _find_anchor_runs(
        common_passages, length, part=length - _COMMON_SLACK
    )
    shifts = (starts[is_common] - common_passages.offsets[:-1])[
        common_passages.row_at(inner_starts)
    ]
    return (
        np.concatenate([starts[is_routed], inner_starts + shifts]),
        np.concatenate([ends[is_routed], inner_ends + shifts + length - 1]),
        np.concatenate([routes[is_routed], anchors.view(np.int64)]),
    )


def _extract_passages(block: Block, length: int, shards: int) -> dict:
    """Extract the block's passages, omitting the bytes of duplicates found within the block.

    These need no search and get an arbitrary route, only to be returned with the shard results.
    """
    starts, ends, routes = _find_candidate_ranges(block, length, shards)
    order = np.argsort(starts)
    starts = starts[order]
    ends = ends[order]
    routes = routes[order]
    ranks = block.ranks[block.texts.row_at(starts)]
    passages = block.texts.cut(starts, ends)
    passage_ids = passages.dictionary_encode().indices.to_numpy()
    is_duplicate = (
        ranks > ranks[np.unique(passage_ids, return_index=True)[1]][passage_ids]
    )
    duplicate_starts, duplicate_ends = find_true_runs(
        covered(starts[is_duplicate], ends[is_duplicate], ends.max(initial=0))
    )
    duplicate_routes = mix64(duplicate_starts + (block.number << 32)).view(np.int64)
    needs_search = ~is_duplicate
    return {
        "route": np.concatenate([routes[needs_search], duplicate_routes]),
        "rank": np.concatenate([ranks[needs_search], np.zeros_like(duplicate_routes)]),
        "block": np.full(needs_search.sum() + len(duplicate_routes), block.number),
        "start": np.concatenate([starts[needs_search], duplicate_starts]),
        "length": np.concatenate(
            [(ends - starts)[needs_search], duplicate_ends - duplicate_starts]
        ),
        "passage": pa.concat_arrays(
            [
                passages.filter(needs_search),
                pa.nulls(len(duplicate_routes), pa.binary()),
            ]
        ),
    }


def _search_shard(
    batches: Iterator[pa.RecordBatch], length: int, memory: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges to remove per block. Equal passages must be adjacent and sorted by rank."""
    search_origins = SpillableArray(_ORIGIN_DTYPE, memory)
    duplicate_origins = SpillableArray(_ORIGIN_DTYPE, memory)
    sorter = SuffixSorter(
        _deduplicate_passages(batches, search_origins, duplicate_origins),
        length,
        memory,
    )
    for page in iter_pages(duplicate_origins.finish(), memory):
        yield _mail(page["block"], page["start"], page["start"] + page["length"])

    origins = search_origins.finish()
    offsets = spool_chunks(_cumulative_offsets(origins, memory), np.int64, memory)
    suffixes = _coalesce_suffix_chunks(sorter.descending(), memory)
    duplicate_queue = DiskPriorityQueue(memory)
    for positions in _find_duplicate_starts(
        suffixes, origins["rank"], offsets, length, memory
    ):
        duplicate_queue.push(make_entries(positions, 0))
    for entries in duplicate_queue.drain():
        positions = entries[:, 0]
        run_starts, run_ends = find_run_bounds(
            run_start_mask(positions - np.arange(len(positions)))
        )
        passage_ids = offsets.searchsorted(positions[run_starts], "right") - 1
        starts = (
            origins["start"][passage_ids] + positions[run_starts] - offsets[passage_ids]
        )
        yield _mail(
            origins["block"][passage_ids],
            starts,
            starts + run_ends - run_starts + length - 1,
        )


def _deduplicate_passages(
    batches: Iterator[pa.RecordBatch],
    search_origins: SpillableArray,
    duplicate_origins: SpillableArray,
) -> Iterator[np.ndarray]:
    """Yield each passage's bytes from its earliest document, and record the origin of every row."""
    last_passage = pa.nulls(1, pa.binary())
    min_ranks = np.zeros(1, np.int64)
    for batch in split_batches(batches, "passage"):
        passages = batch["passage"].cast(pa.binary())
        origins = make_records(
            _ORIGIN_DTYPE, *[batch[name].to_numpy() for name in _ORIGIN_DTYPE.names]
        )
        previous_passages = pa.concat_arrays([last_passage, passages[:-1]])
        is_new = (
            pc.not_equal(passages, previous_passages)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        min_ranks = np.append(min_ranks[-1:], origins["rank"][is_new])[
            np.cumsum(is_new)
        ]
        is_duplicate = (origins["rank"] > min_ranks) | passages.is_null().to_numpy(
            zero_copy_only=False
        )
        search_origins.append(origins[~is_duplicate])
        duplicate_origins.append(origins[is_duplicate])
        last_passage = passages[-1:]
        yield Texts.of(passages.filter(~is_duplicate)).data


def _cumulative_offsets(origins: np.ndarray, memory: int) -> Iterator[np.ndarray]:
    yield (offsets := np.zeros(1, np.int64))
    for page in iter_pages(origins, memory):
        yield (offsets := offsets[-1] + np.cumsum(page["length"] + 1))


def _coalesce_suffix_chunks(suffixes: SuffixChunks, min_size: int) -> SuffixChunks:
    """Merge consecutive chunks so that all but the last have at least ``min_size`` suffixes."""
    buffer, count = [], 0
    for chunk in suffixes:
        buffer.append(chunk)
        if (count := count + len(chunk[0])) >= min_size:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _find_duplicate_starts(
    suffixes: SuffixChunks,
    passage_ranks: np.ndarray,
    offsets: np.ndarray,
    length: int,
    memory: int,
) -> Iterator[np.ndarray]:
    """Yield the start positions of substrings that also occur with a lower rank.

    A group of equal substrings may span chunks, so its lowest-ranked entries are carried over.
    """
    # Each passage occupies more than ``length`` bytes, so at most one starts between two samples.
    sample_pages = iter_pages(range(0, offsets[-1], length), memory)
    passage_lookup = spool_chunks(
        (offsets.searchsorted(page, "right") - 1 for page in sample_pages),
        np.int64,
        memory,
    )
    carryover = np.empty(0, np.int64)
    for positions, lcp_lengths in suffixes:
        groups = np.concatenate(
            [np.zeros_like(carryover), np.cumsum(lcp_lengths < length)]
        )
        positions = np.concatenate([carryover, positions])
        last_group = groups[-1]
        passage_ids = passage_lookup.take(positions // length)
        passage_ids += positions >= offsets.take(passage_ids + 1)
        in_bounds = positions + length < offsets.take(passage_ids + 1)
        positions = positions[in_bounds]
        groups = groups[in_bounds]
        ranks = passage_ranks[passage_ids[in_bounds]]
        group_starts, group_ends = find_run_bounds(run_start_mask(groups))
        is_duplicate = ranks > np.repeat(
            np.minimum.reduceat(ranks, group_starts), group_ends - group_starts
        )
        carryover = positions[~is_duplicate & (groups == last_group)]
        yield positions[is_duplicate]


def _mail(blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(blocks, kind="stable")
    blocks, payloads = serialise_records(
        blocks[order], make_records(_SPAN_DTYPE, starts[order], ends[order])
    )
    return pa.record_batch(
        {"block": blocks, "shard": np.zeros_like(blocks), "parcel": payloads}
    )


def _remove_repeated_spans(block: Block) -> dict:
    texts = block.texts
    spans = block.received(0, _SPAN_DTYPE)
    drop_mask = covered(spans["start"], spans["end"], len(texts.data))
    starts, ends = find_true_runs(drop_mask)
    rows = texts.row_at(starts)
    row_offsets = texts.offsets[rows]
    removed_ranges = pa.StructArray.from_arrays(
        [starts - row_offsets, ends - row_offsets], ["start", "end"]
    )
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    drop_mask[texts.offsets[1:] - 1] = True
    return {
        "doc_id": block.rows["doc_id"],
        "n_bytes": texts.lengths,
        "removed": to_list_array(
            removed_ranges, np.bincount(rows, minlength=len(texts))
        ),
        "kept": to_binary_array(texts.data[~drop_mask], texts.lengths - n_removed),
    }
