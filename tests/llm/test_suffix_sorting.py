import heapq
import os
import random
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.disk_queue import DiskPriorityQueue, spool_chunks, make_entries
from tallyhouse.llm.induced_sort import SuffixSorter
from tests.llm.corpora import generate_prose


def collect_sorted_suffixes(
    text: bytes, max_lcp: int, memory: int
) -> list[tuple[int, int]]:
    chunks = SuffixSorter([np.frombuffer(text, np.uint8)], max_lcp, memory).descending()
    return [
        pair
        for chunk in chunks
        for pair in zip(*map(np.ndarray.tolist, chunk), strict=True)
    ]


@settings(max_examples=120, deadline=None)
@given(
    piece=st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes),
    times=st.integers(1, 4),
    limit=st.sampled_from([1, 5, 300]),
    memory=st.sampled_from([3, 20, 1000]),
)
def test_suffix_order_and_lcp_match_brute_force(piece, times, limit, memory):
    text = piece * times
    suffixes = sorted((text[i:] for i in range(len(text))), reverse=True)
    expected = [
        (
            len(text) - len(suffix),
            min(limit, len(os.path.commonprefix([previous, suffix]))),
        )
        for previous, suffix in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert collect_sorted_suffixes(text, limit, memory) == expected


def test_sorts_fibonacci_word_with_deep_recursion():
    previous, text = b"a", b"ab"
    while len(text) < 1500:
        previous, text = text, text + previous
    positions = [position for position, _ in collect_sorted_suffixes(text, 50, 64)]
    assert positions == sorted(range(len(text)), key=lambda i: text[i:], reverse=True)


def test_peak_memory_stays_well_below_suffix_array_size():
    chunk = np.frombuffer(generate_prose(1, 3000).encode(), np.uint8)
    size, position_sum = 20 * len(chunk), 0
    tracemalloc.start()
    for positions, _ in SuffixSorter([chunk] * 20, 50, memory=2000).descending():
        position_sum += int(positions.sum())
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert position_sum == size * (size - 1) // 2
    assert peak_bytes < 16 * size / 4


def test_disk_queue_matches_stable_heap_order():
    rng = random.Random(0)
    queue = DiskPriorityQueue(memory=8)
    heap = []
    sequence_no = 0
    for _ in range(400):
        keys = [rng.randrange(40) for _ in range(rng.randrange(25))]
        queue.push(
            make_entries(
                np.array(keys), np.arange(sequence_no, sequence_no + len(keys))
            )
        )
        for key in keys:
            heapq.heappush(heap, [key, sequence_no])
            sequence_no += 1
        head_entries = queue.front(rng.randint(1, 30)).tolist()
        queue.drop(len(head_entries))
        assert head_entries == [heapq.heappop(heap) for _ in head_entries]
    assert np.concatenate(list(queue.drain())).tolist() == sorted(heap)


def test_spool_spills_to_disk_only_above_memory_limit():
    chunks = [np.arange(5), np.arange(5, 12)]
    in_memory = spool_chunks(chunks, np.int64, memory=12)
    spilled = spool_chunks(chunks, np.int64, memory=11)
    assert in_memory.tolist() == spilled.tolist() == list(range(12))
    assert in_memory.flags.owndata and not spilled.flags.owndata
