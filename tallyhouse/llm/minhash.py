"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Two signatures match at each position
with a probability given by the Jaccard similarity, so comparing a prefix yields a posterior over
the similarity. A pair is pruned as soon as it is sufficiently unlikely to reach the threshold.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tallyhouse.llm.texts import Texts, Words, window_hashes

ROWS_PER_BAND = 5

# Signatures store one byte per MinHash value, so distinct values collide with probability 1/256.
_COLLISION_PROBABILITY = 1 / 256
_VALUES_PER_TEST = 32
_SHINGLE_BITS = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. A pair is pruned when its posterior probability of matching falls below
    ``tolerance``, which also bounds the chance that a pair at the threshold shares no LSH band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "shingles need a word, and threshold and tolerance must be shares"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**ROWS_PER_BAND, self.tolerance)
        return math.ceil(math.log(self.tolerance) / math.log(band_miss_prob))

    def reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Return a mask of the ratios that are greater than or equal to the threshold."""
        return numerator / denominator >= self.threshold

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words, width = Words.of(texts), self.shingle_words
        offsets = lengths_to_offsets(words.counts + width - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.digests()[0][
            words.ids
        ]
        shingle_counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, 1)
        )
        hashes = window_hashes(
            padded, concat_ranges(offsets[:-1], shingle_counts), width
        )
        row_ids = lengths_to_segment_ids(shingle_counts).astype(np.uint64)
        keys = np.sort(row_ids << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS))
        keys = keys[run_start_mask(keys)]
        sizes = np.bincount(
            (keys >> _SHINGLE_BITS).astype(np.int64), minlength=len(texts)
        )
        return keys & ((1 << _SHINGLE_BITS) - 1), sizes

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a row of one-byte MinHash values per shingle set, or zeros for an empty set."""
        multipliers = (
            mix64(np.arange(1, self.bands * ROWS_PER_BAND + 1)).astype(np.uint32) | 1
        )
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        hashes = shingles.astype(np.uint32)
        min_hashes = np.zeros((len(multipliers), len(sizes)), np.uint32)
        for row, multiplier in zip(min_hashes, multipliers, strict=True):
            row[sizes > 0] = np.minimum.reduceat(hashes * multiplier, starts)
        return np.ascontiguousarray(mix64(min_hashes).astype(np.uint8).T)

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that similarity >= threshold, under a uniform prior."""
        similarities = np.linspace(0, 1, 4001)
        p_match = np.minimum(
            similarities + (1 - similarities) * _COLLISION_PROBABILITY, 1 - 1e-12
        )
        log_likelihoods = n_matches * np.log(p_match) + (
            n_compared - n_matches
        ) * np.log1p(-p_match)
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
        return likelihoods[similarities >= self.threshold].sum() / likelihoods.sum()

    def tests(self) -> list[tuple[int, int]]:
        """Return the pruning schedule as (hashes compared, minimum matches required) tuples."""
        n_hashes = self.bands * ROWS_PER_BAND
        tests = []
        min_matches = 0
        for n_compared in [
            *range(_VALUES_PER_TEST, n_hashes, _VALUES_PER_TEST),
            n_hashes,
        ]:
            while (
                min_matches < n_compared
                and self.posterior(min_matches, n_compared) < self.tolerance
            ):
                min_matches += 1
            tests.append((n_compared, min_matches))
        return tests


def prune_candidate_pairs(
    pairs: np.ndarray, signatures: np.ndarray, tests: list[tuple[int, int]]
) -> np.ndarray:
    """Filter ``pairs``, a (2, n) array of signature indices, to those that pass every test."""
    match_counts = np.zeros(pairs.shape[1], np.int32)
    start = 0
    for n_compared, min_matches in tests:
        hashes = np.ascontiguousarray(signatures[:, start:n_compared])
        is_match = hashes.take(pairs[0], axis=0) == hashes.take(pairs[1], axis=0)
        match_counts += is_match.sum(axis=1, dtype=np.uint8)
        passed = match_counts >= min_matches
        pairs = pairs.compress(passed, axis=1)
        match_counts = match_counts[passed]
        start = n_compared
    return pairs
