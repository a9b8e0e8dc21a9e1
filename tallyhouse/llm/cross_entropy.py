"""Score documents by the difference in cross-entropy between two n-gram models.

Implements the selection criterion of Moore and Lewis, "Intelligent Selection of Language Model
Training Data" (2010). The target model is trained on the target documents and the background model
on the whole corpus. Both use the same order, smoothing and vocabulary, and the corpus counts are
scaled to the size of the target, so scores reflect content rather than training set size.

Neither model is ever collected on a single node. Each block of documents shuffles its local n-gram
counts to shards and receives the global totals for only those n-grams (see ``blocks``).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_bounds,
)
from tallyhouse.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Keys, make_records
from tallyhouse.llm.texts import Words, window_hashes

_COUNTS_DTYPE = np.dtype([("key", "<u8"), ("target", "<u4"), ("corpus", "<u4")])
_TOTALS_DTYPE = np.dtype([("target", "<i8"), ("corpus", "<i8")])
_RESULT_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long,"
    " target_loss double, background_loss double, score double"
)

# Sentinel hashes for the start-of-text, end-of-text and out-of-vocabulary tokens.
_START, _END, _UNKNOWN = mix64(np.arange(1, 4))


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 500.0,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document by its target cross-entropy minus its background cross-entropy.

    ``target_ids`` lists the ``doc_id`` of each in-domain document. For each input row, returns
    ``doc_id``, ``in_target``, ``n_tokens``, the mean ``target_loss`` and ``background_loss`` in
    bits per token, and their difference as ``score``. Lower scores are closer to the target.

    Texts are split on ASCII whitespace, and an end token is appended. Words seen fewer than
    ``min_count`` times in the target map to a single unknown token. Each order is smoothed with
    ``prior_weight`` pseudo-counts from the next lower order. A document's own n-grams are excluded
    from the counts used to score it (leave-one-out), so target documents have no advantage.

    Null and empty texts contain only the end token. Duplicate rows are each counted and get equal
    scores. Null IDs are never in the target, and an empty target makes every score 0. Extra
    columns are ignored, and empty input returns no rows.
    """
    if order < 1 or prior_weight <= 0:
        raise ValueError("order and prior_weight must be positive")
    blocks = BlockedCorpus(docs, block_bytes)
    scorer = _CrossEntropyScorer(order, min_count, prior_weight, blocks.shards)
    targets = blocks.tell(target_ids)
    vocab_flags = blocks.ask(
        scorer.word_counts, _COUNTS_DTYPE, scorer.in_vocabulary, targets
    )
    ngram_totals = blocks.ask(
        scorer.gram_counts, _COUNTS_DTYPE, _sum_counts_by_key, targets, vocab_flags
    )
    return blocks.map_rows(
        scorer.scores, _RESULT_SCHEMA, targets, vocab_flags, ngram_totals
    )


@dataclass(frozen=True)
class _CrossEntropyScorer:
    """Hyperparameters shared by both models, and the per-block logic for each pass.

    A block receives, in order: its target IDs, its in-vocabulary flags and its n-gram totals.
    """

    order: int
    min_count: int
    prior_weight: float
    shards: int

    def word_counts(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(block.texts)
        keys = Keys.whole(words.digests()[0], self.shards)
        return _count_block_keys(
            block, keys, keys.index[words.ids], lengths_to_segment_ids(words.counts)
        )

    def in_vocabulary(self, counts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        return _sum_counts_by_key(counts, blocks)["target"] >= self.min_count

    def gram_counts(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys, n_tokens = self._grams(block)
        return _count_block_keys(
            block,
            keys,
            keys.index,
            np.tile(lengths_to_segment_ids(n_tokens), self.order + 1),
        )

    def scores(self, block: Block) -> dict:
        keys, n_tokens = self._grams(block)
        row_indices = lengths_to_segment_ids(n_tokens)
        in_target = _in_target(block)
        totals = block.received(2, _TOTALS_DTYPE)
        ngram_ids = keys.index.reshape(self.order + 1, -1)
        in_doc_counts = np.array(
            [_count_ngrams_per_document(ids, row_indices) for ids in ngram_ids]
        )
        target_counts = (
            totals["target"][ngram_ids] - in_doc_counts * in_target[row_indices]
        )
        corpus_counts = totals["corpus"][ngram_ids] - in_doc_counts
        background_counts = corpus_counts * (
            target_counts[0] / np.maximum(corpus_counts[0], 1)
        )
        target_loss, background_loss = (
            np.bincount(row_indices, self._losses(counts, n_tokens)) / n_tokens
            for counts in (target_counts, background_counts)
        )
        return {
            "doc_id": block.rows["doc_id"],
            "in_target": pa.array(in_target),
            "n_tokens": n_tokens,
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }

    def _grams(self, block: Block) -> tuple[Keys, np.ndarray]:
        """Return keys for the n-grams ending at each token (n = 0..order), and tokens per text."""
        words = Words.of(block.texts)
        hashes = words.digests()[0]
        in_vocab = block.received(1, bool)[Keys.whole(hashes, self.shards).index]
        offsets = lengths_to_offsets(words.counts + self.order)
        starts = offsets[:-1] + self.order - 1
        n_tokens = words.counts + 1
        tokens = np.full(offsets[-1], _START)
        tokens[concat_ranges(starts, words.counts)] = np.where(
            in_vocab, hashes, _UNKNOWN
        )[words.ids]
        tokens[offsets[1:] - 1] = _END
        ends = concat_ranges(starts, n_tokens) + 1
        ngram_hashes = [
            window_hashes(tokens, ends - n, n) for n in range(self.order + 1)
        ]
        return Keys.whole(np.concatenate(ngram_hashes), self.shards), n_tokens

    def _losses(self, counts: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Compute each token's loss in bits from the counts of the n-grams ending at it.

        A token's context is the (n-1)-gram ending at the previous token. The context of a text's
        first token occurs once per text, so the end token's count is used for it.
        """
        offsets = lengths_to_offsets(n_tokens)
        end_token_counts = counts[1][offsets[1:] - 1]
        likelihood = np.maximum(counts[1], 0.5) / np.maximum(counts[0], 1)
        for n in range(2, self.order + 1):
            context_counts = np.roll(counts[n - 1], 1)
            context_counts[offsets[:-1]] = end_token_counts
            likelihood = counts[n] + self.prior_weight * likelihood
            likelihood /= context_counts + self.prior_weight
        return -np.log2(likelihood)


def _in_target(block: Block) -> np.ndarray:
    has_id = block.rows["doc_id"].is_valid().to_numpy()
    return has_id & np.isin(block.ranks, block.told(0))


def _count_block_keys(
    block: Block, keys: Keys, key_indices: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each key within a block, given the key index and row index of every occurrence."""
    row_weights = block.copies.astype(float)
    corpus_counts = np.bincount(key_indices, row_weights[row_indices])
    target_counts = np.bincount(
        key_indices, (row_weights * _in_target(block))[row_indices]
    )
    return keys.shard, make_records(
        _COUNTS_DTYPE, keys.fingerprint, target_counts, corpus_counts
    )


def _sum_counts_by_key(counts: np.ndarray, _blocks: np.ndarray) -> np.ndarray:
    key_indices = np.unique(counts["key"], return_inverse=True)[1]
    return make_records(
        _TOTALS_DTYPE,
        *[
            np.bincount(key_indices, counts[name])[key_indices]
            for name in _TOTALS_DTYPE.names
        ],
    )


def _count_ngrams_per_document(
    ngram_ids: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    packed_keys = row_indices << 32 | ngram_ids
    sort_order = np.argsort(packed_keys, kind="stable")
    run_starts, run_ends = find_run_bounds(run_start_mask(packed_keys[sort_order]))
    counts = np.empty(len(sort_order), np.int64)
    counts[sort_order] = np.repeat(run_ends - run_starts, run_ends - run_starts)
    return counts
