"""Tokenise texts, caching token ids per distinct word when that gives identical results."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tallyhouse.llm.texts import WHITESPACE, Texts, Words

# Punctuation that is split off after a letter, so that "end" and "end." share a cache entry.
_TRAILING_PUNCTUATION = b".,;:!?#$%&*"
_MEMORY_BYTES = 48 << 20
_WORDS_PER_BATCH = 10_000
# Used to check that per-word and full-text encoding produce the same token ids.
_PROBE_TEXT = "It's 1.5%,\tno?!  Cafe\u0301 \u0301 \u039f\u03a3.\n\n<|endoftext|>. a\u00a0b; x#&*y "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts in Spark tasks using a tokenizer file from the ``tokenizers`` library.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently
    of its context. For these, token ids are cached per word up to a fixed size, with no eviction.
    Other tokenizers encode each text in full. The tokenizer and cache are broadcast together, so
    executors do not need the file and tasks on the same worker share the cache.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        empty_cache = (
            pa.array([], pa.binary()),
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )
        self._shared = spark.sparkContext.broadcast(
            {"tokenizer": tokenizer, "memory": empty_cache}
        )
        probe = pa.array([_PROBE_TEXT])
        has_word_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        encodings_match = np.array_equal(
            self._by_words(probe)[0], self._whole(probe)[0]
        )
        self._is_word_wise = has_word_suffix and encodings_match

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts. No special tokens are added."""
        return self._by_words(texts) if self._is_word_wise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self._shared.value["tokenizer"].encode_batch_fast
        encoded = []
        for start in range(0, len(texts), _WORDS_PER_BATCH):
            batch = (
                texts[start : start + _WORDS_PER_BATCH].cast(pa.string()).to_pylist()
            )
            encoded += [
                encoding.ids for encoding in encode(batch, add_special_tokens=False)
            ]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return (
            np.fromiter(chain.from_iterable(encoded), np.uint32, counts.sum()),
            counts,
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_words_and_punctuation(Texts.of(texts))
        cached_words, token_ids, offsets = self._shared.value["memory"]
        vocab_indices = (
            pc.index_in(cached_words, value_set=words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )

        new_words = words.vocabulary.filter(cache_indices < 0)
        new_token_ids, new_counts = self._whole(new_words)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        offsets = np.concatenate([offsets, len(token_ids) + np.cumsum(new_counts)])
        token_ids = np.concatenate([token_ids, new_token_ids])
        if (
            cached_words.nbytes + new_words.nbytes + token_ids.nbytes + offsets.nbytes
            <= _MEMORY_BYTES
        ):
            self._shared.value["memory"] = (
                pa.concat_arrays([cached_words, new_words]),
                token_ids,
                offsets,
            )

        starts = offsets[cache_indices]
        counts = offsets[cache_indices + 1] - offsets[cache_indices]
        starts = starts[words.ids]
        counts = counts[words.ids]
        return token_ids[concat_ranges(starts, counts)], np.diff(
            lengths_to_offsets(counts)[words.offsets]
        )


def _split_words_and_punctuation(texts: Texts) -> Words:
    in_word = ~texts.is_among(WHITESPACE)
    after_letter = texts.is_among(string.ascii_letters.encode())[:-1]
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1] | (
        after_letter & texts.is_among(_TRAILING_PUNCTUATION)[1:]
    )
    lengths = np.diff(
        np.flatnonzero(is_start[in_word]), append=np.count_nonzero(in_word)
    )
    return Words.indexed(
        to_binary_array(texts.data[in_word], lengths), np.flatnonzero(is_start), texts
    )
