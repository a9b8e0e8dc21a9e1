"""Pack tokenised documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the sequence length. Pieces are randomly assigned to groups
of bounded size, and each group is bin-packed independently using first-fit decreasing. Random
groups share the same length distribution, so they pack almost as tightly as the whole corpus would,
and adjacent documents from one source do not cluster in the same sequence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import to_binary_array, lengths_to_segment_ids, concat_ranges
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.texts import split_batches
from tallyhouse.llm.tokenising import Encoder
from tallyhouse.session import materialise

MAX_SEQUENCE_LENGTH = 4096

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_TOKEN_ID_BYTES = 4


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it every ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` (the document's token count) and ``ids`` (token ids as little-endian uint32).

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows are split
    independently, and null ids are preserved. Extra columns are ignored, and empty input returns
    no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    return select_texts(docs).mapInArrow(
        partial(_tokenise_and_split_batches, encoder, end_id, capacity), _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_pieces: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Pieces are contiguous from offset 0, and no sequence exceeds ``capacity`` tokens. All other
    columns are preserved, and any existing assignment is overwritten. Groups contain about
    ``group_pieces`` pieces, even with many duplicate rows; a piece's group depends on ``seed`` and
    its position in the input. Pieces of equal length are placed in random order.
    A null length is treated as 0, and empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    random_key = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed))
    keyed = materialise(
        pieces.select(F.struct("*").alias("piece"), random_key.alias("lot"))
    )
    n_groups = max(1, -(-keyed.count() // group_pieces))
    schema = (
        StructType([keyed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        keyed.withColumn("group", F.pmod("lot", F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(lambda group: _pack_group(group, n_groups, capacity), schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``. Token ids are
    padded to ``capacity`` unless the token count is a power of two. Offsets mark the document
    boundaries that attention must not cross.
    """
    pad_hex = pad_id.to_bytes(_TOKEN_ID_BYTES, "little").hex()
    padded_size = (
        f"IF(bit_count(n_tokens) = 1, n_tokens, {capacity}) * {_TOKEN_ID_BYTES}"
    )
    concatenated_ids = (
        "aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            f"rpad({concatenated_ids}, int({padded_size}), X'{pad_hex}') AS ids",
        )
    )


class BinTournamentTree:
    """Tournament tree over bins, where each node stores the maximum free space in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and offset."""
        free_space, node = self._room, 1
        if not 0 <= length <= free_space[node]:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def _tokenise_and_split_batches(
    encoder: Encoder, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        token_ids, token_counts = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
        token_counts = token_counts + 1
        n_pieces = -(-token_counts // capacity)
        row_ids = lengths_to_segment_ids(n_pieces)
        starts = concat_ranges(0, n_pieces) * capacity
        lengths = np.minimum(token_counts[row_ids] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_ids),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[row_ids],
                "ids": to_binary_array(token_ids.astype("<u4", copy=False), lengths),
            }
        )


def _pack_group(group: pa.Table, n_groups: int, capacity: int) -> pa.Table:
    """Pack one group using first-fit decreasing. Sequence ids are interleaved across groups."""
    lengths = group["piece"].combine_chunks().field("length").fill_null(0).to_numpy()
    order = np.lexsort((group["lot"].to_numpy(), -lengths))
    tree = BinTournamentTree(len(order), capacity)
    bin_ids, offsets = np.empty((2, len(order)), np.int64)
    bin_ids[order], offsets[order] = zip(
        *map(tree.place, lengths[order].tolist()), strict=True
    )
    sequence_ids = bin_ids * n_groups + group["group"].to_numpy()
    return pa.table(
        {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
    )
