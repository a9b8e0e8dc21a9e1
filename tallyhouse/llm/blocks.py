"""Corpus-wide lookups for every word or byte of text, without shuffling one row per lookup.

Documents are hash-partitioned once into blocks of a few megabytes. Each block pre-aggregates its
keys and sends each distinct key to the shard that owns it, in one compressed payload per shard. A
shard receives every block's record for its keys and responds in request order, so responses omit
the keys. However frequent a key is, it is sent to its shard only once per block. To limit skew,
heavily duplicated rows (same id and text) are collapsed into a few rows with a ``copies`` count
and salted across blocks.

The number of blocks and shards scales with the corpus while their size stays constant. Every step
is a pure function of a block's sorted rows, so Spark can recompute it after losing an executor.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_start_mask, find_run_bounds
from tallyhouse.llm.corpus import choose_num_partitions, select_texts
from tallyhouse.llm.texts import ROW_BYTES, Texts
from tallyhouse.operators.joins import matching, union_all
from tallyhouse.session import materialise

BLOCK_BYTES = 4 << 20
MESSAGE_SCHEMA = "block int, shard int, parcel binary"

_BLOCKS_PER_SHARD = 3
# Each task processes several blocks or shards sequentially, to reduce the shuffle partition count.
_BLOCKS_PER_TASK, _SHARDS_PER_TASK = 6, 3
_NULL_ID_RANK = np.iinfo(np.int64).max
# Maximum number of hot ids to collapse, largest first. Any other id holds under 0.1% of the bytes.
_MAX_HOT_IDS = 1000


class Block:
    """One block's rows, sorted by id, and its incoming messages."""

    def __init__(self, rows: pa.Table, messages: pa.Table | None = None):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
        self.texts = Texts.of(self.rows["text"])
        self.ranks = self.rows["doc_id"].fill_null(_NULL_ID_RANK).to_numpy()
        self.copies = self.rows["copies"].to_numpy()
        self._mail = messages

    def received(self, input_index: int, dtype: np.dtype) -> np.ndarray:
        """Return the records from the message DataFrame at ``input_index``, ordered by shard."""
        return deserialise_records(self._parcels(input_index), dtype)[0]

    def told(self, input_index: int) -> np.ndarray:
        """Return the document ids from a message DataFrame built by ``BlockedCorpus.tell``."""
        encoded_ids = b" ".join(self._parcels(input_index).to_pylist())
        return np.array([int(doc_id) for doc_id in encoded_ids.split()], np.int64)

    def _parcels(self, input_index: int) -> pa.ChunkedArray:
        return self._mail.filter(pc.equal(self._mail["inbox"], input_index)).sort_by(
            "shard"
        )["parcel"]


class BlockedCorpus:
    """Documents hash-partitioned into blocks. All steps of a query reuse one shuffle of the text."""

    def __init__(self, docs: DataFrame, block_bytes: int):
        docs, spark = select_texts(docs), docs.sparkSession
        self.size, hot_ids = _profile_doc_sizes(docs, block_bytes)
        num_blocks = choose_num_partitions(spark, self.size, block_bytes)
        self.shards = choose_num_partitions(spark, num_blocks, _BLOCKS_PER_SHARD)
        self._tasks = choose_num_partitions(spark, num_blocks, _BLOCKS_PER_TASK)
        self._shard_tasks = choose_num_partitions(spark, self.shards, _SHARDS_PER_TASK)
        block_id = F.pmod(F.xxhash64("doc_id", "text", "fold"), F.lit(num_blocks)).cast(
            "int"
        )
        self._rows = (
            _collapse_hot_duplicates(docs, hot_ids, block_bytes)
            .withColumn("block", block_id)
            .drop("fold")
        )

    def map(
        self, func: Callable[[Block], dict], schema: str, *message_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with its messages from ``message_dfs``."""
        blocks = self._rows.repartition(self._tasks, "block").groupBy("block")
        if not message_dfs:
            return blocks.applyInArrow(lambda rows: pa.table(func(Block(rows))), schema)
        all_messages = union_all(
            df.withColumn("inbox", F.lit(i)) for i, df in enumerate(message_dfs)
        )
        cogrouped = blocks.cogroup(
            all_messages.repartition(self._tasks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda rows, messages: pa.table(func(Block(rows, messages))), schema
        )

    def map_rows(
        self, func: Callable[[Block], dict], schema: str, *message_dfs: DataFrame
    ) -> DataFrame:
        """Like ``map``, but ``func`` returns one result per row, repeated ``copies`` times."""
        schema = f"{schema}, copies long"
        results = self.map(
            lambda block: func(block) | {"copies": block.copies}, schema, *message_dfs
        )
        return results.withColumn(
            "copies", F.expr("explode(sequence(1, copies))")
        ).drop("copies")

    def tell(self, selected_docs: DataFrame) -> DataFrame:
        """Build messages listing each block's ``doc_id`` values that appear in ``selected_docs``."""
        ids = self._rows.select("doc_id", F.col("block").alias("block"))
        ids = matching(ids, selected_docs.select("doc_id"), "doc_id")
        encoded_ids = F.concat_ws(" ", F.collect_set("doc_id")).cast("binary")
        return ids.groupBy("block").agg(
            F.lit(0).alias("shard"), encoded_ids.alias("parcel")
        )

    def ask(
        self,
        request_func: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        dtype: np.dtype,
        response_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
        *message_dfs: DataFrame,
    ) -> DataFrame:
        """Send each block's lookup requests to the shards and return the response messages.

        ``request_func`` returns ascending shard ids and one ``dtype`` record for each.
        ``response_func`` takes one shard's records and their source block ids, and returns one
        value per record.
        """

        def build_requests(block: Block) -> dict:
            shard_ids, payloads = serialise_records(*request_func(block))
            return {
                "block": np.full_like(shard_ids, block.number),
                "shard": shard_ids,
                "parcel": payloads,
            }

        def build_responses(requests: pa.Table) -> pa.Table:
            requests = requests.sort_by("block")
            records, lengths = deserialise_records(requests["parcel"], dtype)
            source_block_ids = np.repeat(requests["block"].to_numpy(), lengths)
            block_ids, payloads = serialise_records(
                source_block_ids, response_func(records, source_block_ids)
            )
            return pa.table(
                {"block": block_ids, "shard": requests["shard"], "parcel": payloads}
            )

        requests_df = self.map(
            build_requests, MESSAGE_SCHEMA, *message_dfs
        ).repartition(self._shard_tasks, "shard")
        return requests_df.groupBy("shard").applyInArrow(
            build_responses, MESSAGE_SCHEMA
        )


@dataclass(frozen=True)
class Keys:
    """The distinct keys of a hash array, in request order.

    A key is a ``shard`` and a ``fingerprint`` within that shard. ``first`` holds the index of each
    key's first occurrence in the hashes, and ``index`` maps each hash to its key.
    """

    shard: np.ndarray
    fingerprint: np.ndarray
    first: np.ndarray
    index: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, shards: int) -> "Keys":
        """Build keys with 32-bit fingerprints. Hashes that collide on a key are treated as equal.

        The shard count scales with the corpus, so the collision rate is independent of its size.
        """
        high = hashes >> np.uint64(32)
        low = hashes.astype(np.uint32)
        keys = (high % np.uint64(shards)) << np.uint64(32) | low
        keys, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return cls(
            keys >> np.uint64(32), keys.astype(np.uint32), first_indices, inverse
        )

    @classmethod
    def whole(cls, hashes: np.ndarray, shards: int) -> "Keys":
        """Build keys that use the full 64-bit hashes as fingerprints."""
        keys, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        return cls(assign_shards(keys, shards), keys, first_indices, inverse)

    def holders(self, ranks: np.ndarray) -> np.ndarray:
        """Return an upper bound on each key's document frequency; 1 means exactly one document."""
        in_other_doc = ranks != ranks[self.first][self.index]
        return 1 + np.bincount(self.index[in_other_doc], minlength=len(self.first))


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition the 64-bit hash space evenly, so sorted hashes get sorted shard ids."""
    return (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field, in ``dtype`` field order."""
    return np.asarray(np.rec.fromarrays(fields, dtype=dtype))


def serialise_records(
    destinations: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Serialise each run of records with the same destination into one compressed payload.

    Bytes are transposed (every record's first byte, then every second byte, and so on) to improve
    compression.
    """
    starts, ends = find_run_bounds(run_start_mask(destinations))
    byte_matrix = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(byte_matrix[start:end].T.tobytes())
        for start, end in zip(starts, ends, strict=True)
    ]
    return destinations[starts].astype(np.int32), pa.array(payloads, pa.binary())


def deserialise_records(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, list[int]]:
    """Return the decoded records and the record count of each payload."""
    width = np.dtype(dtype).itemsize
    byte_matrices = list(_decompress_payloads(payloads, width))
    combined = np.ascontiguousarray(
        np.concatenate([np.empty((0, width), np.uint8), *byte_matrices])
    )
    return combined.ravel().view(dtype), [len(matrix) for matrix in byte_matrices]


def _rank() -> Column:
    return F.coalesce("doc_id", F.lit(_NULL_ID_RANK)).alias("rank")


def _row_bytes() -> Column:
    return (F.octet_length("text").cast("long") + ROW_BYTES).alias("bytes")


def _profile_doc_sizes(docs: DataFrame, block_bytes: int) -> tuple[int, list[int]]:
    """Return total bytes and the ranks of the largest duplicated ids that exceed the block size."""
    aggregates = F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
    is_total = (F.grouping_id() == 1).alias("is_total")
    id_sizes = (
        docs.select(_rank(), _row_bytes()).rollup("rank").agg(*aggregates, is_total)
    )
    total_and_hot_ids = id_sizes.filter(
        f"is_total OR (rows > 1 AND bytes > {block_bytes})"
    )
    top_rows = total_and_hot_ids.orderBy(
        F.desc("is_total"), F.desc("bytes"), "rank"
    ).take(1 + _MAX_HOT_IDS)
    return top_rows[0].bytes if top_rows else 0, [row.rank for row in top_rows[1:]]


def _collapse_hot_duplicates(
    docs: DataFrame, hot_ids: list[int], block_bytes: int
) -> DataFrame:
    """Add a ``copies`` count, collapsing duplicates of hot ids into block-sized salted groups."""
    uncollapsed = docs.selectExpr("*", "bigint(NULL) AS fold", "1L AS copies")
    if not hot_ids:
        return uncollapsed
    is_hot = _rank().isin(hot_ids)
    salt = F.floor(F.monotonically_increasing_id() / F.ceil(block_bytes / _row_bytes()))
    # monotonically_increasing_id can change on task retry, so materialise the salt before use.
    salted = materialise(docs.filter(is_hot).withColumn("fold", salt))
    return uncollapsed.filter(~is_hot).union(
        salted.groupBy("doc_id", "text", "fold").count()
    )


def _decompress_payloads(payloads: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    for payload in payloads.to_pylist():
        yield np.frombuffer(decompress(payload), np.uint8).reshape(width, -1).T
