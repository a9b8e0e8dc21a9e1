"""Near-duplicate clustering using an n-gram Jaccard similarity self-join.

1. Documents with identical shingle sets are merged into one *node*, so exact duplicates add no work.
2. Nodes whose MinHash signatures match in a band share an LSH bucket. Tasks generate candidate
   pairs in the first bucket they share and prune them with the Bayesian test in ``minhash``.
3. The remaining pairs are verified against their full shingle sets.
4. Tasks reduce their edges to per-node counts and a spanning forest, whose connected components
   are the clusters.

Pairs are never materialised as rows. Large buckets and candidate clusters are split into chunks,
and each pair of chunks forms a bounded-size *tile* handled by one task. Group sizes are not capped,
so the work for a group of near duplicates grows with its edge count but is spread across executors.

Joins between these steps use ``shuffled`` to prevent broadcasts. Spark estimates DataFrame size
from the source files, ignoring each node's per-band rows and neighbour list, so it would otherwise
broadcast data far above the broadcast threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_by_weight,
)
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.corpus import ROW_KEY, text_hash, select_texts, exclude_rows
from tallyhouse.llm.minhash import (
    ROWS_PER_BAND,
    SimilarityConfig,
    prune_candidate_pairs,
)
from tallyhouse.llm.texts import Texts, map_texts, split_batches
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import attach, lookup, shuffled
from tallyhouse.session import materialise

CHUNK_NODES = 768

# A node takes one extra slot in its chunk per this many shingles.
_SHINGLES_PER_SLOT = 1000
_PAIRS_PER_BATCH = 1 << 19
_MAX_MATRIX_CELLS = 1 << 22


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_nodes: int = CHUNK_NODES,
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns one row per input row with ``doc_id``, ``class_id`` (the cluster's minimum id),
    ``class_size`` and ``n_links`` (the number of other rows it matches). Words are split on ASCII
    whitespace. ``chunk_nodes`` bounds the work per task and does not affect the result.

    The threshold is inclusive. A text shorter than a shingle matches texts with the same words.
    Null and empty texts match nothing. Duplicate rows count as copies of each other, and a cluster
    with only null ids has a null ``class_id``. Extra columns are ignored, and empty input returns
    no rows.
    """
    return _assign_clusters(docs, similarity, chunk_nodes).selectExpr(
        "doc_id",
        "IF(leader IS NULL, doc_id, leader.doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_nodes: int = CHUNK_NODES,
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each ``cluster_near_duplicates`` cluster.

    A representative row with exact duplicates (including its id) is first removed with the rest of
    its cluster. One copy is then restored by an aggregation that deduplicates map-side.
    """
    is_leader = F.expr(
        "leader.doc_id <=> doc_id AND leader.text_hash = text_hash AS leads"
    )
    duplicates = _assign_clusters(docs, similarity, chunk_nodes).filter(
        "class_size > 1"
    )
    key_counts = duplicates.groupBy(*ROW_KEY, is_leader).count()
    drop_keys = materialise(key_counts.filter("count > 1 OR NOT leads"))
    restore_keys = materialise(drop_keys.filter("leads").select(*ROW_KEY))
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long"), text_hash()
    )
    restored = attach(rows, restore_keys, *ROW_KEY, null_safe=True).dropDuplicates(
        list(ROW_KEY)
    )
    return exclude_rows(docs, drop_keys).union(restored.select("row.*"))


def _row_key(doc_id: Column, hash_col: Column) -> Column:
    """Build ``ROW_KEY`` as a single struct that sorts null ids last."""
    id_fields = doc_id.isNull().alias("no_id"), doc_id.cast("long").alias("doc_id")
    return F.struct(*id_fields, hash_col.alias("text_hash")).alias("key")


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, chunk_nodes: int
) -> DataFrame:
    """Return each row's key and, if it has words, its ``leader``, cluster size and match count."""
    schema = "digest binary, size long, signature binary"
    sketches = map_texts(
        select_texts(docs, text_hash()), partial(_compute_sketches, similarity), schema
    )
    sketches = materialise(sketches)
    nodes = materialise(_build_nodes(sketches))
    candidates = materialise(_find_candidates(nodes, similarity, chunk_nodes))
    edges = materialise(
        _verify_candidates(candidates, nodes, docs, similarity, chunk_nodes)
    )

    degrees = edges.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    members = _with_roots(nodes.drop("signature"), edges).join(
        shuffled(degrees), "node", "left"
    )
    members = materialise(members)
    clusters = members.groupBy("root").agg(
        F.min("key").alias("leader"), F.sum("copies").alias("class_size")
    )
    assignments = attach(members, shuffled(clusters), "root").selectExpr(
        "digest",
        "leader",
        "class_size",
        "copies - 1 + coalesce(linked_rows, 0) AS n_links",
    )
    return lookup(sketches.select(*ROW_KEY, "digest"), shuffled(assignments), "digest")


def _compute_sketches(similarity: SimilarityConfig, texts: Texts) -> dict:
    """Compute the 128-bit ``digest``, size and MinHash signature of each text's shingle set."""
    shingles, sizes = similarity.shingle_sets(texts)
    signatures = similarity.signatures(shingles, sizes)
    offsets = lengths_to_offsets(sizes)
    prefix_sums = [
        np.append(np.uint64(0), mix64(x).cumsum())[offsets]
        for x in (shingles, ~shingles)
    ]
    return {
        "digest": to_binary_array(
            np.diff(prefix_sums).T.ravel(), np.full(len(texts), 2)
        ),
        "size": sizes,
        "signature": to_binary_array(
            signatures.ravel(), np.full(len(texts), signatures.shape[1])
        ),
    }


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with an id, row count and minimum row ``key``."""
    return (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.first("size").alias("size"),
            F.first("signature").alias("signature"),
            F.count("*").alias("copies"),
            F.min(_row_key(*map(F.col, ROW_KEY))).alias("key"),
        )
        .sortWithinPartitions("digest")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _with_roots(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """Add ``root``, the component's minimum node id, given edges from ``node`` to ``nearest``."""
    roots = shuffled(connected_components(forest.select("node", "nearest")))
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _num_chunks(chunk_nodes: int) -> Column:
    """Return a group's chunk count, a power of two so that finer splits nest in coarser ones."""
    slots = F.count("*") + F.sum("size") / _SHINGLES_PER_SLOT
    return (
        F.pow(2, F.ceil(F.log2(F.ceil(slots / chunk_nodes))))
        .cast("int")
        .alias("chunks")
    )


def _chunk_id_expr(node_col: str) -> str:
    return f"pmod(hash({node_col}), chunks)"


def _tile_columns() -> list[Column]:
    """Return the key columns of the tile that pairs a node's chunk with chunk ``other``."""
    chunk_pair = f"({_chunk_id_expr('node')}, other)"
    return [
        F.expr(f"least{chunk_pair} AS low"),
        F.expr(f"greatest{chunk_pair} AS high"),
    ]


def _find_candidates(
    nodes: DataFrame, similarity: SimilarityConfig, chunk_nodes: int
) -> DataFrame:
    """Return nodes with the ``partners`` that passed Bayesian pruning, and a spanning forest."""
    band = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1))).alias("band")
    band_bytes = f"substring(signature, band * {ROWS_PER_BAND} + 1, {ROWS_PER_BAND})"
    bucket = f"shiftleft(bigint(band), 48) | shiftrightunsigned(xxhash64({band_bytes}), 16) AS bucket"
    entries = nodes.select("node", "size", "signature", band).selectExpr(
        "node", "size", bucket
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("nodes"), _num_chunks(chunk_nodes)
    )
    member = F.expr(
        f"struct({_chunk_id_expr('node')} > other AS is_high, node, size, signature)"
    )
    tiles = (
        attach(
            entries.drop("size"),
            shuffled(buckets.filter("nodes > 1").drop("nodes")),
            "bucket",
        )
        .join(shuffled(nodes.select("node", "size", "signature")), "node")
        .selectExpr("*", "explode(sequence(0, chunks - 1)) AS other")
        .groupBy("bucket", *_tile_columns())
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .selectExpr(
            "shiftright(bucket, 48) AS band", "low = high AS diagonal", "members"
        )
    )
    prune = partial(_prune_tiles, similarity, similarity.tests())
    return tiles.mapInArrow(prune, "node long, nearest long, partners array<long>")


def _prune_tiles(
    similarity: SimilarityConfig,
    tests: list[tuple[int, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        members = tiles["members"].flatten()
        lengths = tiles["members"].value_lengths().to_numpy()
        nodes = members.field("node").to_numpy()
        sizes = members.field("size").to_numpy()
        width = similarity.bands * ROWS_PER_BAND
        signatures = Texts.of(members.field("signature")).data.reshape(-1, width + 1)[
            :, :width
        ]
        bands = tiles["band"].to_numpy().repeat(lengths)
        for span, pairs in _iter_tile_pairs(tiles):
            pair_sizes = sizes[span][pairs]
            pairs = pairs.compress(
                similarity.reached(pair_sizes.min(axis=0), pair_sizes.max(axis=0)),
                axis=1,
            )
            pairs = _deduplicate_band_pairs(pairs, signatures[span], bands[span])
            pairs = prune_candidate_pairs(pairs, signatures[span], tests)
            src, dst = np.hstack([pairs, pairs[::-1]])
            degrees = np.bincount(src, minlength=len(nodes[span]))
            neighbours = nodes[span][dst[np.argsort(src, kind="stable")]]
            columns = _build_spanning_forest(nodes[span], src, dst) | {
                "partners": to_list_array(neighbours, degrees)
            }
            yield pa.record_batch(columns).filter(degrees > 0)


def _iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
    """For each batch of tiles, yield its slice of members and pair indices relative to it."""
    lengths = tiles["members"].value_lengths().to_numpy()
    is_high = tiles["members"].flatten().field("is_high").to_numpy(zero_copy_only=False)
    tile_ids = lengths_to_segment_ids(lengths)
    offsets = lengths_to_offsets(lengths)
    n_following = offsets[tile_ids + 1] - np.arange(len(tile_ids)) - 1
    n_cross_chunk = (
        np.bincount(tile_ids[is_high], minlength=len(lengths))[tile_ids] * ~is_high
    )
    counts = np.where(
        tiles["diagonal"].to_numpy(zero_copy_only=False)[tile_ids],
        n_following,
        n_cross_chunk,
    )
    for tile_slice in split_by_weight(
        np.diff(lengths_to_offsets(counts)[offsets]), _PAIRS_PER_BATCH
    ):
        span = slice(offsets[tile_slice.start], offsets[tile_slice.stop])
        starts = offsets[tile_ids[span] + 1] - counts[span] - span.start
        yield span, np.stack(
            [lengths_to_segment_ids(counts[span]), concat_ranges(starts, counts[span])]
        )


def _deduplicate_band_pairs(
    pairs: np.ndarray, signatures: np.ndarray, bands: np.ndarray
) -> np.ndarray:
    """Drop pairs that already match in a band earlier than their bucket's band."""
    byte_weights = 256 ** np.arange(ROWS_PER_BAND)
    unique_sentinels = -1 - np.arange(len(bands))
    for band in range(bands.max()):
        band_keys = (
            signatures[:, band * ROWS_PER_BAND : (band + 1) * ROWS_PER_BAND]
            @ byte_weights
        )
        band_keys = np.where(band < bands, band_keys, unique_sentinels)
        pairs = pairs.compress(band_keys[pairs[0]] != band_keys[pairs[1]], axis=1)
    return pairs


def _build_spanning_forest(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> dict:
    """Map each node to its component's minimum node. Edges must be given in both directions."""
    labels = np.arange(len(nodes))
    while (unmerged := labels[src] != labels[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(labels, labels[src], labels[dst])
        while (labels[labels] != labels).any():
            labels = labels[labels]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return {"node": nodes, "nearest": min_nodes[labels]}


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    chunk_nodes: int,
) -> DataFrame:
    """Check exact similarity, returning ``linked_rows`` per node and tile and a spanning forest."""
    candidate_nodes = nodes.drop("signature", "digest").join(
        shuffled(candidates), "node", "semi"
    )
    candidate_nodes = materialise(_with_roots(candidate_nodes, candidates))
    chunk_counts = candidate_nodes.groupBy("root").agg(_num_chunks(chunk_nodes))
    clusters = attach(candidate_nodes, shuffled(chunk_counts), "root")
    other_chunks = f"explode(array_distinct(transform(partners, p -> {_chunk_id_expr('p')}))) AS other"
    neighbours_in_chunk = f"filter(partners, p -> {_chunk_id_expr('p')} = other)"
    return (
        candidates.join(shuffled(clusters.select("node", "root", "chunks")), "node")
        .selectExpr("*", other_chunks)
        .groupBy("node", "root", *_tile_columns())
        .agg(F.expr(f"flatten(collect_list({neighbours_in_chunk})) AS partners"))
        .join(shuffled(_fetch_node_texts(candidate_nodes, docs)), "node")
        .groupBy("root", "low", "high")
        .applyInArrow(
            lambda tile: _verify_tile(similarity, tile),
            "node long, nearest long, linked_rows long",
        )
    )


def _fetch_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch one text per node, using a Bloom filter and deduplication to reduce the shuffle."""
    doc_id_filter = BloomFilter(nodes.select(F.xxhash64("key.doc_id")))
    return (
        select_texts(docs)
        .filter(doc_id_filter.may_hold(F.xxhash64("doc_id")))
        .select(_row_key(F.col("doc_id"), text_hash()), "text")
        .dropDuplicates(["key"])
        .join(shuffled(nodes), "key")
        .select("node", "copies", "text")
    )


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    neighbours = tile["partners"].combine_chunks()
    src = neighbours.value_parent_indices().to_numpy()
    dst = nodes.searchsorted(neighbours.flatten().to_numpy())
    batches = split_batches(tile.to_batches(), "text")
    shingle_sets = [
        similarity.shingle_sets(Texts.of(batch["text"])) for batch in batches
    ]
    shingles, sizes = map(np.concatenate, zip(*shingle_sets, strict=True))
    overlaps = _count_shared_shingles(shingles, sizes)[src, dst]
    is_match = similarity.reached(overlaps, sizes[src] + sizes[dst] - overlaps)
    src, dst = src[is_match], dst[is_match]
    row_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(nodes)).astype(
        np.int64
    )
    return pa.table(
        _build_spanning_forest(nodes, src, dst) | {"linked_rows": row_counts}
    ).filter(row_counts > 0)


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over shingles in multiple sets."""
    order = np.argsort(shingles)
    counts = np.unique(shingles[order], return_counts=True)[1]
    set_ids = lengths_to_segment_ids(sizes)[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    offsets = lengths_to_offsets(counts)
    for block in split_by_weight(np.full(len(counts), len(sizes)), _MAX_MATRIX_CELLS):
        incidence = np.zeros((len(sizes), block.stop - block.start), np.float32)
        incidence[
            set_ids[offsets[block.start] : offsets[block.stop]],
            lengths_to_segment_ids(counts[block]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
