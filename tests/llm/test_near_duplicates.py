import numpy as np
import pytest

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.minhash import SimilarityConfig, prune_candidate_pairs
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    sort_rows,
    generate_overlapping_rows,
    generate_prose,
    split_words,
)
from tests.moving import moved_by_writes


def compute_expected_clusters(rows, similarity):
    width, shingle_sets = similarity.shingle_words, []
    for words in (split_words(text) for _, text in rows):
        n_shingles = max(len(words) - width + 1, min(len(words), 1))
        shingle_sets.append({tuple(words[i : i + width]) for i in range(n_shingles)})
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if a & b and len(a & b) / len(a | b) >= similarity.threshold
        }
        for a in shingle_sets
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            reachable := component.union(*(adjacency[j] for j in component))
        ) != component:
            component = reachable
        cluster_id = min({rows[j][0] for j in component} - {None}, default=None)
        yield doc_id, cluster_id, len(component), len(adjacency[i] - {i})


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    ("similarity", "chunk_nodes"),
    [(SimilarityConfig(), 768), (SimilarityConfig(3, 0.7), 10)],
)
def test_edges_and_clusters_match_brute_force(spark, similarity, chunk_nodes):
    rows = generate_overlapping_rows(seed=5)
    rows += [
        (1000 + i, edited(generate_prose(9, 200), i, 1 + i % 4)) for i in range(70)
    ]
    rows += [(2000 + i, make_numbered_words(8 * i, 8 * i + 100)) for i in range(25)]
    # Jaccard similarity to document 3000 is exactly 0.8 for 3001 and below 0.8 for 3002.
    rows += [
        (3000, make_numbered_words(500, 554)),
        (3001, make_numbered_words(500, 544)),
        (3002, make_numbered_words(511, 554)),
    ]
    rows += [(3003, "too short"), (3004, "too\nshort "), (3005, "short too")]
    result = cluster_near_duplicates(documents(spark, rows), similarity, chunk_nodes)
    assert sort_rows(result) == sort_rows(compute_expected_clusters(rows, similarity))


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    long_text = generate_prose(1, 70_000)
    shared_prefix_text = long_text[: len(long_text) // 2] + generate_prose(2, 35_000)
    rows = [
        (3, edited(long_text, 0, 50)),
        (2, long_text),
        (1, shared_prefix_text),
        *EDGE_CASE_ROWS,
    ]
    expected_rows = [
        rows[1],
        rows[2],
        *EDGE_CASE_ROWS[:6],
        EDGE_CASE_ROWS[7],
        *EDGE_CASE_ROWS[9:],
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert sort_rows(deduplicated) == sort_rows(documents(spark, expected_rows))


def test_heavily_duplicated_row_is_partially_aggregated_before_shuffle(spark):
    docs = spark.range(30_000, numPartitions=4).selectExpr(
        "IF(id < 2, id, 7) AS doc_id", "IF(id < 2, string(id), 'over and over') AS text"
    )
    deduplicated = drop_near_duplicates(docs)
    assert sort_rows(deduplicated) == [(0, "0"), (1, "1"), (7, "over and over")]
    plan = deduplicated._jdf.queryExecution().executedPlan().toString()
    assert "partial_first(row" in plan and "Window" not in plan


def test_does_not_broadcast_all_lsh_bands(spark, tmp_path):
    docs = documents(
        spark,
        [(i, generate_prose(i, 30)) for i in range(200)]
        + generate_overlapping_rows(seed=5),
    )
    with moved_by_writes() as metrics:
        cluster_near_duplicates(docs).write.parquet(f"{tmp_path}/classes")
    assert max(metrics.broadcast, default=0) <= docs.count()


def test_clusters_near_duplicates_without_broadcasting_edges(spark, tmp_path):
    docs = documents(
        spark, [(i, f"{generate_prose(i // 2, 200)} word{i}") for i in range(20)]
    )
    with moved_by_writes() as metrics:
        cluster_near_duplicates(docs).write.parquet(f"{tmp_path}/classes")
    clusters = spark.read.parquet(f"{tmp_path}/classes").select("doc_id", "class_id")
    assert dict(clusters.collect()) == {i: i - i % 2 for i in range(20)}
    assert metrics.broadcast == []


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("shared", "least", "most"), [(160, 1, 1), (90, 0, 0.01), (20, 0, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    similarity = SimilarityConfig()
    n_pairs = 500
    set_size = (200 + shared) // 2
    union = mix64(np.arange(1, 200 * n_pairs + 1)).reshape(n_pairs, 200)
    shingle_sets = np.concatenate([union[:, :set_size], union[:, -set_size:]])
    signatures = similarity.signatures(
        shingle_sets.ravel(), np.full(2 * n_pairs, set_size)
    )
    pairs = np.arange(2 * n_pairs).reshape(2, n_pairs)
    assert (
        least
        <= prune_candidate_pairs(pairs, signatures, similarity.tests()).shape[1]
        / n_pairs
        <= most
    )
    estimated_jaccard = (signatures[:n_pairs] == signatures[n_pairs:]).mean()
    assert estimated_jaccard == pytest.approx(shared / 200, abs=0.01)


def test_pruning_cutoffs_are_where_posterior_crosses_tolerance():
    similarity = SimilarityConfig()
    for n_hashes, min_matches in similarity.tests():
        below_cutoff, at_cutoff = (
            similarity.posterior(n, n_hashes) for n in (min_matches - 1, min_matches)
        )
        assert below_cutoff < similarity.tolerance <= at_cutoff
