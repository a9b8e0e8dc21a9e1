"""Jobs that run each operator on a corpus folder and return per-document results without the text.

The folder contains ``documents.parquet`` and, for the jobs that need them, ``labels.parquet`` and
``benchmark.parquet``. Large outputs are replaced by digests so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import personal_data, secret_scan
from tallyhouse.llm.corpus import compute_positive_label_rate, held_out, read_table
from tallyhouse.llm.cross_entropy import cross_entropy_difference
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.packing import tokenise_and_split, pack_pieces
from tallyhouse.llm.quality_classifier import MIN_SCORE, score_quality
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.repeated_bytes import remove_repeated_bytes
from tallyhouse.llm.repeated_windows import remove_repeated_windows
from tallyhouse.llm.spans import SpanPattern, format_spans, filter_spans_by_kind
from tallyhouse.llm.tokenising import resolve_tokenizer_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"), 50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that pass the base rules and aren't outliers for their language and source."""
    results = apply_quality_rules(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and report per-document statistics."""
    deduplicated = remove_repeated_windows(read_table(spark, folder, "documents"), 13)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and score every document."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return score_quality(docs, labels).withColumn("predicted", predicted)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with 10-word benchmark windows, or whole items if shorter."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position."""
    return pack_pieces(
        tokenise_with_checksums(read_table(spark, folder, "documents")).drop("ids")
    )


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document against the positively labelled ones; lower means more similar."""
    positives = compute_positive_label_rate(read_table(spark, folder, "labels")).filter(
        F.col("good") > 0.5
    )
    return cross_entropy_difference(
        read_table(spark, folder, "documents"), positives.filter(~held_out())
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect passwords, keys and random-looking tokens in each document."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )
    return secret_scan.find_secrets(docs, model).select(
        _span_report_columns(secret_scan.BASE_PATTERNS)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document: addresses, numbers and terms that could reveal them."""
    detections = personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    )
    return detections.select(_span_report_columns(personal_data.BASE_PATTERNS))


def tokenise_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces with the default tokenizer and checksum their token IDs."""
    return tokenise_and_split(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    ).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def _span_report_columns(base_patterns: Sequence[SpanPattern]) -> list[Column]:
    spans = F.col("spans")
    kinds = [pattern.kind for pattern in base_patterns]
    return [
        F.col("doc_id"),
        *[
            F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]
