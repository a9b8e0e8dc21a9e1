"""Tests for the pipeline on synthetic cases and for the jobs on the sample corpus."""

import pytest

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import read_table
from tallyhouse.session import materialise, map_concurrently
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_low_quality_text,
    generate_prose,
)
from tests.moving import moved_by_writes

SPAN_REPORT_SCHEMA = "base_sha256 string, spans string"
OUTPUT_SCHEMAS = {
    jobs.suffix_array_dedup: "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    jobs.quality_rules: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, distance double"
    ),
    jobs.substring_dedup: "n_words bigint, n_removed bigint, kept_sha256 string",
    jobs.quality_classifier: "held_out boolean, score double, predicted int",
    jobs.benchmark_decontamination: (
        "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    jobs.ngram_jaccard_join: "class_id bigint, n_links bigint",
    jobs.sequence_packing: (
        "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint,"
        " offset bigint"
    ),
    jobs.cross_entropy_scores: (
        "in_target boolean, n_tokens bigint, target_loss double, background_loss double,"
        " score double"
    ),
    jobs.secret_spans: f"n_assign bigint, n_access bigint, n_hex bigint, {SPAN_REPORT_SCHEMA}",
    jobs.personal_data_spans: (
        f"n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, {SPAN_REPORT_SCHEMA}"
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Create a corpus directory with labels, a benchmark and an empty documents table."""
    path = tmp_path_factory.mktemp("corpus")
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 > 0) AS quality")
    labels.write.parquet(f"{path}/labels.parquet")
    benchmark = spark.createDataFrame(
        [(1, generate_prose(777, 27))], "item_id long, text string"
    )
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def reports(spark, data_dir) -> dict:
    sample_dir = f"{data_dir}/sf0.01"
    results = map_concurrently(
        spark, lambda job: materialise(job(spark, sample_dir)), OUTPUT_SCHEMAS
    )
    return dict(zip(OUTPUT_SCHEMAS, results, strict=True))


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    texts_by_id = {
        i: generate_prose(i, 60 + i) if i % 4 else generate_low_quality_text(i, 60 + i)
        for i in range(200)
    }
    clean_texts = {i: text for i, text in texts_by_id.items() if i % 4}
    texts_by_id |= {300: texts_by_id[101], 301: edited(texts_by_id[199], 0, 1)}
    texts_by_id[302] = f"{generate_prose(302, 90)}\n{generate_prose(777, 27)}"
    # The email address is synthetic test data.
    texts_by_id[303] = f"{generate_prose(303, 90)} someone@example.org"
    docs = documents(spark, [*texts_by_id.items(), *EDGE_CASE_ROWS]).selectExpr(
        "*", "length(text) AS n_chars"
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            {
                row.doc_id: row.text
                for row in docs.collect()
                if row.doc_id in texts_by_id
            }
        )
    dirty_ids_by_stage = [
        sorted(set(output) - set(clean_texts)) for output in stage_outputs
    ]
    assert dirty_ids_by_stage == [[300, 301, 302, 303], [302, 303], [303], [303]]
    assert stage_outputs[-1] == clean_texts | {
        303: f"{generate_prose(303, 90)} [EMAIL]"
    }
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.filter("start = 0").count() == docs.count()


def test_pipeline_handles_empty_corpus(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.collect() == [] and {"doc_id", "ids", "sequence_id"} <= set(
        packed.columns
    )


@pytest.mark.parametrize("job", OUTPUT_SCHEMAS)
def test_job_output_matches_schema_and_covers_all_documents(
    spark, data_dir, reports, job
):
    report = reports[job]
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    assert (
        ", ".join(map(" ".join, report.dtypes))
        == f"doc_id bigint, {OUTPUT_SCHEMAS[job]}"
    )
    assert set(report.select("doc_id").collect()) == set(
        docs.select("doc_id").collect()
    )


@pytest.mark.parametrize(
    ("job", "judged", "verdict", "accuracy"),
    [
        (jobs.quality_rules, "NOT base_failed", "kept", 0.98),
        (jobs.quality_classifier, "held_out", "predicted = 1", 0.97),
        (jobs.cross_entropy_scores, "NOT in_target", "score < 0.5", 0.8),
    ],
)
def test_predictions_meet_accuracy_on_held_out_labels(
    spark, data_dir, reports, job, judged, verdict, accuracy
):
    labelled = reports[job].join(
        read_table(spark, f"{data_dir}/sf0.01", "labels"), "doc_id"
    )
    accuracy_df = labelled.filter(judged).selectExpr(
        f"avg(int(({verdict}) = (quality = 1)))"
    )
    assert accuracy_df.first()[0] >= accuracy


def test_deduplication_broadcast_rows_do_not_exceed_document_count(spark):
    rows = [(i, generate_prose(i, 200)) for i in range(100)] + [
        (100, edited(generate_prose(0, 200), 0, 1))
    ]
    with moved_by_writes() as metrics:
        deduplicated = materialise(
            corpus_pipeline.deduplicate(spark, documents(spark, rows), "")
        )
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(100))
    assert max(metrics.broadcast, default=0) <= len(rows)
