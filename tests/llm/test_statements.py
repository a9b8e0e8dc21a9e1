"""Compare jobs with their reference SQL in DuckDB, on the sample corpus and edge-case texts."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.statements import get_job_statement
from tallyhouse.session import map_concurrently
from tests.comparing import assert_results_equal
from tests.llm.corpora import generate_overlapping_rows, generate_prose

JOBS_WITH_SQL = (
    jobs.suffix_array_dedup,
    jobs.substring_dedup,
    jobs.benchmark_decontamination,
    jobs.ngram_jaccard_join,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{request.getfixturevalue('data_dir')}/sf0.001"
    path = tmp_path_factory.mktemp("corpus")
    texts = [text for _, text in generate_overlapping_rows(seed=3)]
    benchmark_texts = [
        generate_prose(1, 30),
        generate_prose(1, 12).upper(),
        "ONE!",
        "ab ab",
        "ΟΔΟΣ",
        "?!",
        "",
        None,
    ]
    documents = pa.table({"doc_id": range(-5, len(texts) - 5), "text": texts})
    benchmark = pa.table(
        {"item_id": range(9, len(benchmark_texts) + 9), "text": benchmark_texts}
    )
    pq.write_table(documents, path / "documents.parquet")
    pq.write_table(benchmark, path / "benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder) -> dict:
    tables = map_concurrently(
        spark, lambda job: job(spark, folder).toArrow(), JOBS_WITH_SQL
    )
    return dict(zip(JOBS_WITH_SQL, tables, strict=True))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(folder, results, job):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        assert_results_equal(results[job], pa.table(conn.sql(get_job_statement(job))))
