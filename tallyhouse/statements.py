"""Reference SQL queries for validating job results with DuckDB.

Each package has one ``sql/<job>.sql`` file per job. A query reads the extracts by table name and
may use the shared CTEs in ``tallyhouse/sql``. CTEs templated with ``{state}`` are rendered twice:
``old_`` for the snapshot after the full extract and ``now_`` for the snapshot after all batches.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from tallyhouse.schema.source import SOURCE_TABLES
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH

_SNAPSHOT_FILTERS = {"old": f"batch_no <= {FULL_EXTRACT_BATCH}", "now": "true"}


def get_job_sql(job: Callable) -> str | None:
    """Return a job's self-contained reference query, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    sql_file = _get_sql_file(package, job.__name__)
    return prepend_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    ctes = [_read_cte("loaded_days")]
    for state, batch_filter in _SNAPSHOT_FILTERS.items():
        ctes += [
            f"{state}_{table.name} AS (SELECT * EXCLUDE (batch_no)"
            f" FROM {table.name} WHERE {batch_filter}"
            f" QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY batch_no DESC) = 1)"
            for table in SOURCE_TABLES
        ]
    for name in ("sales", "first_load"):
        ctes += [_read_cte(name).format(state=state) for state in _SNAPSHOT_FILTERS]
    ctes.append(_read_cte("second_load"))
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def _read_cte(name: str) -> str:
    return _get_sql_file(__package__, name).read_text("utf-8").strip()


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"
