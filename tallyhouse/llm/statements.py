"""Reference SQL queries for validating corpus job results with DuckDB.

Queries read the ``documents`` table, whose ids must be unique, and the ``benchmark`` table. They
compare strings directly, without hashes, sketches or filters, so they only suit small corpora.
"""

from collections.abc import Callable
from importlib.resources import files


def get_job_statement(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if its result depends on a fitted model or randomness."""
    sql_file = files(__package__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
