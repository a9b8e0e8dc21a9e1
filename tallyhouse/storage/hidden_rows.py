"""Deletion vectors that let readers skip superseded rows without rewriting data files.

A row is identified by its id and the ``write`` that stored it. A deletion vector has one entry per
write and page of consecutive ids, and is applied to the table with a broadcast anti join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "stored_write bigint, id_page bigint, id_offsets array<smallint>"

_PAGE_BITS = 12

# Memory limit for a deletion vector, estimated as a fixed overhead per entry plus two bytes per id.
_MAX_BYTES = 32 << 20
_BYTES_PER_ENTRY = 100

# Above this fraction of deleted rows, the read overhead outweighs the savings on rewrites.
_MAX_DELETED_FRACTION = 0.1


def extend_deletion_vector(
    deletion_vector: DataFrame, deleted_df: DataFrame, key: str
) -> DataFrame:
    """Return the deletion vector with additional rows, identified by id and ``stored_file``."""
    write_id_expr = "bigint(regexp_extract(stored_file, '^write=([0-9]+)', 1))"
    entries_df = deletion_vector.union(
        deleted_df.selectExpr(
            write_id_expr, _build_page_expr(key), f"array({_build_offset_expr(key)})"
        )
    )
    offsets = F.expr("array_sort(flatten(collect_list(id_offsets))) AS id_offsets")
    return entries_df.groupBy("stored_write", "id_page").agg(offsets)


def is_within_size_limits(deletion_vector: DataFrame, total_rows: int) -> bool:
    """Return whether the deletion vector is within the broadcast size and deleted fraction limits."""
    num_entries, num_ids = deletion_vector.selectExpr(
        "count(*)", "coalesce(sum(size(id_offsets)), 0)"
    ).first()
    return (
        num_entries * _BYTES_PER_ENTRY + 2 * num_ids <= _MAX_BYTES
        and num_ids <= _MAX_DELETED_FRACTION * total_rows
    )


def build_deletion_condition(key: str) -> str:
    """Build the SQL join condition that matches a stored row to its deletion vector entry."""
    return (
        f"write = stored_write AND {_build_page_expr(key)} = id_page"
        f" AND array_contains(id_offsets, {_build_offset_expr(key)})"
    )


def _build_page_expr(key: str) -> str:
    return f"shiftright(bigint({key}), {_PAGE_BITS})"


def _build_offset_expr(key: str) -> str:
    return f"smallint({key} & {(1 << _PAGE_BITS) - 1})"
