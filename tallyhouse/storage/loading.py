"""Validated upserts and inserts for loading dimension and fact tables."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    Parents,
    reject_by_rules,
    reject_orphans,
    build_value_rules,
)
from tallyhouse.operators.joins import copartition
from tallyhouse.operators.sieves import is_large, near_ids, with_ids, should_prefilter
from tallyhouse.operators.upsert import merge_rows
from tallyhouse.storage.stored_table import ConstraintViolationError, StoredTable


def upsert(
    target: StoredTable,
    staged_df: DataFrame,
    parents: Parents | None = None,
    *,
    ids: DataFrame | None = None,
    keep: Mapping[str, str] | None = None,
    clear_quarantine: bool = False,
    unreported: Literal["kept", "unchanged"] = "kept",
) -> DataFrame:
    """Insert new ids, update existing ones and quarantine rows that violate a constraint.

    Validation runs on the merged values, so a staged value that an update ignores cannot cause a
    rejection. Rows that already have a ``reason`` stay rejected. See ``merge_rows`` for ``keep``.
    Returns the rows with their ``outcome``. Rows whose outcome equals ``unreported`` are neither
    written nor returned, which by default leaves exactly the staged rows.

    ``ids`` is any cheap-to-compute DataFrame containing the staged ids. It is used before the merge
    to prune the target to the files containing those ids, and then to the matching rows.
    """
    table = target.table
    existing_df = target.read_with_files(folders := target.snapshot().folders)
    if folders and ids is not None:
        # Prefilter false positives get the outcome 'kept', so no join is needed to remove them.
        filter_fn = (
            near_ids
            if unreported == "kept" and should_prefilter(table.key, existing_df)
            else with_ids
        )
        files = target.files_holding(ids, filter_fn)
        existing_df = filter_fn(target.read_with_files(files), ids, table.key)
        if files and is_large(existing_df):
            staged_df, existing_df = copartition(
                staged_df, existing_df, table.key, ids.count()
            )

    def validate(df: DataFrame) -> DataFrame:
        return reject_orphans(reject_by_rules(df, build_value_rules(table)), parents)

    merged_df = merge_rows(staged_df, existing_df, table, validate, keep)
    return target.merge(
        merged_df.filter(F.col("outcome") != unreported), clear_quarantine
    )


def insert(
    target: StoredTable, validated_df: DataFrame, *unique_columns: str
) -> DataFrame:
    """Append valid rows and quarantine rejected ones.

    The entire load fails if a valid row's id, or its value in any of ``unique_columns``, already
    exists in the target.
    """
    if target.snapshot().folders:
        valid_df = validated_df.filter("reason IS NULL")
        existing_df = target.read()
        for column in (target.table.key, *unique_columns):
            if not valid_df.join(existing_df, column, "left_semi").isEmpty():
                raise ConstraintViolationError(
                    f"{target.table.name} already holds some of these {column}s"
                )
    outcome = F.expr("IF(reason IS NULL, 'inserted', 'rejected')")
    return target.merge(validated_df.withColumn("outcome", outcome))
