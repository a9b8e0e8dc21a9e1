"""Operators on versioned rows: a key, its attributes and the ``batch_no`` that delivered them.

Rows with the same key and batch are duplicates. Every operator here first deduplicates them
with a partial aggregation before the shuffle, so even a heavily duplicated row costs only one
row per task. The number of remaining rows per key is bounded by the number of batches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import Link, lookup
from tallyhouse.operators.sieves import Sieve, should_prefilter

Selection = Callable[[DataFrame], DataFrame]


def latest(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each key, without ``batch_no``."""
    return versions.groupBy(key).agg(*_aggregate_attributes(versions, key, "max_by"))


def with_last_batch(versions: DataFrame) -> DataFrame:
    """Copy ``batch_no`` to a ``last_batch`` attribute so that ``latest`` retains it."""
    return versions.withColumn("last_batch", F.col("batch_no"))


def get_earliest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the earliest version of each key, with its ``batch_no``."""
    first_batch = F.min("batch_no").alias("batch_no")
    return versions.groupBy(key).agg(
        *_aggregate_attributes(versions, key, "min_by"), first_batch
    )


def get_latest_matching(
    versions: DataFrame, key: str, selection: Selection
) -> DataFrame:
    """Return the equivalent of ``selection(latest(versions))`` for a row-wise selection.

    The selection is pushed down to the scan. Apart from matching rows, only the key and batch of
    versions that could supersede them are shuffled. That excludes the first batch, which is the
    bulk of the table and cannot supersede anything.
    """
    first_batch = versions.agg(F.min("batch_no")).scalar()
    later_keys = versions.filter(F.col("batch_no") > first_batch).selectExpr(
        key, "batch_no AS rival"
    )
    superseded = F.expr("coalesce(max(rival) > max(batch_no), max(batch_no) IS NULL)")
    selected = selection(versions)
    return (
        selected.unionByName(later_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            *_aggregate_attributes(selected, key, "max_by"),
            superseded.alias("superseded"),
        )
        .filter("NOT superseded")
        .drop("superseded")
    )


def get_latest_low_shuffle(
    versions: DataFrame, key: str, selection: Selection | None = None
) -> DataFrame:
    """Compute ``latest``, or ``get_latest_matching`` given a selection, on a direct table scan.

    A large table is scanned several times so that keys occurring only once avoid the shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_matching(df, key, selection) if selection else latest(df, key)

    if not should_prefilter(key, versions):
        return deduplicate(versions)
    id_filter = build_duplicate_id_filter(versions, key)
    unique = id_filter.passed(versions, key)
    candidates = id_filter.caught(versions, key)
    return deduplicate(candidates).unionByName(
        (selection(unique) if selection else unique).drop("batch_no")
    )


def build_duplicate_id_filter(versions: DataFrame, key: str) -> Sieve:
    """Build a filter that passes a row only if its batch is non-null and its key is unique."""
    return Sieve.of_repeated(versions.union(versions.filter("batch_no IS NULL")), key)


def get_current_and_previous(versions: DataFrame, key: str, batch_no: int) -> DataFrame:
    """Return each key's latest version, plus its values as of ``batch_no`` prefixed ``old_``."""
    as_of_batch = f"IF(batch_no <= {batch_no}, batch_no, NULL)"
    previous_cols = [
        F.expr(f"max_by({name}, {as_of_batch}) AS old_{name}")
        for name in _attribute_columns(versions, key)
    ]
    return versions.groupBy(key).agg(
        *_aggregate_attributes(versions, key, "max_by"), *previous_cols
    )


def get_changed_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return each key's first version and every version that differs from its predecessor.

    The ``previous`` struct holds the predecessor's attributes and is null for the first version.
    """
    values = F.struct(*_attribute_columns(versions, key))
    window = Window.partitionBy(key).orderBy("batch_no")
    return (
        versions.distinct()
        .withColumn("previous", F.lag(values).over(window))
        .filter(~values.eqNullSafe(F.col("previous")))
    )


def with_validity(versions: DataFrame, key: str) -> DataFrame:
    """Replace ``batch_no`` with a validity range. The input must already be deduplicated.

    ``to_batch`` is exclusive, and null for the latest version.
    """
    window = Window.partitionBy(key).orderBy("from_batch")
    return versions.withColumnRenamed("batch_no", "from_batch").withColumn(
        "to_batch", F.lead("from_batch").over(window)
    )


def temporal_join(df: DataFrame, parent: DataFrame, key: str | Link) -> DataFrame:
    """Join rows to a versioned parent, where both sides have validity ranges.

    Each row is split into one row per overlapping parent version, valid for the intersection.
    """
    renames = {"from_batch": "parent_from", "to_batch": "parent_to"}
    overlap = {
        "from_batch": F.greatest("from_batch", "parent_from"),
        "to_batch": F.least("to_batch", "parent_to"),
    }
    return (
        lookup(df, parent.withColumnsRenamed(renames), key)
        .withColumns(overlap)
        .filter("coalesce(from_batch < to_batch, true)")
        .drop(*renames.values())
    )


def to_signed_deltas(periods: DataFrame) -> DataFrame:
    """Emit a row with ``sign`` 1 at the start of each validity range and -1 at its end, if any."""
    stack_expr = "stack(2, from_batch, 1, to_batch, -1) AS (batch_no, sign)"
    return periods.selectExpr("*", stack_expr).filter("batch_no IS NOT NULL")


def _attribute_columns(versions: DataFrame, key: str) -> list[str]:
    return [name for name in versions.columns if name not in (key, "batch_no")]


def _aggregate_attributes(versions: DataFrame, key: str, agg_func: str) -> list[Column]:
    """Build one aggregate per attribute so that unused columns are pruned from the scan."""
    return [
        F.expr(f"{agg_func}({name}, batch_no) AS {name}")
        for name in _attribute_columns(versions, key)
    ]
