"""Row-level upsert logic and incremental updates of stored aggregates."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import reject_by_rules
from tallyhouse.schema.table import Table

# A rejected update produces two rows: the rejected row and the stored row it failed to replace.
_OUTCOMES_SQL = """
    CASE WHEN is_staged IS NULL THEN array('kept')
         WHEN stored IS NULL THEN IF(reason IS NULL, array('inserted'), array('rejected'))
         WHEN reason IS NOT NULL THEN array('rejected', 'kept')
         WHEN stored <=> {values} THEN array('unchanged')
         ELSE array('changed') END
"""


def merge_rows(
    staged: DataFrame,
    stored: DataFrame,
    table: Table,
    validate: Callable[[DataFrame], DataFrame],
    preserve: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert with a single join, returning merged and rejected rows with their ``outcome``.

    A new key is 'inserted'. An existing key takes all staged values, including nulls, and is
    marked 'changed' or 'unchanged'. If ``validate`` then assigns a ``reason``, the row is
    'rejected' instead. Stored rows that are not replaced are 'kept'. Staged keys must be unique,
    except in rows that already have a rejection reason.

    ``preserve`` maps columns to the SQL condition under which they retain their stored value.
    Conditions may reference the ``stored`` struct. By default, the table's set-once columns are
    always preserved. Columns of ``stored`` outside the table schema are carried over by key.

    These may include ``last_batch``, the batch that delivered the stored values. If staged rows
    also have it, those from an earlier batch have no effect and all others update ``last_batch``.
    """
    if preserve is None:
        preserve = {field.name: "true" for field in table.fields if field.set_once}
    values = f"struct({', '.join(table.attributes)})"
    incoming = reject_by_rules(staged, {}).withColumn("is_staged", F.lit(True))
    extra_cols = [name for name in stored.columns if name not in table.columns]
    has_last_batch = "last_batch" in extra_cols and "last_batch" in staged.columns
    if has_last_batch:
        incoming = incoming.withColumnRenamed("last_batch", "staged_batch")
        is_stale = "last_batch > staged_batch"
        preserve = {
            name: f"{is_stale} OR {preserve.get(name, 'false')}"
            for name in table.attributes
        }
    existing = stored.selectExpr(
        f"{table.key} AS stored_id", f"{values} AS stored", *extra_cols
    )
    joined = incoming.join(
        existing, F.expr(f"{table.key} = stored_id AND reason IS NULL"), "full"
    )
    if has_last_batch:
        joined = joined.withColumn(
            "last_batch", F.greatest("last_batch", "staged_batch")
        )

    update_exprs = [f"coalesce({table.key}, stored_id) AS {table.key}"]
    final_exprs = [table.key]
    for name in table.attributes:
        use_stored = f"is_staged IS NULL OR (stored IS NOT NULL AND ({preserve.get(name, 'false')}))"
        update_exprs.append(f"IF({use_stored}, stored.{name}, {name}) AS {name}")
        final_exprs.append(f"IF(outcome = 'kept', stored.{name}, {name}) AS {name}")
    merged = (
        validate(
            joined.selectExpr(
                *update_exprs, *extra_cols, "is_staged", "stored", "reason"
            )
        )
        .withColumn("outcome", F.explode(F.expr(_OUTCOMES_SQL.format(values=values))))
        .selectExpr(
            *final_exprs,
            *extra_cols,
            "outcome",
            "IF(outcome = 'kept', NULL, reason) AS reason",
        )
    )
    if not has_last_batch:
        return merged
    # Clear the batch so that a rejected row redelivered later counts as the same reject.
    return merged.withColumn(
        "last_batch", F.expr("IF(outcome = 'rejected', NULL, last_batch)")
    )


def apply_deltas(
    totals: DataFrame, deltas: DataFrame, measures: list[str]
) -> DataFrame:
    """Add signed deltas to totals, grouping by non-measure columns and dropping all-zero groups."""
    group_cols = [name for name in totals.columns if name not in measures]
    return (
        totals.unionByName(deltas.select(*totals.columns))
        .groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .filter(" OR ".join(f"{name} <> 0" for name in measures))
    )
