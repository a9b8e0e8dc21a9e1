"""Row-level validation of declared constraints.

Checks never drop rows. A failed check sets the row's ``reason`` column, unless an earlier check
already has. Rows with a null reason are valid.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import Link, lookup
from tallyhouse.schema.table import Table

# Maps each foreign key column to its parent DataFrame, whose first column is a unique id.
Parents = Mapping[str, DataFrame]


def conform_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select and cast the table's columns in schema order, followed by ``extra_cols``."""
    casts = [
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in table.fields
    ]
    return df.selectExpr(*casts, *extra_cols)


def reject_by_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Set ``reason``, if still null, to the name of the first rule whose SQL condition is true."""
    reasons = ["reason" if "reason" in df.columns else "string(NULL)"]
    reasons += [f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()]
    return df.withColumn("reason", F.expr(f"coalesce({', '.join(reasons)})"))


def build_value_rules(table: Table) -> dict[str, str]:
    """Build SQL conditions for missing, too long and out-of-range values, keyed by rule name."""
    rules = {}
    for field in table.fields:
        if field.required or field.name == table.key:
            rules[f"missing_{field.name}"] = f"{field.name} IS NULL"
        if field.max_length is not None:
            rules[f"too_long_{field.name}"] = (
                f"length({field.name}) > {field.max_length}"
            )
        if field.max_value is not None:
            in_range = f"{field.name} BETWEEN 0 AND {field.max_value}"
            rules[f"out_of_range_{field.name}"] = f"NOT ({in_range})"
    return rules


def reject_orphans(
    df: DataFrame, parents: Parents | None, link: Link | None = None
) -> DataFrame:
    """Reject rows with a non-null foreign key that has no matching parent.

    ``link`` optionally supplies the join strategy for one of the foreign keys.
    """
    if not parents:
        return df
    flag_cols = {column: f"_found_{column}" for column in parents}
    for column, parent in parents.items():
        parent_ids = parent.selectExpr(
            f"{parent.columns[0]} AS {column}", f"true AS {flag_cols[column]}"
        )
        df = lookup(df, parent_ids, link if link and link.key == column else column)
    rules = {
        f"unknown_{column.removesuffix('_id')}": f"{column} IS NOT NULL AND {flag_col} IS NULL"
        for column, flag_col in flag_cols.items()
    }
    return reject_by_rules(df, rules).drop(*flag_cols.values())


def reject_duplicates(df: DataFrame, unique_cols: list[str], order: str) -> DataFrame:
    """Reject valid rows that match an earlier valid row, by ``order``, on any unique column."""
    valid_df = df.filter("reason IS NULL")
    first_seen_cols = {column: f"_first_{column}" for column in unique_cols}
    for column, first_seen in first_seen_cols.items():
        df = lookup(
            df, valid_df.groupBy(column).agg(F.min(order).alias(first_seen)), column
        )
    rules = {
        f"repeated_{column}": f"{order} > {first_seen}"
        for column, first_seen in first_seen_cols.items()
    }
    return reject_by_rules(df, rules).drop(*first_seen_cols.values())
