"""Append-only journals of streamed changes, and totals maintained incrementally from them."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.upsert import apply_deltas
from tallyhouse.operators.versions import to_signed_deltas, with_validity
from tallyhouse.schema.source import ORDER_LINE
from tallyhouse.schema.table import ID_TYPE, MONEY_TYPE, Field, Table
from tallyhouse.storage.stored_table import StoredTable
from tallyhouse.streaming.arrivals import partition_by_id_range


def build_journal_table(name: str, *group_fields: Field) -> Table:
    """Define a journal of line prices by group, where ``sign`` 1 adds a price and -1 retracts it."""
    entry_fields = (
        Field("batch_no", "int"),
        Field("sign", "int"),
        Field("sale_price", MONEY_TYPE),
    )
    fields = (Field(ORDER_LINE.key, ID_TYPE), *entry_fields, *group_fields)
    return Table(name, fields, partitions=(partition_by_id_range(ORDER_LINE.key),))


def build_journal_entries(versions_df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Build entries for line versions newer than the journal's, each retracting its predecessor.

    ``versions_df`` must be deduplicated, with a null ``sale_price`` for versions that do not
    contribute to the totals.
    """
    columns = journal_df.drop("sign").columns
    latest_journaled_batch = F.expr("max(IF(booked, batch_no, NULL))").over(
        Window.partitionBy(ORDER_LINE.key)
    )
    history_df = (
        versions_df.selectExpr(*columns, "false AS booked")
        .union(journal_df.filter("sign > 0").selectExpr(*columns, "true AS booked"))
        .withColumn("newest", latest_journaled_batch)
        .filter("IF(booked, batch_no = newest, newest IS NULL OR batch_no > newest)")
    )
    return to_signed_deltas(with_validity(history_df, ORDER_LINE.key)).filter(
        "sign < 0 OR NOT booked"
    )


def apply_journal_to_totals(
    totals: StoredTable,
    journal: StoredTable,
    compute_deltas: Callable[[DataFrame], DataFrame],
    measures: list[str],
) -> None:
    """Update the totals with deltas from the journal rows appended since the last update.

    Each totals commit records the last journal commit it includes, so no row is double-counted or
    skipped, wherever a run fails. Commits that replace folders are compactions and are ignored.
    """
    applied_version = totals.snapshot().progress or 0
    latest_version = journal.snapshot().number
    new_folders = []
    for before, after in pairwise(
        set(journal.snapshot(n).folders)
        for n in range(applied_version, latest_version + 1)
    ):
        if before <= after:
            new_folders += sorted(after - before)
    if new_folders:
        updated_df = apply_deltas(
            totals.read(), compute_deltas(journal.read(new_folders)), measures
        )
        totals.overwrite(updated_df, progress=latest_version)
