"""Helpers to run a stream once over the available data or replay historical extracts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.schema.table import Table
from tallyhouse.session import make_scratch_path
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.sources.inbox import Inbox
from tallyhouse.storage.stored_table import StoredTable
from tallyhouse.storage.warehouse import Warehouse


def run_available_now(
    stream: DataFrame,
    output_table: StoredTable,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Process all micro-batches available since the output table's checkpoint, then stop."""

    def process_cached_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df)
        finally:
            batch_df.unpersist()

    query = (
        stream.writeStream.foreachBatch(process_cached_batch)
        .option("checkpointLocation", f"{output_table.path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay_extracts(
    extracts: Extracts, tables: list[Table], run_job: Callable[[Inbox, Warehouse], None]
) -> Warehouse:
    """Replay the extracts through a streaming job in delivery order and return its warehouse.

    The job first runs on the full extract, then restarts from its checkpoint to process the
    weekly batches.
    """
    spark = extracts.spark
    inbox = Inbox(spark, make_scratch_path(spark))
    warehouse = Warehouse(spark)
    for batch_filter in (
        f"batch_no <= {FULL_EXTRACT_BATCH}",
        f"batch_no > {FULL_EXTRACT_BATCH}",
    ):
        for table in tables:
            inbox.deliver(table, extracts.versions(table).filter(batch_filter))
        run_job(inbox, warehouse)
    return warehouse
