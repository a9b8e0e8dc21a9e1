"""Run one incremental load per weekly batch and record it in a run log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_amount
from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.modes import SalesLoadResult, load
from tallyhouse.schema.source import ORDER, ORDER_LINE
from tallyhouse.schema.table import TOTAL_TYPE, Field, Table
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.warehouse import Warehouse

RUN_LOG = Table(
    "run_log",
    (
        Field("batch_no", "int"),
        Field("start_date", "date"),
        Field("staged_lines", "bigint"),
        Field("rejected_lines", "bigint"),
        Field("inserted_lines", "bigint"),
        Field("updated_lines", "bigint"),
        Field("fact_lines", "bigint"),
        Field("fact_sales", TOTAL_TYPE),
        Field("fact_profit", TOTAL_TYPE),
    ),
)


def load_pending_batches(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Run the incremental load for every weekly batch not yet in the run log; return the log.

    Each run uses the latest date in the fact table as its watermark, so one accepted future-dated
    order makes subsequent runs skip earlier orders. The log shows this as a jump in ``start_date``.
    """
    run_log = warehouse[RUN_LOG]
    last_logged_batch = run_log.snapshot().progress or FULL_EXTRACT_BATCH
    for batch_no in extracts.batches(ORDER, ORDER_LINE):
        if batch_no > last_logged_batch:
            batch_warehouse = replace(
                warehouse, run=f"batch {batch_no}", rejects_per_run=True
            )
            result = load(extracts.as_of(batch_no), batch_warehouse)
            run_log.append(
                _build_run_log_entry(batch_no, result, warehouse.read(FACT_SALES)),
                progress=batch_no,
            )
    return run_log.read()


def load_weekly_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full extract and then each weekly batch in order; return the run log.

    A run's staged line count is the sum of its rejected, inserted and updated counts. Fact table
    totals are computed after the run.
    """
    extracts = Extracts(spark, folder)
    return load_pending_batches(
        extracts, initialise_warehouse(extracts.as_of(FULL_EXTRACT_BATCH))
    )


def _build_run_log_entry(
    batch_no: int, result: SalesLoadResult, fact_df: DataFrame
) -> DataFrame:
    outcomes = result.outcomes.select("outcome")
    fact_amounts = fact_df.select("sale_price", "profit")
    return outcomes.unionByName(fact_amounts, allowMissingColumns=True).select(
        F.lit(batch_no).alias("batch_no"),
        F.lit(result.start_date).alias("start_date"),
        F.expr("count(outcome) AS staged_lines"),
        F.expr("count_if(outcome = 'rejected') AS rejected_lines"),
        F.expr("count_if(outcome = 'inserted') AS inserted_lines"),
        F.expr("count_if(outcome IN ('changed', 'unchanged')) AS updated_lines"),
        F.expr("count_if(outcome IS NULL) AS fact_lines"),
        sum_amount("sale_price").alias("fact_sales"),
        sum_amount("profit").alias("fact_profit"),
    )
