"""Verify failure recovery by interrupting a load mid-write and rerunning it.

A restart needs no special mode, because the start date and the existing rows both come from the
fact table's last commit. Run this check to confirm that on a new cluster or file system.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sieves import Sieve, should_prefilter
from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.modes import load
from tallyhouse.schema.table import Table
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.warehouse import Warehouse


class SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


def stop_in_sales_write(table: Table) -> None:
    """Fail a load after it writes the staged sales but before it rewrites the existing ones."""
    if table == FACT_SALES:
        raise SimulatedFailure


def compute_daily_control_totals(fact_df: DataFrame) -> DataFrame:
    """Compute daily row count, distinct lines, sales and profit to detect lost or duplicate lines.

    When prefiltering applies, only potentially duplicate IDs are shuffled for the distinct count.
    """
    key = FACT_SALES.key
    lines = fact_df.withColumn("sole_id", F.lit(None))
    if should_prefilter(key, fact_df):
        duplicate_filter = Sieve.of_repeated(fact_df, key)
        unique_lines = duplicate_filter.passed(fact_df, key).withColumnRenamed(
            key, "sole_id"
        )
        lines = duplicate_filter.caught(fact_df, key).unionByName(
            unique_lines, allowMissingColumns=True
        )
    return lines.groupBy("sales_order_date").agg(
        F.count("*").alias("line_count"),
        (F.count_distinct(key) + F.count("sole_id")).alias("distinct_lines"),
        F.sum("sale_price").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )


def load_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt an incremental load mid-write, rerun it and return the daily control totals."""
    extracts = Extracts(spark, folder)
    root = initialise_warehouse(extracts.as_of(FULL_EXTRACT_BATCH)).root
    with suppress(SimulatedFailure):
        load(extracts, Warehouse(spark, root, after_write=stop_in_sales_write))
    reopened_warehouse = Warehouse(spark, root)
    load(extracts, reopened_warehouse)
    return compute_daily_control_totals(reopened_warehouse.read(FACT_SALES))
