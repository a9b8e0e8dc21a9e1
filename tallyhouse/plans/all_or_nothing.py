"""Load order lines in all-or-nothing batches: one invalid line rejects its entire batch."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_amount
from tallyhouse.operators.versions import with_last_batch
from tallyhouse.plans.enrichment import validate_order_lines
from tallyhouse.sales import CALENDAR_START_DATE
from tallyhouse.schema.source import ORDER_LINE
from tallyhouse.schema.table import TOTAL_TYPE
from tallyhouse.schema.warehouse import FACT_SALES
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.loading import upsert
from tallyhouse.storage.stored_table import StoredTable
from tallyhouse.storage.warehouse import Warehouse

_REPORT_SCHEMA = (
    "batch_no int, staged_lines bigint, bad_lines bigint, applied boolean,"
    f" fact_lines bigint, fact_sales {TOTAL_TYPE}"
)


def load_whole_batches(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Upsert the fully valid batches in order and return a report covering every batch.

    Batches are validated independently, so all are checked in one pass before loading. Invalid
    lines from rejected batches go to the fact table's quarantine, labelled by batch.
    """
    fact = warehouse[FACT_SALES]
    staged = (
        validate_order_lines(extracts.versions(ORDER_LINE).distinct(), extracts)
        .filter(F.col("sales_order_date") >= CALENDAR_START_DATE)
        .select(*FACT_SALES.columns, "reason", "batch_no")
    )
    counts = _quarantine_violations(staged, fact)
    valid_batches = [
        batch_no for batch_no, (_, num_invalid) in counts.items() if not num_invalid
    ]
    accepted = materialise(
        staged.filter(F.col("batch_no").isin(valid_batches)), "batch_no"
    )

    report = []
    totals = _compute_fact_totals(fact.read())
    for batch_no in extracts.batches(ORDER_LINE):
        if batch_no in valid_batches:
            batch = accepted.filter(F.col("batch_no") == batch_no)
            upsert(fact, with_last_batch(batch), ids=batch)
            totals = _compute_fact_totals(fact.read())
        num_lines, num_invalid = counts.get(batch_no, (0, 0))
        report.append((batch_no, num_lines, num_invalid, not num_invalid, *totals))
    return warehouse.spark.createDataFrame(report, _REPORT_SCHEMA)


def load_sales_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Load fully valid batches of order lines into a new sales fact table and reject the rest.

    Returns each batch's staged and invalid line counts, applied flag and post-load fact totals.
    """
    return load_whole_batches(Extracts(spark, folder), Warehouse(spark))


def _quarantine_violations(
    staged: DataFrame, fact: StoredTable
) -> dict[int, tuple[int, int]]:
    """Quarantine invalid lines and return the total and invalid line counts per batch.

    Valid lines are aggregated to one row per batch, so one pass does both without storing them.
    """
    violation = F.when(F.isnotnull("reason"), F.struct(*FACT_SALES.columns, "reason"))
    grouped = materialise(
        staged.groupBy("batch_no", violation.alias("violation")).count()
    )
    fact.set_aside(
        grouped.dropna().selectExpr("violation.*", "concat('batch ', batch_no) AS run")
    )
    counts = grouped.groupBy("batch_no").agg(F.sum("count"), F.count("violation"))
    return {
        batch_no: (num_lines, num_invalid)
        for batch_no, num_lines, num_invalid in counts.collect()
    }


def _compute_fact_totals(fact: DataFrame) -> tuple[int, Decimal]:
    return tuple(fact.agg(F.count("*"), sum_amount("sale_price")).first())
