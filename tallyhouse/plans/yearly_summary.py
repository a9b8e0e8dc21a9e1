"""Incrementally maintain a summary table of yearly sales per market from per-batch deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, matching, union_all
from tallyhouse.operators.upsert import apply_deltas
from tallyhouse.operators.versions import to_signed_deltas, temporal_join, with_validity
from tallyhouse.sales import MARKET_KEYS, build_calendar_predicate
from tallyhouse.schema.source import ORDER, ORDER_LINE, REGION, SALES_REGION
from tallyhouse.schema.table import ID_TYPE, TOTAL_TYPE, Field, Table
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import Warehouse

YEARLY_SALES = Table(
    "yearly_sales",
    (
        Field("calendar_year", "int"),
        Field("country_id", ID_TYPE),
        Field("segment_id", ID_TYPE),
        Field("line_count", "bigint"),
        Field("total_sales", TOTAL_TYPE),
    ),
)
GROUP_COLUMNS = ["calendar_year", *MARKET_KEYS]
MEASURES = ["line_count", "total_sales"]


def update_summary(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Apply pending batches to the summary, one commit each, and return each batch's changes.

    Each commit records the last batch applied, which makes reruns idempotent.
    """
    summary = warehouse[YEARLY_SALES]
    deltas = materialise(
        compute_batch_deltas(extracts, after=summary.snapshot().progress)
    )
    snapshots = [summary.read([]).withColumn("batch_no", F.lit(None))]
    for (batch_no,) in sorted(deltas.select("batch_no").distinct().collect()):
        batch_deltas = deltas.filter(F.col("batch_no") == batch_no)
        summary.overwrite(
            apply_deltas(summary.read(), batch_deltas, MEASURES), progress=batch_no
        )
        snapshots.append(summary.read().withColumn("batch_no", F.lit(batch_no)))
    sales_deltas = deltas.selectExpr(
        "batch_no", *GROUP_COLUMNS, "total_sales AS sales_difference"
    )
    report = lookup(
        sales_deltas, union_all(snapshots), "batch_no", *GROUP_COLUMNS, null_safe=True
    )
    return report.fillna(0, MEASURES).select(
        "batch_no", *GROUP_COLUMNS, *MEASURES, "sales_difference"
    )


def compute_batch_deltas(extracts: Extracts, after: int | None = None) -> DataFrame:
    """Compute line count and sales deltas per group for each batch later than ``after``.

    All batches are processed in one pass: a line counts towards a group while the validity ranges
    of its own version and of its order, sales region and region versions overlap.
    """
    orders = _get_order_validity_ranges(extracts)
    lines = extracts.versions(ORDER_LINE)
    if after is not None:
        lines = _get_affected_lines(lines, orders, after)
    lines = lines.select(ORDER_LINE.key, ORDER.key, "sale_price", "batch_no").distinct()
    priced_lines = with_validity(lines, ORDER_LINE.key).filter("sale_price IS NOT NULL")
    lines_with_orders = temporal_join(
        priced_lines, orders, extracts.link(ORDER_LINE, ORDER)
    )
    return (
        sales_changes(
            to_signed_deltas(lines_with_orders.filter("calendar_year IS NOT NULL"))
        )
        .filter("true" if after is None else f"batch_no > {after}")
        .groupBy("batch_no", *GROUP_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in MEASURES])
        .filter("line_count <> 0 OR total_sales <> 0")
    )


def sales_changes(bookings: DataFrame) -> DataFrame:
    """Convert priced lines with a ``sign`` column into deltas for the summary's measures."""
    return bookings.filter("sale_price IS NOT NULL").selectExpr(
        "*",
        "sign AS line_count",
        "IF(sign > 0, sale_price, -sale_price) AS total_sales",
    )


def maintain_yearly_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the yearly summary table and return each batch's changes.

    Returns one row per batch and changed group, with the group's totals after that batch (0 if
    the group became empty).
    """
    return update_summary(Extracts(spark, folder), Warehouse(spark, output))


def _get_order_validity_ranges(extracts: Extracts) -> DataFrame:
    """Return batch validity ranges, with year and market, for orders dated within the calendar."""
    market_ranges = temporal_join(
        _get_parent_validity_ranges(extracts, SALES_REGION, REGION.key),
        _get_parent_validity_ranges(extracts, REGION, *MARKET_KEYS),
        REGION.key,
    )
    versions = extracts.versions(ORDER).selectExpr(
        ORDER.key,
        SALES_REGION.key,
        f"IF({build_calendar_predicate()}, year(sales_order_date), NULL) AS calendar_year",
        "batch_no",
    )
    orders = with_validity(versions.distinct(), ORDER.key).filter(
        "calendar_year IS NOT NULL"
    )
    return temporal_join(orders, market_ranges, extracts.link(ORDER, SALES_REGION))


def _get_parent_validity_ranges(
    extracts: Extracts, table: Table, *columns: str
) -> DataFrame:
    """Return a parent's validity ranges, with a null placeholder before each key's first version."""
    versions = extracts.versions(table).select(table.key, *columns, "batch_no")
    padded_versions = versions.unionByName(
        versions.select(table.key), allowMissingColumns=True
    )
    return with_validity(padded_versions.distinct(), table.key)


def _get_affected_lines(lines: DataFrame, orders: DataFrame, after: int) -> DataFrame:
    """Return all versions of lines that arrived, or whose order changed, after the given batch."""
    changed_orders = orders.filter(f"greatest(from_batch, to_batch) > {after}")
    affected_lines = lines.filter(f"batch_no > {after}").union(
        matching(lines, changed_orders, ORDER.key)
    )
    return matching(
        lines, affected_lines.select(ORDER_LINE.key).distinct(), ORDER_LINE.key
    )
