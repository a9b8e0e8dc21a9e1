"""Audits that measure and explain drift between the loaded sales and the source."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import subtract_amounts, sum_amount
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sieves import should_prefilter
from tallyhouse.operators.versions import (
    build_duplicate_id_filter,
    get_current_and_previous,
)
from tallyhouse.plans.loads import load_incremental
from tallyhouse.sales import (
    CALENDAR_START_DATE,
    MARKET_KEYS,
    get_all_orders,
    get_calendar_orders,
    join_lines_to_orders,
    with_market,
)
from tallyhouse.schema.source import ORDER, ORDER_LINE
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts

_RECONCILED_COLUMNS = ("sales_order_date", "product_id", "units_sold", "sale_price")
_TRACKED_COLUMNS = (
    "sales_order_date",
    "product_id",
    "promotion_id",
    "units_sold",
    "sale_price",
)


def reconcile(fact_df: DataFrame, source: Extracts) -> DataFrame:
    """Compute yearly fact and source control totals; count missing, extra and differing lines."""
    orders = get_all_orders(source).filter(
        F.col("sales_order_date") >= CALENDAR_START_DATE
    )
    source_df = join_lines_to_orders(source.snapshot(ORDER_LINE), orders, source)

    def select_for_comparison(df: DataFrame, alias: str) -> DataFrame:
        year = F.year("sales_order_date").alias("calendar_year")
        return df.select(
            ORDER_LINE.key, year, F.struct(*_RECONCILED_COLUMNS).alias(alias)
        )

    return (
        select_for_comparison(source_df, "source")
        .join(
            select_for_comparison(fact_df, "fact"),
            [ORDER_LINE.key, "calendar_year"],
            "full",
        )
        .groupBy("calendar_year")
        .agg(
            F.count("source").alias("source_lines"),
            F.count("fact").alias("fact_lines"),
            sum_amount("source.sale_price").alias("source_sales"),
            sum_amount("fact.sale_price").alias("fact_sales"),
            F.expr("count_if(fact IS NULL) AS missing_lines"),
            F.expr("count_if(source IS NULL) AS extra_lines"),
            F.expr("count_if(source <> fact) AS differing_lines"),
        )
    )


def reconcile_fact_to_source(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the sales fact table with the source after an initial and an incremental load.

    A line that the source has since moved to another year counts as missing in the new year and
    as extra in the old.
    """
    return reconcile(load_incremental(spark, folder), Extracts(spark, folder))


def missed_sales_audit(
    spark: SparkSession, folder: str, loaded_batch: int = FULL_EXTRACT_BATCH
) -> DataFrame:
    """Find late-arriving and edited sales dated before the watermark, which weekly loads miss.

    Assumes the warehouse holds the sales as of ``loaded_batch``; the watermark is their latest
    order date. A sale is 'late' if it was absent or not yet a valid sale at that batch, and
    'edited' if its date, product, promotion, units or price has changed since.
    """
    was_sale = "old_sale_price IS NOT NULL AND old_sales_order_date IS NOT NULL"
    is_sale = "sale_price IS NOT NULL AND sales_order_date IS NOT NULL"
    is_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in _TRACKED_COLUMNS)
    change = F.struct(
        ORDER_LINE.key,
        "sales_order_date",
        F.expr("IF(loaded_price IS NULL, 'late', 'edited') AS kind"),
        subtract_amounts("sale_price", "loaded_price").alias("sales_difference"),
    )
    # Group all unchanged lines into one row, so one pass yields the changes and the watermark.
    changes = materialise(
        _get_old_and_current_lines(Extracts(spark, folder), loaded_batch)
        .withColumn("loaded_price", F.expr(f"IF({was_sale}, old_sale_price, NULL)"))
        .groupBy(
            F.when(F.expr(f"{is_sale} AND NOT ({is_unchanged})"), change).alias(
                "change"
            )
        )
        .agg(
            F.expr(
                f"max(old_sales_order_date) FILTER (WHERE {was_sale}) AS loaded_date"
            )
        )
    )
    watermark = changes.agg(
        F.coalesce(F.max("loaded_date"), F.lit(CALENDAR_START_DATE))
    ).scalar()
    return changes.select("change.*").filter(F.col("sales_order_date") < watermark)


def stale_market_audit(
    spark: SparkSession, folder: str, loaded_batch: int = FULL_EXTRACT_BATCH
) -> DataFrame:
    """Report sales whose market changed after loading, since upserts retain the old market.

    Sales are aggregated by year, old market and new market. The change may originate in the line,
    its order, the sales region or the region.
    """
    old_market_keys = [f"old_{name}" for name in MARKET_KEYS]
    return (
        _get_old_and_current_lines(Extracts(spark, folder), loaded_batch, market=True)
        .dropna(
            subset=[
                "sale_price",
                "sales_order_date",
                "old_sale_price",
                "old_sales_order_date",
            ]
        )
        .filter(
            " OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in MARKET_KEYS)
        )
        .groupBy(
            "calendar_year",
            *old_market_keys,
            *[F.col(n).alias(f"new_{n}") for n in MARKET_KEYS],
        )
        .agg(F.count("*").alias("line_count"), F.sum("sale_price").alias("total_sales"))
    )


def _get_old_and_current_lines(
    source: Extracts, batch_no: int, market: bool = False
) -> DataFrame:
    """Join lines to calendar orders, both current and as of ``batch_no`` (prefixed ``old_``).

    A single-version line has the same order key in both states, so with prefiltering it is
    shuffled only once, for the join to that order.
    """

    def get_orders(extracts: Extracts) -> DataFrame:
        return (
            with_market(get_calendar_orders(extracts), extracts)
            if market
            else get_calendar_orders(extracts)
        )

    old_orders = get_orders(source.as_of(batch_no))
    old_orders = old_orders.toDF(*[f"old_{name}" for name in old_orders.columns])
    new_orders = get_orders(source)
    old_key = f"old_{ORDER.key}"
    versions = source.versions(ORDER_LINE)
    join_plan = source.link(ORDER_LINE, ORDER)

    def join_old_and_new_orders(df: DataFrame) -> DataFrame:
        lines = get_current_and_previous(df, ORDER_LINE.key, batch_no)
        return lookup(
            lookup(lines, old_orders, replace(join_plan, key=old_key)),
            new_orders,
            join_plan,
        )

    if not should_prefilter(ORDER_LINE.key, versions):
        return join_old_and_new_orders(versions)
    duplicate_filter = build_duplicate_id_filter(versions, ORDER_LINE.key)
    joined_orders = new_orders.join(
        old_orders.withColumnRenamed(old_key, ORDER.key), ORDER.key, "full"
    )
    column_mapping = {name: name for name in old_orders.columns}
    column_mapping |= {f"old_{name}": name for name in ORDER_LINE.attributes}
    old_columns = {
        old_name: F.when(F.col("batch_no") <= batch_no, F.col(name))
        for old_name, name in column_mapping.items()
    }
    single_version_lines = lookup(
        duplicate_filter.passed(versions, ORDER_LINE.key), joined_orders, join_plan
    ).withColumns(old_columns)
    remaining_lines = join_old_and_new_orders(
        duplicate_filter.caught(versions, ORDER_LINE.key)
    )
    return remaining_lines.unionByName(single_version_lines.drop("batch_no"))
