"""Reconstruct change history from the extracts, since upserts overwrite it in the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import subtract_amounts
from tallyhouse.operators.versions import get_changed_versions, with_validity
from tallyhouse.schema.source import ORDER_LINE, SALES_PERSON
from tallyhouse.schema.table import Field, Table
from tallyhouse.schema.warehouse import STAGE_SALES_PERSON
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import Warehouse

SALES_PERSON_HISTORY = Table(
    "sales_person_history",
    (
        *STAGE_SALES_PERSON.fields,
        Field("version_no", "int"),
        Field("from_batch", "int"),
        Field("to_batch", "int"),
        Field("is_current", "boolean"),
    ),
)


def sales_person_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store salesperson history as an SCD Type 2 table with batch validity ranges.

    A row redelivered unchanged creates no new version, but reverting to earlier values does.
    ``to_batch`` is exclusive, and null for the current version.
    """
    key = SALES_PERSON.key
    changes = get_changed_versions(Extracts(spark, folder).versions(SALES_PERSON), key)
    versions = with_validity(changes, key).withColumns(
        {
            "version_no": F.row_number().over(
                Window.partitionBy(key).orderBy("from_batch")
            ),
            "is_current": F.isnull("to_batch"),
        }
    )
    return Warehouse(spark, output).store(SALES_PERSON_HISTORY, versions)


def order_line_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return a CDC feed of order line inserts and updates, with changed columns and sales deltas.

    Rows redelivered unchanged are omitted, so downstream systems see only actual changes. A
    line's deltas sum to its current price.
    """
    changes = get_changed_versions(
        Extracts(spark, folder).versions(ORDER_LINE), ORDER_LINE.key
    )
    diff_exprs = [
        f"IF({name} <=> previous.{name}, NULL, '{name}')"
        for name in ORDER_LINE.attributes
    ]
    is_update = F.isnotnull("previous")
    return changes.select(
        ORDER_LINE.key,
        "batch_no",
        F.when(is_update, "update").otherwise("insert").alias("change_type"),
        F.when(is_update, F.concat_ws(",", *map(F.expr, diff_exprs))).alias(
            "changed_columns"
        ),
        subtract_amounts("sale_price", "previous.sale_price").alias("sales_difference"),
    )
