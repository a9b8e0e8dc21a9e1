"""Load the date dimension from a calendar file, and generate the file for missing years."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_attributes
from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.sales import CALENDAR_END_DATE
from tallyhouse.schema.warehouse import DIM_DATE
from tallyhouse.session import make_scratch_path
from tallyhouse.sources import Source
from tallyhouse.sources.calendar_file import read_calendar_file, write_calendar_file
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.loading import insert
from tallyhouse.storage.warehouse import Warehouse


def load_calendar(warehouse: Warehouse, calendar_file: str) -> None:
    """Append a calendar file's valid days to the date dimension; fail if any is already loaded."""
    insert(
        warehouse[DIM_DATE],
        read_calendar_file(warehouse.spark, calendar_file),
        "full_date",
    )


def generate_calendar_days(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Generate date dimension rows from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1)
    days = offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    return conform_to_schema(days.withColumns(calendar_attributes("day")), DIM_DATE)


def generate_calendar_extension(source: Source) -> DataFrame:
    """Generate days after the reporting period through the latest order year (minimum one year)."""
    start_date = CALENDAR_END_DATE + timedelta(days=1)
    orders = source.orders_since(start_date)
    last_year = (
        orders.agg(F.year(F.max("sales_order_date"))).first()[0] or start_date.year
    )
    return generate_calendar_days(
        orders.sparkSession, start_date, date(last_year, 12, 31)
    )


def append_new_days(warehouse: Warehouse, days: DataFrame) -> None:
    """Append the days whose key and date are both absent from the date dimension."""
    for column in (DIM_DATE.key, "full_date"):
        days = days.join(warehouse.read(DIM_DATE), column, "left_anti")
    insert(
        warehouse[DIM_DATE],
        days.selectExpr("*", "'' AS line_text", "string(NULL) AS reason"),
    )


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source calendar file into a new date dimension.

    Malformed and duplicate lines are quarantined. Returns the dimension.
    """
    warehouse = Warehouse(spark)
    load_calendar(warehouse, Extracts(spark, folder).calendar_file())
    return warehouse.read(DIM_DATE)


def extend_calendar(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a calendar file that extends the calendar through the year of the latest order.

    Sales dated beyond the date dimension are rejected until this file is loaded. It covers at
    least one year and overwrites any existing file at ``output``.
    """
    days = generate_calendar_extension(Extracts(spark, folder))
    write_calendar_file(days, output or f"{make_scratch_path(spark)}/calendar.csv")
    return days
