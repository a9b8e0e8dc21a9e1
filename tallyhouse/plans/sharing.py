"""Publish the warehouse as permanent SQL views for consumers that do not have this package.

Each table's view reads the latest commit file at query time and returns rows from the data files
listed there. Views therefore reflect every load, exclude rejected and superseded rows, and copy
no data.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.loads import initialise_warehouse
from tallyhouse.plans.modes import load
from tallyhouse.plans.staging import REBUILD_START_DATE
from tallyhouse.schema.table import TOTAL_TYPE
from tallyhouse.schema.warehouse import (
    AMOUNT_COLUMNS,
    DIMENSIONS,
    FACT_KPI,
    FACT_SALES,
    FACTS,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.files import Folder
from tallyhouse.storage.warehouse import Warehouse

# Report name -> (fact table, year column name, year SQL expression).
_REPORTS = {
    "total_yearly_sales": (FACT_SALES, "calendar_year", "year(sales_order_date)"),
    "total_yearly_kpi": (FACT_KPI, "sales_year", "sales_year"),
}


def publish_views(warehouse: Warehouse, database: str) -> None:
    """Create a database with a view for each dimension, fact table and yearly report.

    Sessions that share the catalog see the views immediately. Other Spark sessions can create
    them by running ``<database>.sql`` from the warehouse root. An outdated script is archived in
    ``_replaced``, since its views may not filter out rows that a load has marked as superseded.
    """
    spark = warehouse.spark
    tables = DIMENSIONS + FACTS
    format_view_ddl = f"CREATE OR REPLACE VIEW {database}.{{}} AS {{}}".format
    database_ddl = [
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse.root}/_{database}'"
    ]
    table_view_ddl = map_concurrently(
        spark, lambda t: format_view_ddl(t.name, warehouse[t].reading_query()), tables
    )
    report_view_ddl = [
        format_view_ddl(f"vw_{name}", _build_report_query(database, name))
        for name in _REPORTS
    ]
    for statements in (database_ddl, table_view_ddl, report_view_ddl):
        map_concurrently(spark, spark.sql, statements)
    folder = Folder(spark, warehouse.root)
    script_name = f"{database}.sql"
    script_text = "".join(
        f"{statement};\n"
        for statement in database_ddl + table_view_ddl + report_view_ddl
    )
    if folder.holds(script_name) and folder.read_text(script_name) != script_text:
        folder.move(script_name, f"_replaced/{script_name}-{time.time_ns()}")
    if not folder.holds(script_name):
        folder.publish_text(script_name, script_text)


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the views once, then query them from new sessions before and after a rebuild.

    Returns one row per phase and view, with its row count and, if applicable, its total amount.
    """
    extracts = Extracts(spark, folder)
    database = f"warehouse_{uuid.uuid4().hex}"
    warehouse = initialise_warehouse(extracts.as_of(FULL_EXTRACT_BATCH))
    publish_views(warehouse, database)
    report = _collect_view_totals(spark.newSession(), database, "initialise")
    load(extracts, warehouse, "rebuild", REBUILD_START_DATE)
    report += _collect_view_totals(spark.newSession(), database, "rebuild")
    schema = (
        f"phase string, object_name string, row_count bigint, total_amount {TOTAL_TYPE}"
    )
    return spark.createDataFrame(report, schema)


def _build_report_query(database: str, report_name: str) -> str:
    fact_table, year_column, year_expr = _REPORTS[report_name]
    return (
        f"SELECT {year_expr} AS {year_column}, country_name, segment_name, sum({AMOUNT_COLUMNS[fact_table]}) AS {report_name}"
        f" FROM {database}.{fact_table.name} LEFT JOIN {database}.dim_country USING (country_id)"
        f" LEFT JOIN {database}.dim_segment USING (segment_id) GROUP BY ALL"
    )


def _collect_view_totals(spark: SparkSession, database: str, phase: str) -> list[tuple]:
    amount_columns = {
        table.name: AMOUNT_COLUMNS.get(table) for table in DIMENSIONS + FACTS
    }
    amount_columns |= {f"vw_{name}": name for name in _REPORTS}

    def query_totals(view: str) -> tuple:
        total_expr = (
            f"coalesce(sum({amount_columns[view]}), 0)"
            if amount_columns[view]
            else "NULL"
        )
        return (
            phase,
            view,
            *spark.sql(f"SELECT count(*), {total_expr} FROM {database}.{view}").first(),
        )

    return map_concurrently(spark, query_totals, amount_columns)
