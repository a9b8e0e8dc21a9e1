"""Load the country, segment and product dimensions directly from the source."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalise_name
from tallyhouse.operators.constraints import (
    reject_by_rules,
    reject_duplicates,
    build_value_rules,
)
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.schema.source import COUNTRY, PRODUCT, SEGMENT
from tallyhouse.schema.table import Table
from tallyhouse.schema.warehouse import DIM_COUNTRY, DIM_PRODUCT, DIM_SEGMENT
from tallyhouse.session import map_concurrently
from tallyhouse.sources import Source
from tallyhouse.sources.extracts import FULL_EXTRACT_BATCH, Extracts
from tallyhouse.storage.loading import insert, upsert
from tallyhouse.storage.warehouse import Warehouse

LOOKUPS = {COUNTRY: DIM_COUNTRY, SEGMENT: DIM_SEGMENT, PRODUCT: DIM_PRODUCT}


def load_lookups(source: Source, warehouse: Warehouse) -> None:
    """Append members with valid names to the lookup dimensions; fail if any is already loaded."""

    def load_dimension(table: Table) -> None:
        insert(
            warehouse[LOOKUPS[table]],
            validate_member_names(source.current(table), table),
        )

    map_concurrently(warehouse.spark, load_dimension, LOOKUPS)


def refresh_lookups(source: Source, warehouse: Warehouse) -> None:
    """Refresh all three dimensions."""
    map_concurrently(
        warehouse.spark, partial(refresh_lookup, source, warehouse), LOOKUPS
    )


def refresh_lookup(source: Source, warehouse: Warehouse, table: Table) -> DataFrame:
    """Upsert a source table's members into its dimension and return their outcomes.

    A member cannot take a name that another had before the refresh, even if that member is being
    renamed: the rename could be rejected, which would leave duplicate names.
    """
    dimension = warehouse[LOOKUPS[table]]
    existing_names = dimension.read().select(
        normalise_name(table.attributes[0]).alias("name"),
        F.col(table.key).alias("owner_id"),
    )
    members = lookup(
        validate_member_names(source.current(table), table), existing_names, "name"
    )
    return upsert(
        dimension, reject_by_rules(members, {"name_in_use": f"owner_id <> {table.key}"})
    )


def validate_member_names(members: DataFrame, table: Table) -> DataFrame:
    """Reject missing, overlong and duplicate names, keeping the lowest id among duplicates."""
    normalised = members.withColumn("name", normalise_name(table.attributes[0]))
    return reject_duplicates(
        reject_by_rules(normalised, build_value_rules(table)), ["name"], order=table.key
    )


def load_lookup_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load new country, segment and product dimensions and list their members.

    A member is quarantined if its name is missing, exceeds the column length or duplicates the
    name of a lower id, ignoring case and trailing spaces.
    """
    warehouse = Warehouse(spark)
    load_lookups(Extracts(spark, folder), warehouse)
    return _read_lookup_members(warehouse, "member_name")


def refresh_lookup_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load and refresh the full extract's dimensions; return current and previous member names."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse(spark)
    load_lookups(extracts.as_of(FULL_EXTRACT_BATCH), warehouse)
    previous = _read_lookup_members(warehouse, "previous_name")
    refresh_lookups(extracts, warehouse)
    return _read_lookup_members(warehouse, "member_name").join(
        previous, ["table_name", "member_id"], "left"
    )


def _read_lookup_members(warehouse: Warehouse, name_col: str) -> DataFrame:
    return union_all(
        warehouse.read(dimension)
        .selectExpr(f"'{table.name}'", "*")
        .toDF("table_name", "member_id", name_col)
        for table, dimension in LOOKUPS.items()
    )
