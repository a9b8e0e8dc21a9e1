"""The warehouse's star schema: eight staging tables, six dimensions and four facts."""

from tallyhouse.schema import source
from tallyhouse.schema.table import (
    BYTE_MAX,
    ID_TYPE,
    MONEY_TYPE,
    Field,
    Partition,
    Table,
    foreign_key,
)

# The batch that an order line's current values came from; null if the source has no batches.
_LAST_BATCH_FIELD = Field("last_batch", "int")


def _build_staging_table(
    name: str, source_table: Table, *metadata_fields: Field, packed: bool = False
) -> Table:
    """Define a staging table with the source table's columns and no constraints."""
    fields = tuple(Field(field.name, field.type) for field in source_table.fields)
    return Table(name, fields, bookkeeping=metadata_fields, packed=packed)


def _build_calendar_number_field(name: str) -> Field:
    return Field(name, "smallint", required=True, max_value=BYTE_MAX)


def _build_calendar_name_field(name: str, max_length: int = 10) -> Field:
    return Field(name, "string", required=True, max_length=max_length)


STAGE_SALES_PERSON = _build_staging_table("stage_sales_person", source.SALES_PERSON)
STAGE_REGION = _build_staging_table("stage_region", source.REGION)
STAGE_SALES_REGION = _build_staging_table("stage_sales_region", source.SALES_REGION)
STAGE_PRODUCT_COST = _build_staging_table("stage_product_cost", source.PRODUCT_COST)
STAGE_PROMOTION = _build_staging_table("stage_promotion", source.PROMOTION)
STAGE_KPI = _build_staging_table("stage_kpi", source.KPI)
STAGE_ORDER = _build_staging_table("stage_sales_order", source.ORDER, packed=True)
STAGE_ORDER_LINE = _build_staging_table(
    "stage_sales_order_line_item", source.ORDER_LINE, _LAST_BATCH_FIELD, packed=True
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_id", "int"),
        Field("full_date", "date", required=True, unique=True),
        _build_calendar_number_field("day_number_of_week"),
        _build_calendar_name_field("english_day_name_of_week"),
        _build_calendar_name_field("spanish_day_name_of_week"),
        _build_calendar_name_field("french_day_name_of_week"),
        _build_calendar_name_field("german_day_name_of_week"),
        _build_calendar_name_field("day_name_of_week_abbr", max_length=3),
        _build_calendar_number_field("month_number_of_year"),
        _build_calendar_name_field("english_month_name"),
        _build_calendar_name_field("spanish_month_name"),
        _build_calendar_name_field("french_month_name"),
        _build_calendar_name_field("german_month_name"),
        _build_calendar_name_field("month_name_abbr", max_length=3),
        Field("calendar_year", "smallint", required=True),
        _build_calendar_number_field("calendar_quarter"),
        _build_calendar_number_field("calendar_semester"),
    ),
    evidence=("line_text",),
)

DIM_COUNTRY = Table("dim_country", source.COUNTRY.fields)
DIM_SEGMENT = Table("dim_segment", source.SEGMENT.fields)
DIM_PRODUCT = Table("dim_product", source.PRODUCT.fields)
DIM_SALES_PERSON = Table("dim_sales_person", source.SALES_PERSON.fields)

DIM_PROMOTION = Table(
    "dim_promotion",
    (
        Field("promotion_id", ID_TYPE),
        foreign_key(DIM_PRODUCT),
        Field("promotion_year", "smallint"),
        Field("discount", "float"),
    ),
)

FACT_SALES_REGION = Table(
    "fact_sales_region",
    (
        Field("sales_region_id", ID_TYPE),
        foreign_key(DIM_COUNTRY, set_once=True),
        foreign_key(DIM_SEGMENT, set_once=True),
        foreign_key(DIM_SALES_PERSON),
    ),
)

FACT_KPI = Table(
    "fact_kpi",
    (
        Field("kpi_id", ID_TYPE),
        foreign_key(DIM_SALES_PERSON),
        foreign_key(DIM_COUNTRY, set_once=True),
        foreign_key(DIM_SEGMENT, set_once=True),
        Field("sales_year", "smallint", required=True),
        Field("kpi", MONEY_TYPE, required=True),
    ),
    sort_by=("country_id", "segment_id"),
)

FACT_PRODUCT_COST = Table(
    "fact_product_cost",
    (
        Field("product_cost_id", ID_TYPE),
        foreign_key(DIM_COUNTRY, set_once=True),
        foreign_key(DIM_PRODUCT, set_once=True),
        Field("manufacturing_price", MONEY_TYPE, required=True),
        Field("rrp", MONEY_TYPE, required=True),
    ),
)

FACT_SALES = Table(
    "fact_sales",
    (
        Field("sales_order_line_item_id", ID_TYPE),
        Field("date_order_id", "int", parent=DIM_DATE),
        Field("sales_order_date", "date", required=True),
        foreign_key(DIM_COUNTRY, set_once=True),
        foreign_key(DIM_SEGMENT, set_once=True),
        foreign_key(DIM_SALES_PERSON),
        foreign_key(DIM_PRODUCT),
        foreign_key(FACT_PRODUCT_COST),
        foreign_key(DIM_PROMOTION),
        Field("sales_order_id", ID_TYPE, required=True, set_once=True),
        Field("sales_order_line_number", "int", required=True),
        Field("units_sold", "smallint", required=True),
        Field("sale_price", MONEY_TYPE, required=True),
        Field("profit", MONEY_TYPE, required=True),
    ),
    partitions=(Partition("order_year", "year(sales_order_date)", gather=False),),
    sort_by=("country_id", "segment_id"),
    # Only streaming loads set first_batch, because they can receive line versions out of order.
    bookkeeping=(Field("first_batch", "int"), _LAST_BATCH_FIELD),
    packed=True,
)

# The measure column to sum for each fact table.
AMOUNT_COLUMNS = {FACT_SALES: "sale_price", FACT_KPI: "kpi"}

STAGING_TABLES = (
    STAGE_SALES_PERSON,
    STAGE_REGION,
    STAGE_SALES_REGION,
    STAGE_PRODUCT_COST,
    STAGE_PROMOTION,
    STAGE_KPI,
    STAGE_ORDER,
    STAGE_ORDER_LINE,
)
DIMENSIONS = (
    DIM_DATE,
    DIM_COUNTRY,
    DIM_SEGMENT,
    DIM_PRODUCT,
    DIM_SALES_PERSON,
    DIM_PROMOTION,
)
FACTS = (FACT_SALES_REGION, FACT_KPI, FACT_PRODUCT_COST, FACT_SALES)
WAREHOUSE_TABLES = STAGING_TABLES + DIMENSIONS + FACTS
