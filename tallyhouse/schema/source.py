"""Schemas for the eleven tables of the operational sales system.

The source does not enforce the constraints declared here. They describe the warehouse's
requirements for each column, so that data quality checks can catch violations before a load.
"""

from tallyhouse.schema.table import ID_TYPE, MONEY_TYPE, Field, Table, foreign_key

COUNTRY = Table(
    "country",
    (
        Field("country_id", ID_TYPE),
        Field("country_name", "string", required=True, unique=True, max_length=28),
    ),
)

SEGMENT = Table(
    "market_segment",
    (
        Field("segment_id", ID_TYPE),
        Field("segment_name", "string", required=True, unique=True, max_length=28),
    ),
)

PRODUCT = Table(
    "product",
    (
        Field("product_id", ID_TYPE),
        Field("product_name", "string", required=True, unique=True, max_length=12),
    ),
)

SALES_PERSON = Table(
    "sales_person",
    (
        Field("sales_person_id", ID_TYPE),
        Field("first_name", "string", required=True, max_length=32),
        Field("last_name", "string", required=True, max_length=32),
        Field("gender", "string", max_length=10),
        Field("hire_date", "date"),
        Field("day_of_birth", "date"),
        Field("days_of_leave", "int"),
        Field("days_of_sick_leave", "int"),
    ),
)

# A region represents a market: one country and one segment.
REGION = Table(
    "src_region",
    (Field("region_id", ID_TYPE), foreign_key(COUNTRY), foreign_key(SEGMENT)),
)

# A sales region assigns one salesperson to one market.
SALES_REGION = Table(
    "sales_region",
    (Field("sales_region_id", ID_TYPE), foreign_key(REGION), foreign_key(SALES_PERSON)),
)

PRODUCT_COST = Table(
    "product_cost",
    (
        Field("product_cost_id", ID_TYPE),
        foreign_key(PRODUCT),
        foreign_key(COUNTRY),
        Field("manufacturing_price", MONEY_TYPE, required=True),
        Field("rrp", MONEY_TYPE, required=True),
    ),
)

PROMOTION = Table(
    "promotion",
    (
        Field("promotion_id", ID_TYPE),
        foreign_key(PRODUCT),
        Field("promotion_year", "smallint"),
        Field("discount", "float"),
    ),
)

# Sentinel promotion id for lines sold without a promotion.
NO_PROMOTION_ID = 0

KPI = Table(
    "sales_kpi",
    (
        Field("kpi_id", ID_TYPE),
        foreign_key(SALES_PERSON),
        foreign_key(SALES_REGION),
        Field("sales_year", "smallint", required=True),
        Field("kpi", MONEY_TYPE, required=True),
    ),
)

ORDER = Table(
    "sales_order",
    (
        Field("sales_order_id", ID_TYPE),
        Field("sales_order_number", "string", max_length=24),
        Field("sales_order_date", "date", required=True),
        foreign_key(SALES_PERSON),
        foreign_key(SALES_REGION),
    ),
)

# sale_price is the line total after discount, not a unit price.
ORDER_LINE = Table(
    "sales_order_line_item",
    (
        Field("sales_order_line_item_id", ID_TYPE),
        foreign_key(ORDER, required=True),
        Field("sales_order_line_number", "int", required=True),
        foreign_key(PROMOTION),
        foreign_key(PRODUCT),
        Field("units_sold", "smallint", required=True),
        Field("sale_price", MONEY_TYPE, required=True),
    ),
)

SOURCE_TABLES = (
    COUNTRY,
    SEGMENT,
    PRODUCT,
    SALES_PERSON,
    REGION,
    SALES_REGION,
    PRODUCT_COST,
    PROMOTION,
    KPI,
    ORDER,
    ORDER_LINE,
)
