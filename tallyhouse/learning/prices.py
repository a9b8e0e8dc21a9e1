"""Model the effect of discounts on units sold, and impute missing order line prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sales import (
    REVIEW_YEAR,
    get_calendar_orders,
    join_lines_to_orders,
    with_cost,
    with_market,
)
from tallyhouse.schema.source import (
    NO_PROMOTION_ID,
    ORDER_LINE,
    PRODUCT_COST,
    PROMOTION,
)
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import Extracts

# Fraction of the list price paid after the discount. Some discounts are entered as percentages.
_PRICE_FACTOR_SQL = """
    CASE WHEN discount >= 0 AND discount < 1 THEN 1 - double(discount)
         WHEN discount >= 1 AND discount < 100 THEN 1 - discount / 100
         ELSE 1 END
"""


def fit_discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of log units sold on discount for each product.

    A slope of 1 means about 1% more units per percentage point of discount. Discounts outside
    [0, 1) are ignored, and products with fewer than two distinct discounts are excluded.
    """
    source = Extracts(spark, folder)
    return (
        _with_discount(source.current(ORDER_LINE), source)
        .filter(
            "product_id IS NOT NULL AND units_sold > 0 AND discount >= 0 AND discount < 1"
        )
        .selectExpr("product_id", "double(discount) AS x", "ln(units_sold) AS y")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.expr(
                "IF(min(y) < max(y) AND min(x) < max(x), regr_r2(y, x), NULL) AS r_squared"
            ),
            F.expr("min(x) < max(x) AS varied"),
        )
        .filter("varied")
        .drop("varied")
    )


def estimate_missing_prices(
    spark: SparkSession, folder: str, test_year: int = REVIEW_YEAR
) -> DataFrame:
    """Estimate prices for unpriced lines and, for evaluation, lines from ``test_year`` onwards.

    The estimate is the discount-adjusted units times a unit price learned from prior years. The
    unit price is the list price times the product's median price realisation, falling back to the
    product's median unit price and then to the median across all products.
    """
    source = Extracts(spark, folder)
    valid_lines = source.current(ORDER_LINE).filter(
        "units_sold > 0 AND product_id IS NOT NULL"
    )
    joined_lines = join_lines_to_orders(
        valid_lines, with_market(get_calendar_orders(source), source), source
    )
    lines = materialise(
        _with_discount(
            with_cost(joined_lines, source.current(PRODUCT_COST)), source
        ).selectExpr(
            ORDER_LINE.key,
            "product_id",
            "sale_price",
            f"calendar_year < {test_year} AS is_past",
            f"units_sold * {_PRICE_FACTOR_SQL} AS paid_units",
            "IF(rrp > 0, double(rrp), NULL) AS list_price",
        )
    )
    median_prices = materialise(
        _compute_median_prices(lines.filter("is_past AND sale_price > 0"))
    )
    global_median = (
        median_prices.filter("product_id IS NULL").select("unit_price").scalar()
    )
    unit_price = F.coalesce(
        F.expr("list_price * coalesce(realisation, 1)"),
        "unit_price",
        global_median,
        F.lit(1.0),
    )
    return lookup(
        lines.filter("sale_price IS NULL OR NOT is_past"), median_prices, "product_id"
    ).select(
        ORDER_LINE.key,
        "sale_price",
        (F.col("paid_units") * unit_price).alias("estimated_price"),
    )


def _with_discount(lines: DataFrame, source: Extracts) -> DataFrame:
    promotions = source.current(PROMOTION).select(PROMOTION.key, "discount")
    discount = F.expr(f"IF(promotion_id = {NO_PROMOTION_ID}, float(0), discount)")
    return lookup(lines, promotions, PROMOTION.key).withColumn("discount", discount)


def _compute_median_prices(train_df: DataFrame) -> DataFrame:
    """Return the median unit price and price realisation (share of list price) per product.

    The rollup row with a null ``product_id`` covers all products. Medians are robust to mistyped
    prices. Values are bucketed in 0.1% steps, which bounds each median's aggregation state to
    about 50,000 bucket counts regardless of the number of lines.
    """

    def bucketed_median_sql(expr: str) -> str:
        return f"exp(median(rint(ln({expr}) * 1000)) / 1000)"

    return train_df.rollup("product_id").agg(
        F.expr(bucketed_median_sql("sale_price / paid_units")).alias("unit_price"),
        F.expr(bucketed_median_sql("sale_price / paid_units / list_price")).alias(
            "realisation"
        ),
    )
