"""Exact arithmetic on monetary amounts with four decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schema.table import MONEY_TYPE, TOTAL_TYPE


def exact_profit(price: str, units: str, unit_cost: str) -> Column:
    """Return the line's total price minus total cost, with no narrowing cast; null if unknown."""
    return F.expr(f"{price} - {units} * {unit_cost}")


def line_profit(price: str, units: str, unit_cost: str) -> Column:
    """Return the line profit as ``MONEY_TYPE``; null on overflow or if any input is null."""
    return exact_profit(price, units, unit_cost).try_cast(MONEY_TYPE)


def sum_amount(amount: str) -> Column:
    """Return an exact sum aggregate that defaults to 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})")


def subtract_amounts(left: str, right: str) -> Column:
    """Return ``left - right``, treating nulls as 0."""
    return F.expr(f"CAST(coalesce({left}, 0) - coalesce({right}, 0) AS {TOTAL_TYPE})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles to avoid decimal rounding; return null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def prorate(amount: str, weight: str, total_weight: str) -> Column:
    """Return ``amount * weight / total_weight`` rounded exactly to four decimal places.

    Rounds half away from zero and requires ``0 <= weight <= total_weight``. The product of two
    amounts can overflow the 38-digit decimal precision, and decimal division would round twice.
    To avoid both, this uses long division: first on the amount's high part (in units of 100,000),
    then on the remaining low part (in units of 0.0001).
    """
    high = f"abs({amount}) DIV 100000 * {weight}"
    low = f"{high} % {total_weight} * 1000000000 + bigint(abs({amount}) % 100000 * 10000) * {weight}"
    magnitude = f"{high} DIV {total_weight} * 100000 + (2 * ({low}) + {total_weight}) DIV (2 * {total_weight}) * 0.0001"
    return F.expr(f"CAST(({magnitude}) * IF({amount} < 0, -1, 1) AS {MONEY_TYPE})")
