"""Test column expressions against expected values computed in plain Python."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    date_key,
    full_years_between,
    weekday_count_in_quarter,
)
from tallyhouse.functions.money import line_profit, safe_divide, prorate
from tallyhouse.functions.text import normalise_name, normalise_order_number


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema: str, rows: list[tuple]) -> list:
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_date_key(evaluate):
    assert evaluate(date_key("d"), "d date", [(date(2016, 2, 29),), (None,)]) == [
        20160229,
        None,
    ]


def test_leap_day_anniversary_falls_on_march_1_in_non_leap_years(evaluate):
    hire_date = date(2012, 2, 29)
    days = [
        hire_date,
        date(2013, 2, 28),
        date(2013, 3, 1),
        date(2016, 2, 28),
        date(2016, 2, 29),
    ]
    years = evaluate(
        full_years_between("a", "b"), "a date, b date", [(hire_date, d) for d in days]
    )
    assert years == [0, 0, 1, 3, 4]


def test_weekday_count_in_quarter(evaluate):
    days = [date(2015, 1, 1) + timedelta(days=offset) for offset in range(731)]
    group_keys = [(day.year, (day.month - 1) // 3, day.weekday()) for day in days]
    counts = evaluate(weekday_count_in_quarter("d"), "d date", [(day,) for day in days])
    assert counts == [group_keys.count(key) for key in group_keys]


def test_line_profit_is_exact_and_null_on_null_input_or_overflow(evaluate):
    price = Decimal(25)
    rows = [
        (price, 3, Decimal("10.1234")),
        (price, None, price),
        (price, 30000, Decimal("9e14")),
    ]
    schema = "price decimal(19,4), units smallint, cost decimal(19,4)"
    profits = evaluate(line_profit("price", "units", "cost"), schema, rows)
    assert profits == [Decimal("-5.3702"), None, None]


def test_safe_divide_is_unrounded_and_null_on_zero_denominator(evaluate):
    rows = [(Decimal(1), Decimal(3)), (Decimal(1), Decimal(0))]
    assert evaluate(
        safe_divide("a", "b"), "a decimal(29,4), b decimal(29,4)", rows
    ) == [1 / 3, None]


def test_prorate_rounds_exactly_at_every_magnitude(evaluate):
    rng = random.Random(0)
    cases = [
        (1, 1, 2),
        (-1, 1, 2),
        (3, 0, 7),
        (10**19 - 1, 5, 5),
        (1, 10**26 - 1, 2 * 10**26),
    ]
    for _ in range(2000):
        total_weight = rng.randint(1, 10 ** rng.randint(0, 27))
        amount = rng.choice((-1, 1)) * rng.randrange(10 ** rng.randint(0, 19))
        cases.append((amount, rng.randint(0, total_weight), total_weight))
    rows = [tuple(Decimal(f"{unscaled}e-4") for unscaled in case) for case in cases]
    schema = "amount decimal(19,4), part decimal(29,4), whole decimal(29,4)"
    shares = evaluate(prorate("amount", "part", "whole"), schema, rows)
    for (amount, weight, total_weight), share in zip(cases, shares, strict=True):
        magnitude = (2 * abs(amount) * weight + total_weight) // (2 * total_weight)
        assert share == Decimal(f"{magnitude}e-4").copy_sign(amount)


def test_normalises_names_and_order_numbers(evaluate):
    normalised = F.array(normalise_name("text"), normalise_order_number("text"))
    assert evaluate(
        normalised, "text string", [(" CAFÉ  ",), ("so-1\t",), ("  ",), (None,)]
    ) == [
        [" café", "CAFÉ"],
        ["so-1\t", "SO-1\t"],
        ["", None],
        [None, None],
    ]
