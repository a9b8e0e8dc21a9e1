"""Tests for checks, audits and reports against hand-calculated results.

Each example runs on the clean extracts plus one synthetic batch.
"""

import math
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.session import map_concurrently
from tests.comparing import collect_sorted_rows
from tests.samples import CLEAN_BATCH, Batch, write_extracts

LINES = "sales_order_line_item"
ORDERS = "sales_order"
NEW_YEARS_EVE = date(2015, 12, 31)
LEAP_DAY = date(2016, 2, 29)


@dataclass(frozen=True)
class Example:
    batch: Batch
    rows: list[tuple]
    where: str = "true"


# Each line also fails every rule with lower precedence than its rejection reason.
INVALID_BATCH = {
    "product": [(3, "C"), (4, "D")],
    "product_cost": [(110, 3, 1, 1, 1), (111, 3, 1, 1, 1), (112, 4, 1, None, 1)],
    ORDERS: [
        (5, "", None, 7, 30),
        (6, "", "2018-01-01", 7, 30),
        (7, "", "2017-12-31", 7, 30),
        (8, "", "2001-01-01", None, 30),
    ],
    LINES: [
        (23, 2, 2, 0, 3, 1, 4),
        (33, 3, 1, 0, 3, 1, 1),
        (34, 3, 1, 0, 4, 1, 1),
        (42, 4, 1, 0, 200, 1, 1),
        (50, 5, None, 9, 9, 1, 1),
        (60, 6, None, 9, 9, 1, 1),
        (70, 7, None, 9, 9, 1, 1),
        (71, 7, 1, 9, 9, 1, 1),
        (80, 8, 1, 9, 9, 1, 1),
        (81, 8, 1, 9, 1, 1, 1),
        (82, 8, 1, None, 1, 1, 1),
    ],
}
# An order changes year and market and gains a line. One line becomes invalid; one is redelivered.
DRIFT_BATCH = {
    ORDERS: [(2, "SO2", "2016-01-05", 1, 20)],
    LINES: [(22, 2, 2, 0, 1, 1, 9), (31, 3, 1, 0, 1, 5, None), (41, 4, 1, 0, 1, 2, 44)],
}
HIGH_PRICE_SALE_AND_RETURN = {
    LINES: [(33, 3, 3, 0, 1, 1, 21), (34, 3, 4, 0, 1, -1, -20)]
}
MARCH_DAYS = [date(2016, 3, day) for day in (1, 2, 2, 3, 17, 18)]

EXAMPLES = {
    "check_primary_keys": Example(
        {
            "country": [(1, "Canada"), (1, "Canada"), (2, "Mexico ")],
            "sales_person": CLEAN_BATCH["sales_person"][1:],
        },
        [
            ("country", 1, 3, 2, 1),
            ("country", 2, 2, 2, 2),
            ("sales_person", 2, 2, 2, 1),
        ],
    ),
    "check_unique_values": Example(
        {
            "country": [
                (3, "CANADA  "),
                (4, " canada"),
                (5, "México"),
                (6, None),
                (7, None),
            ]
        },
        [("country", 1, "canada", 2), ("country", 3, "canada", 2)],
    ),
    "check_required_values": Example(
        {
            LINES: [(22, 2, None, 0, 1, 0, None), (21, 2, 1, 1, 1, 10, None)],
            "country": [(3, "")],
        },
        [
            ("sales_kpi", "sales_year", 6, 1, 6),
            (LINES, "sale_price", 7, 2, 21),
            (LINES, "sales_order_line_number", 7, 1, 22),
        ],
        where="null_rows > 0 OR first_id IS NOT NULL",
    ),
    "check_foreign_keys": Example(
        {LINES: [(92, 9, 1, None, 7, 1, 1)]},
        [
            (ORDERS, "sales_order_date", 20001231, 1, 1),
            (LINES, "product_id", 7, 1, 92),
            (LINES, "sales_order_id", 9, 2, 91),
            ("sales_region", "region_id", 99, 1, 30),
        ],
    ),
    "check_value_domains": Example(
        {
            "product": [(255, "😀" * 12), (256, "x" * 12 + " ")],
            "src_region": [(3, -1, None)],
        },
        [
            ("product", 256, "product_id", 256),
            ("product", 256, "product_name", 13),
            ("src_region", 3, "country_id", -1),
        ],
    ),
    "screen_sales_lines": Example(
        INVALID_BATCH,
        [
            (11, 1, 20, "before_start"),
            (23, 2, 4, "several_costs"),
            (33, 3, 1, "several_costs"),
            (34, 3, 1, "no_cost_price"),
            (42, 4, 1, "no_cost"),
            (50, 5, 1, "no_date"),
            (60, 6, 1, "after_calendar"),
            (70, 7, 1, "missing_value"),
            (71, 7, 1, "unknown_person"),
            (80, 8, 1, "unknown_product"),
            (81, 8, 1, "unknown_promotion"),
            (82, 8, 1, "no_country"),
            (91, 9, 20, "no_order"),
        ],
    ),
    "cost_coverage_gaps": Example(
        INVALID_BATCH,
        [
            (3, 1, "several_costs", 2, 2, 5, NEW_YEARS_EVE, LEAP_DAY),
            (4, 1, "no_cost_price", 1, 1, 1, LEAP_DAY, LEAP_DAY),
            (200, 2, "no_cost", 0, 1, 1, LEAP_DAY, LEAP_DAY),
        ],
    ),
    "duplicate_order_numbers": Example(
        {
            ORDERS: [
                (i, n, None, 1, 10)
                for i, n in [(3, " so2 "), (5, "So2"), (6, " "), (7, " ")]
            ]
        },
        [(3, "SO2", 2, 2, 125), (5, "SO2", 2, 0, 0)],
    ),
    "promotion_mismatches": Example(
        {
            LINES: [
                (33, 3, 3, 1, 200, 1, 7),
                (34, 3, 4, 1, None, 1, 5),
                (35, 3, 5, 1, 200, 1, None),
                (36, 3, 6, 2, 1, 1, 3),
            ]
        },
        [(1, 1, 2, 2, 12), (2, 1, 0, 1, 3)],
    ),
    "orders_dated_ahead": Example(
        {
            ORDERS: [
                (i, "", day, 1, 10)
                for i, day in enumerate([*MARCH_DAYS, "2019-03-01"], 5)
            ]
        },
        [
            (10, date(2016, 3, 18), 1, 10, 2, date(2016, 3, 3), 15),
            (11, date(2019, 3, 1), 1, 10, 2, date(2016, 3, 3), 1093),
        ],
    ),
    "reconcile_fact_to_source": Example(
        DRIFT_BATCH, [(2015, 0, 1, 0, 200, 0, 1, 0), (2016, 5, 3, 278, 169, 2, 0, 1)]
    ),
    "missed_sales_audit": Example(
        DRIFT_BATCH,
        [(21, date(2016, 1, 5), "edited", 0), (22, date(2016, 1, 5), "late", 9)],
    ),
    "stale_market_audit": Example(DRIFT_BATCH, [(2016, 1, 1, 2, 2, 1, 200)]),
    "profit_rollup": Example(
        {LINES: [(42, 4, 2, 0, 1, -2, -44), (43, 4, 3, 0, 200, 1, 9)]},
        [
            ("all", None, None, None, 5, 2, 325, 249.6298, 249.6298 / 325),
            ("country", 2016, 1, None, 2, 1, 125, 79.6298, 79.6298 / 125),
            ("country", 2016, 2, None, 2, 1, 0, 0, None),
            ("segment", 2016, 1, 1, 2, 1, 125, 79.6298, 79.6298 / 125),
            ("segment", 2016, 2, 2, 2, 1, 0, 0, None),
            ("year", 2016, None, None, 4, 2, 125, 79.6298, 79.6298 / 125),
        ],
        where="calendar_year IS DISTINCT FROM 2015",
    ),
    "top_products_by_profit": Example(
        {
            "product_cost": [
                (110 + product, product, 2, 1, 1) for product in range(2, 8)
            ],
            LINES: [
                (50 + p, 4, 1, 0, p, 1, {2: 36, 3: 50}.get(p, 0)) for p in range(2, 8)
            ],
        },
        [
            (2016, 2, 1, 3, None, 50, 49),
            (2016, 2, 2, 1, "Alpha", 44, 35),
            (2016, 2, 3, 2, None, 36, 35),
            (2016, 2, 4, 4, None, 0, -1),
            (2016, 2, 5, 5, None, 0, -1),
        ],
        where="country_id = 2",
    ),
    "loss_making_orders": Example(
        {
            LINES: [
                (22, 2, 2, 0, 1, 60, 10),
                (33, 3, 3, 0, 1, 100, 1),
                (34, 3, 4, 0, 1, None, 1),
                (42, 4, 2, 0, 1, 10, 5),
                (43, 4, 3, 0, 1, 10, 5),
            ]
        },
        [(4, LEAP_DAY, 2, 3, 54, -45, 42)],
    ),
    "promotion_effectiveness": Example(
        {LINES: [(33, 3, 3, 9, 1, 7, 70), (34, 3, 4, 9, 1, 0, 5)]},
        [
            (2015, 1, 1, 0.25, 1, 10, 200, None, None),
            (2016, 1, 9, None, 1, 7, 70, 3.5, 2),
            (2016, 200, 2, 0.5, 1, 3, 25, None, None),
        ],
    ),
    "price_realisation": Example(
        HIGH_PRICE_SALE_AND_RETURN,
        [
            (2015, 1, 1, 1, 0, 200, 200, 1),
            (2016, 1, 1, 2, 1, 121, 120, 121 / 120),
            (2016, 1, 200, 1, 0, 25, 45, 25 / 45),
            (2016, 2, 1, 1, 0, 44, 44, 1),
        ],
    ),
    "price_volume_bridge": Example(
        HIGH_PRICE_SALE_AND_RETURN,
        [
            (2015, 1, 1, 200, 200, 0),
            (2016, 1, 1, -79, -80, 1),
            (2017, 1, 1, -121, -121, 0),
        ],
        where="country_id = 1 AND product_id = 1",
    ),
    "daily_sales_anomalies": Example(
        {ORDERS: [(5, "", "2016-03-28", 2, 20)], LINES: [(51, 5, 1, 0, 1, 2, 44)]},
        [(2, date(2016, 3, 28), 44, 44 / 28, 27 / math.sqrt(28))],
    ),
    "product_abc_classes": Example(
        {
            LINES: [
                (20 + p, 2, p, 0, p, 1, v)
                for p, v in enumerate([37.5, 6.25, 6.25, -9], 3)
            ]
        },
        [
            (2015, 1, 200, 0.8, "A"),
            (2015, 3, 37.5, 0.95, "B"),
            (2015, 4, 6.25, 0.975, "C"),
            (2015, 5, 6.25, 1, "C"),
        ],
        where="calendar_year = 2015",
    ),
    "kpi_reached_date": Example(
        {
            "sales_kpi": [(1, 1, 10, 2015, 200)],
            ORDERS: [(4 + day, "", date(2016, 3, day), 2, 10) for day in (1, 2, 3)],
            LINES: [
                (line, line // 10, 1, 0, 1, 1, price)
                for line, price in [(51, 2000), (52, -1999), (61, 900), (71, -900)]
            ],
        },
        [
            (1, 2015, 200, NEW_YEARS_EVE, 200),
            (1, 2016, 1570, None, None),
            (2, 2016, 1050.5, date(2016, 3, 2), 1070),
        ],
    ),
    "territory_coverage": Example(
        {
            "sales_region": [(11, 1, 1), (12, 1, None)],
            ORDERS: [(5, "", "2016-12-31", 2, 12), (6, "", "2017-01-01", 1, 11)],
        },
        [(1, 1, 3, 1, 1, 2, 1), (2, 2, 1, 1, 0, 1, 0), (None, None, 1, 1, 1, 0, 0)],
    ),
    "fit_discount_response": Example(
        {
            "promotion": [(3, 3, 2016, 1)],
            LINES: [
                (33, 3, 3, 0, 200, 1, 1),
                (34, 3, 4, 0, 3, 2, 1),
                (35, 3, 5, 1, 3, 2, 1),
                (36, 3, 6, 3, 3, 9, 1),
            ],
        },
        [(3, 2, 0, math.log(2), None), (200, 2, 2 * math.log(3), 0, 1)],
        where="product_id > 1",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    root = tmp_path_factory.mktemp("examples")
    jobs = discover_jobs()

    def run_example(name: str) -> tuple[str, list[tuple]]:
        folder = write_extracts(root / name, CLEAN_BATCH, EXAMPLES[name].batch)
        return name, collect_sorted_rows(
            jobs[name](spark, folder).filter(EXAMPLES[name].where)
        )

    return dict(map_concurrently(spark, run_example, EXAMPLES))


def round_rows(rows: list[tuple]) -> list[list]:
    return [
        [
            round(float(value), 9) if isinstance(value, Decimal | float) else value
            for value in row
        ]
        for row in rows
    ]


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert round_rows(results[name]) == round_rows(EXAMPLES[name].rows)


@pytest.mark.parametrize(
    ("name", "where"),
    [
        ("profit_rollup", "grain = 'year' AND calendar_year = 2010"),
        ("top_products_by_profit", "product_id = 3"),
        ("loss_making_orders", "worst_line_id = 51"),
    ],
)
def test_loss_exceeding_fact_table_precision_is_reported_exactly(
    spark, tmp_path, name, where
):
    batch = {
        "product_cost": [(110, 3, 1, 10**14, 1)],
        ORDERS: [(5, "", "2010-01-01", 1, 10)],
        LINES: [(51, 5, 1, 0, 3, 30_000, "0.0001")],
    }
    report_df = discover_jobs()[name](
        spark, write_extracts(tmp_path, CLEAN_BATCH, batch)
    ).filter(where)
    assert collect_sorted_rows(report_df.select("total_profit")) == [
        (Decimal("0.0001") - 3 * 10**18,)
    ]
