"""Small test extracts. All names, amounts and data quality issues are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schema.source import SOURCE_TABLES
from tallyhouse.schema.table import MONEY_TYPE
from tallyhouse.schema.warehouse import DIM_DATE

# Maps each source table name to its rows, excluding the batch number.
Batch = dict[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    MONEY_TYPE: pa.decimal128(19, 4),
}

CALENDAR_HEADER = ",".join(DIM_DATE.columns)

# Small enough to verify every result by hand. Line item 11 predates the calendar,
# line item 91 has no order, KPI target 6 has no year and sales region 30 has no market.
CLEAN_BATCH: Batch = {
    "country": [(1, "Canada"), (2, "Mexico")],
    "market_segment": [(1, "Government"), (2, "Enterprise")],
    "product": [(1, "Alpha"), (200, "Beta")],
    "sales_person": [
        (1, "Ana", "Ruiz", "F", "2010-03-01", "1985-06-15", 10, 2),
        (2, "Kai", "Müller", None, None, None, None, None),
    ],
    "src_region": [(1, 1, 1), (2, 2, 2)],
    "sales_region": [(10, 1, 1), (20, 2, 2), (30, 99, 1)],
    "product_cost": [
        (100, 1, 1, 3, 20),
        (101, 1, 2, "4.5", 22),
        (102, 200, 1, "10.1234", 15),
    ],
    "promotion": [(0, None, None, None), (1, 1, 2015, 0.25), (2, 200, 2016, 0.5)],
    "sales_kpi": [
        (1, 1, 10, 2015, 1000),
        (2, 1, 10, 2016, 1500),
        (3, 2, 10, 2016, "250.5"),
        (4, 2, 20, 2016, 800),
        (5, 1, 30, 2016, 70),
        (6, 1, 10, None, 5),
    ],
    "sales_order": [
        (1, "SO1", "2000-12-31", 1, 10),
        (2, "SO2", "2015-12-31", 1, 10),
        (3, "SO3", "2016-02-29", 2, 10),
        (4, "SO4", "2016-02-29", 2, 20),
    ],
    "sales_order_line_item": [
        (11, 1, 1, 0, 1, 1, 20),
        (21, 2, 1, 1, 1, 10, 200),
        (31, 3, 1, 0, 1, 5, 100),
        (32, 3, 2, 2, 200, 3, 25),
        (41, 4, 1, 0, 1, 2, 44),
        (91, 9, 1, 0, 1, 1, 20),
    ],
}

# Expected sales fact rows after an initial load of CLEAN_BATCH.
CLEAN_FACTS = [
    (21, 20151231, date(2015, 12, 31), 1, 1, 1, 1, 100, 1, 2, 1, 10, 200, 170),
    (31, 20160229, date(2016, 2, 29), 1, 1, 2, 1, 100, 0, 3, 1, 5, 100, 85),
    (
        32,
        20160229,
        date(2016, 2, 29),
        1,
        1,
        2,
        200,
        102,
        2,
        3,
        2,
        3,
        25,
        Decimal("-5.3702"),
    ),
    (41, 20160229, date(2016, 2, 29), 2, 2, 2, 1, 101, 0, 4, 1, 2, 44, 35),
]


def calendar_line(day: date) -> str:
    """Return a valid calendar CSV line. Localised day and month names are placeholders."""
    return (
        f"{day:%Y%m%d},{day},{day.isoweekday() % 7 + 1},{day:%A},Día,Jour,Tag,{day:%a},"
        f"{day.month},{day:%B},Mes,Mois,Monat,{day:%b},"
        f"{day.year},{(day.month + 2) // 3},{(day.month + 5) // 6}"
    )


def calendar_lines(start: date, end: date) -> list[str | None]:
    days = [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
    return [CALENDAR_HEADER, *map(calendar_line, days)]


def write_extracts(
    folder: Path, *batches: Batch, calendar: list[str | None] | None = None
) -> str:
    """Write the batches, numbered from 1, as Parquet extracts and return the folder path."""
    folder.mkdir(exist_ok=True)
    for table in SOURCE_TABLES:
        fields = [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
        schema = pa.schema([*fields, ("batch_no", pa.int32())])
        rows_by_batch = [batch.get(table.name, []) for batch in batches]
        rows = [
            (*row, batch_no)
            for batch_no, batch_rows in enumerate(rows_by_batch, 1)
            for row in batch_rows
        ]
        columns = [
            pa.array(
                [None if row[i] is None else str(row[i]) for row in rows], pa.string()
            )
            for i in range(len(schema))
        ]
        string_table = pa.table(columns, names=schema.names)
        pq.write_table(string_table.cast(schema), folder / f"{table.name}.parquet")
    if calendar is None:
        calendar = calendar_lines(date(2015, 1, 1), date(2017, 12, 31))
    calendar_columns = {
        "line_no": pa.array(range(len(calendar), 0, -1), pa.int64()),
        "line_text": pa.array(calendar[::-1], pa.string()),
    }
    pq.write_table(pa.table(calendar_columns), folder / "calendar_csv.parquet")
    return str(folder)


def write_messy_extracts(folder: Path, seed: int) -> str:
    """Write random extracts with many nulls, ties, duplicates, updates, late rows and orphans."""
    rng = random.Random(seed)
    batches: list[Batch] = [{} for _ in range(3)]
    for table_name, (ids, make_row) in _build_messy_table_generators(rng).items():
        for row_id in ids:
            row = make_row(row_id)
            first_index = rng.choices(range(len(batches)), [20, 1, 1])[0]
            for batch_index, batch in enumerate(batches[first_index:], first_index):
                if batch_index > first_index:
                    if rng.random() > 0.2:
                        continue
                    row = [
                        rng.choice((old, old, new))
                        for old, new in zip(row, make_row(row_id))
                    ]
                row_with_nulls = [
                    None if rng.random() < 0.03 else value for value in row
                ]
                batch.setdefault(table_name, []).extend(
                    [(row_id, *row_with_nulls)] * rng.choice((1, 1, 1, 3))
                )
    calendar = calendar_lines(date(2013, 1, 1), date(2017, 12, 31))
    for index in rng.sample(range(1, len(calendar)), 90):
        line = calendar[index]
        calendar[index] = rng.choice(
            [None, "", line[:30], f"{line},", f"{line}\r", calendar[1]]
        )
    return write_extracts(folder, *batches, calendar=calendar)


def _build_messy_table_generators(rng: random.Random) -> dict:
    def random_fk(max_id: int) -> int:
        return rng.choice((-1, 300)) if rng.random() < 0.03 else rng.randint(1, max_id)

    def random_name(row_id: int) -> str:
        edge_cases = ["Café", "CAFÉ ", " café", "Cafe", "", "x" * 29, "😀" * 12]
        return rng.choice(edge_cases) if rng.random() < 0.3 else f"Name {row_id}"

    def random_date() -> date:
        if rng.random() < 0.06:
            return rng.choice([date(2000, 12, 31), date(2001, 1, 1), date(2018, 1, 1)])
        return date(2013, 1, 1) + timedelta(
            days=rng.randrange(0, 1500, 7) + rng.randrange(2)
        )

    def random_amount(step: int) -> Decimal:
        return Decimal(rng.randint(-1, 12) * step) + rng.choice(
            (0, 0, Decimal("0.0001"))
        )

    def random_year() -> int:
        return rng.choice((2000, 2013, 2014, 2015, 2015, 2016, 2016, 2017, 2018))

    def make_sales_person(row_id: int) -> tuple:
        hire_date = rng.choice([date(2012, 2, 29), date(2012, 7, 1), random_date()])
        gender = rng.choice(["F", "M", "", "X", "f ", "F", "M", "not disclosed"])
        return (
            random_name(row_id),
            "Doe",
            gender,
            hire_date,
            date(1980, 1, 1),
            rng.randint(0, 2),
            0,
        )

    def make_order(row_id: int) -> tuple:
        order_number = rng.choice(
            [f"SO-{row_id}"] * 9 + [" so-1 ", "SO-2", " ", "N" * 25]
        )
        region_id = random_fk(12)
        return (
            order_number,
            random_date(),
            random_fk(12) if rng.random() < 0.02 else region_id,
            region_id,
        )

    def make_line_item(_: int) -> tuple:
        order_id = 1 if rng.random() < 0.1 else random_fk(300)
        promotion_id = rng.choice((0, random_fk(15)))
        return (
            order_id,
            rng.randint(1, 3),
            promotion_id,
            random_fk(8),
            rng.randint(-1, 6),
            random_amount(10),
        )

    def make_product_cost(row_id: int) -> tuple:
        business_key = (
            (random_fk(8), random_fk(4))
            if rng.random() < 0.08
            else (row_id % 8 + 1, row_id // 8 + 1)
        )
        return *business_key, random_amount(2), random_amount(3)

    return {
        "country": (range(1, 5), lambda row_id: (random_name(row_id),)),
        "market_segment": (range(1, 4), lambda row_id: (random_name(row_id),)),
        "product": (range(1, 9), lambda row_id: (random_name(row_id),)),
        "sales_person": (range(1, 13), make_sales_person),
        "src_region": (range(1, 9), lambda _: (random_fk(4), random_fk(3))),
        "sales_region": (range(1, 14), lambda row_id: (random_fk(8), row_id)),
        "product_cost": (range(32), make_product_cost),
        "promotion": (
            range(16),
            lambda _: (random_fk(8), random_year(), rng.choice((0.1, 0.25, 0.5, 15))),
        ),
        "sales_kpi": (
            range(1, 90),
            lambda _: (random_fk(12), random_fk(12), random_year(), random_amount(100)),
        ),
        "sales_order": (range(1, 301), make_order),
        "sales_order_line_item": (range(1, 1201), make_line_item),
    }
