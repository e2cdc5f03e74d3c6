"""Build raw exports for tests. All people, places, amounts and review texts are synthetic."""

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapsewise.schema import EXPORT_COLUMNS, export_schema
from lapsewise.sources.literals import literal_table
from tests.helpers import NAN

# Falls in the daylight saving gap of the test session's time zone.
LATEST = datetime(2024, 3, 10, 2, 30)

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_CITIES = [
    "são bento",
    "SÃO BENTO",
    "são bento",
    " d'ULM-2a ",
    "D'ulm-2A",
    "новый",
    "4 rios",
]
_INVALID_TIMESTAMPS = [
    "2023-02-30 10:00:00",
    "2023-01-05",
    "0000-01-01 00:00:00",
    " 2023-01-05 10:00:00",
]
_TEXTS = [
    "No Title",
    "  ",
    'said "fine",\r\nthen left',
    "back\\slash\n\nend 🙂",
    "cr at end\r",
    None,
]


def timestamp_string(days_ago: float = 0, seconds: int = 0) -> str:
    """Return :data:`LATEST` minus the given offset, in the export timestamp format."""
    return f"{LATEST - timedelta(days=days_ago, seconds=seconds):%Y-%m-%d %H:%M:%S}"


def make_order(
    order_id: str | None, customer_id: str | None, purchased_at: str, status="delivered"
) -> tuple:
    """Build a complete raw order with every timestamp set to the purchase time."""
    return (order_id, customer_id, status, *[purchased_at] * 5)


def make_customer(customer_id: str | None, person_id: str | None) -> tuple:
    """Build a complete raw customer record."""
    return (customer_id, person_id, 100, "rio", "rj")


def numbered(rows: list[tuple]) -> list[tuple]:
    """Prepend an increasing, non-consecutive row number to each row."""
    return [(3 * position + 1, *row) for position, row in enumerate(rows)]


def make_export(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a raw table from the given rows, numbered in input order."""
    return literal_table(spark, numbered(rows), export_schema(name))


def exports(spark: SparkSession, **tables: list[tuple]) -> dict[str, DataFrame]:
    """Build all raw tables; omitted tables are empty."""
    return {
        name: make_export(spark, name, tables.get(name, [])) for name in EXPORT_COLUMNS
    }


def write_export(path: Path, name: str, numbered_rows: list[tuple]) -> None:
    """Write rows that already include a row number to a single Parquet file."""
    columns = {"row_no": "bigint", **EXPORT_COLUMNS[name]}
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    records = [dict(zip(columns, row, strict=True)) for row in numbered_rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_exports(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all raw tables as Parquet; omitted tables are empty."""
    for name in EXPORT_COLUMNS:
        write_export(folder / f"{name}.parquet", name, numbered(tables.get(name, [])))
    return str(folder)


def write_csv_exports(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all raw tables as CSV files."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in EXPORT_COLUMNS.items():
        with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([columns, *tables.get(name, [])])
    return str(folder)


def make_skewed_exports(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate exports where a third of foreign keys share a hot key and any column may be null."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def random_timestamp() -> str:
        if rng.random() < 0.03:
            return choice(_INVALID_TIMESTAMPS)
        return timestamp_string(
            choice([0, 30, 60, 180, 360, *range(1, 700, 23)]), choice([0, 0, 1, 9001])
        )

    def random_amount() -> float:
        return choice([NAN, 0.0, -4.5, 9e4, *[round(rng.uniform(5, 300), 2)] * 30])

    def random_location() -> tuple:
        return rng.randrange(6), choice(_CITIES), choice(["rj", "RJ", "Sp"])

    def add_duplicates_and_nulls(rows: list[tuple]) -> list[tuple]:
        first, *rest = rows
        rest += rng.sample(rest, len(rows) // 8)
        rng.shuffle(rest)
        return [first] + [
            tuple(None if rng.random() < 0.02 else v for v in row) for row in rest
        ]

    statuses = ["delivered"] * 6 + ["shipped", "Shipped", "returned"]
    orders = [make_order("o0", "c0", timestamp_string(200))]
    orders += [
        (
            f"o{n}",
            skewed_key("c", 260),
            choice(statuses),
            *(random_timestamp() for _ in range(5)),
        )
        for n in range(300)
    ]
    orders += [
        (
            f"new{n}",
            "c1",
            "created",
            timestamp_string(-5),
            None,
            None,
            None,
            random_timestamp(),
        )
        for n in range(3)
    ]
    categories = ["casa", "CASA", " casa", "jogos", "pc_GEAR 2nd", "livros", None]
    return {
        "raw_orders": add_duplicates_and_nulls(orders),
        "raw_customers": add_duplicates_and_nulls(
            [
                (f"c{n % 250}", skewed_key("p", 150), *random_location())
                for n in range(270)
            ]
        ),
        "raw_order_items": add_duplicates_and_nulls(
            [
                (
                    skewed_key("o", 320),
                    choice([1, 1, 2]),
                    skewed_key("g", 45),
                    skewed_key("s", 12),
                    random_timestamp(),
                    random_amount(),
                    1.5,
                )
                for _ in range(240)
            ]
        ),
        "raw_payments": add_duplicates_and_nulls(
            [
                (
                    f"o{rng.randrange(310)}",
                    1,
                    choice(["pay_in_4x", "CARD", "card"]),
                    choice([0, 1, 6]),
                    random_amount(),
                )
                for _ in range(420)
            ]
        ),
        "raw_reviews": add_duplicates_and_nulls(
            [
                (
                    f"r{n}",
                    f"o{rng.randrange(310)}",
                    choice([1, 4, 5]),
                    choice(_TEXTS),
                    choice(_TEXTS),
                    random_timestamp(),
                    random_timestamp(),
                )
                for n in range(260)
            ]
        ),
        "raw_products": add_duplicates_and_nulls(
            [
                (
                    skewed_key("g", 40),
                    choice(categories),
                    9,
                    90,
                    1,
                    random_amount(),
                    2.0,
                    2.0,
                    NAN,
                )
                for _ in range(60)
            ]
        ),
        "raw_sellers": add_duplicates_and_nulls(
            [(skewed_key("s", 10), *random_location()) for _ in range(20)]
        ),
        "raw_geolocation": add_duplicates_and_nulls(
            [
                (
                    rng.randrange(5),
                    random_amount(),
                    choice([1.0, 2.0, 7.0]),
                    *random_location()[1:],
                )
                for _ in range(90)
            ]
        ),
        "raw_category_translation": [
            ("casa", "home_decor"),
            ("casa", "HOME"),
            ("jogos", None),
            ("jogos", "games"),
            (None, "no_category"),
            ("unused", "unused"),
        ],
    }
