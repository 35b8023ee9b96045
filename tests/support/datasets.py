"""Builders for raw test tables. All names and contact details are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import run_sql
from tillhouse.sources.schemas import MONEY, OPTIONAL_SOURCES, SOURCE_SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "MONEY": pa.decimal128(12, 2),
    "TIMESTAMP_LTZ": pa.timestamp("us", "UTC"),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the named source's schema, padding short rows with nulls."""
    fields = [
        field.split()
        for field in SOURCE_SCHEMAS[name].replace(MONEY, "MONEY").split(",")
    ]

    def cast_value(value, dtype):
        return Decimal(str(value)) if dtype == "MONEY" and value is not None else value

    return pa.Table.from_pylist(
        [
            {column: cast_value(v, dtype) for (column, dtype), v in zip(fields, row)}
            for row in rows
        ],
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write tables to a landing folder. Omitted required tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS.keys() - set(OPTIONAL_SOURCES) | tables.keys():
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def copy_with_overrides(source: str, folder: Path, **queries: str) -> str:
    """Copy a landing folder's required tables, overriding some with DuckDB queries over it."""
    for name in SOURCE_SCHEMAS.keys() - set(OPTIONAL_SOURCES):
        table = run_sql(queries.get(name, f"FROM {name}"), source)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_calendar_row(date_key: int, day: date, holiday: str = "N") -> tuple:
    month_seq = day.year * 12 + day.month
    quarter = (day.month + 2) // 3
    return (
        date_key,
        f"D{date_key}",
        day,
        month_seq,
        day.year,
        day.month,
        quarter,
        f"{day:%A}",
        holiday,
    )


# Dates on and around month ends, year ends, a leap day and job cutoffs.
DAYS = [
    date(2022, 11, 30),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 1, 9),
    date(2023, 6, 14),
    date(2023, 6, 15),
    date(2023, 10, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 9, 30),
    date(2024, 10, 1),
    date(2024, 12, 1),
]
LABELS = [
    None,
    "",
    " ",
    "Alpha",
    "Alpha ",
    " Alpha",
    "ALPHA",
    "\tA",
    "Ü",
    "U\u0308",
    "Unknown",
]
AMOUNTS = [
    None,
    0,
    "0.01",
    "0.05",
    "1.01",
    "-1.01",
    "2.01",
    "33.33",
    "-33.33",
    "9999999.99",
]
QUANTITIES = [None, -2, 0, 1, 1, 2, 3, 8, 40]
FLAGS = [None, "Y", "N", "y", "Y ", ""]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write small tables densely mixing nulls, duplicates, ties, orphan keys and a valid key 0."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(max_key: int) -> int | None:
        return choice([None, *range(max_key + 2)])

    def random_timestamp() -> datetime:
        day = choice(DAYS)
        offset = choice(
            [timedelta(0), timedelta(hours=7), timedelta(days=30), timedelta(days=-90)]
        )
        return (
            utc(day.year, day.month, day.day)
            + offset
            + timedelta(microseconds=choice([-1, 0, 1]))
        )

    def random_contact() -> str | None:
        n = rng.randrange(150)
        variants = [f"p{n}@example.test", f" P{n}@Example.test", f"Ä{n}", f"ä{n}"]
        return choice([None] * 20 + ["", "  "] + variants)

    def random_labels(count: int) -> list[str | None]:
        return [choice(LABELS) for _ in range(count)]

    def random_amounts(count: int) -> list:
        return [choice(AMOUNTS) for _ in range(count)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        redelivered = [
            (*row[:-1], random_timestamp()) for row in rng.sample(rows, len(rows) // 8)
        ]
        all_rows = rows + redelivered + rng.sample(rows, len(rows) // 8)
        return rng.sample(all_rows, len(all_rows))

    def make_store_sale() -> tuple:
        keys = (
            choice(range(40)),
            choice(range(14)),
            random_key(30),
            random_key(14),
            random_key(len(DAYS)),
            random_key(6),
        )
        return (*keys, choice(QUANTITIES), *random_amounts(3), random_timestamp())

    def make_direct_sale() -> tuple:
        channel = choice(["Web", "Web", "Catalog", "Catalog", "web", "Store", "Phone"])
        keys = (
            choice(range(14)),
            random_key(30),
            random_key(2),
            random_key(2),
            random_key(2),
            random_key(len(DAYS)),
        )
        return (
            choice(range(15)),
            channel,
            *keys,
            choice(QUANTITIES),
            *random_amounts(2),
            random_timestamp(),
        )

    def make_return() -> tuple:
        channel = choice(["Store", "Store", "Store", "Web", "Catalog", "store"])
        keys = (
            choice(range(14)),
            random_key(30),
            random_key(14),
            random_key(7),
            random_key(len(DAYS)),
        )
        return (
            choice(range(25)),
            channel,
            *keys,
            choice(QUANTITIES),
            *random_amounts(1),
            random_timestamp(),
        )

    def make_inventory_row() -> tuple:
        keys = (
            choice(range(len(DAYS) + 1)),
            choice([0, 1, 2, 3, 4, 13]),
            choice([0, 15, 16, 17, 99]),
        )
        return (*keys, choice([None, -1, 0, 0, 0, 1, 7, 120]), random_timestamp())

    def make_customer_update(update_id: int) -> tuple:
        location = (
            choice([None, "Alpha", "Alpha ", "Unknown City"]),
            choice([None, "Alpha"]),
        )
        profile = (choice([None, "Alpha"]), choice([None, "Gold", "Gold", "gold"]))
        changed_at = choice([None, *(random_timestamp() for _ in range(12))])
        identity = (
            update_id,
            choice([None, *range(12), *range(22, 36)]),
            choice(LABELS),
        )
        return (
            *identity,
            *location,
            *profile,
            random_contact(),
            random_contact(),
            changed_at,
            random_timestamp(),
        )

    def make_facility(facility_id: int) -> tuple:
        facility_type = (
            "store"
            if facility_id < 14
            else "Store" if facility_id == 14 else "warehouse"
        )
        size = (random_key(3), choice([None, 0, 3, 800]))
        return (
            facility_id,
            facility_type,
            f" F{facility_id} ",
            choice(LABELS),
            *size,
            *random_labels(3),
        )

    updates = [make_customer_update(update_id) for update_id in range(260)]
    return write_tables(
        folder,
        store_sales=add_duplicates([make_store_sale() for _ in range(900)]),
        direct_sales=add_duplicates([make_direct_sale() for _ in range(400)]),
        channel_returns=add_duplicates([make_return() for _ in range(300)]),
        inventory=add_duplicates([make_inventory_row() for _ in range(700)]),
        item=[
            (n, f"I{n // 2}", choice(LABELS), *random_amounts(2), *random_labels(3))
            for n in range(12)
        ],
        customer_master=[
            (
                n,
                f" C{n}",
                *random_labels(2),
                random_contact(),
                choice(LABELS),
                random_key(7),
                *random_labels(5),
            )
            for n in range(30)
        ],
        customer_updates=rng.sample(
            updates + updates[::7], len(updates + updates[::7])
        ),
        customer_demographics=[
            (n, choice([None, "F", "M", "f ", ""]), *random_labels(3)) for n in range(8)
        ],
        date_dim=[
            make_calendar_row(n, day, choice(["Y", "N", "y"]))
            for n, day in enumerate(DAYS)
        ],
        facility=[make_facility(facility_id) for facility_id in range(19)],
        promotion=[
            (
                n,
                f"P{n} ",
                choice(LABELS),
                choice(AMOUNTS),
                *(choice(FLAGS) for _ in range(4)),
            )
            for n in [*range(6), 50]
        ],
        reason=[(n, f"R{n}", LABELS[n]) for n in range(7)],
    )
