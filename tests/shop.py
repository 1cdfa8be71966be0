"""Small retail dataset for tests. All rows, including the corrupt ones, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.schemas import PURCHASE, RAW_TRANSACTION
from tillworks.sources.tables import TABLE_SCHEMAS, table_path

NAN = float("nan")
INFINITY = float("inf")
HEADER = ",".join(RAW_TRANSACTION.names)

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "007",
    "Desk Lamp",
    "desk lamp",
    " Desk  Lamp ",
    "Crème",
    "Crème",
    "\U0001f319 Glow",
    "～ Wave",
    'Shredder 12", Matte',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn",
    "50% off: a/b=c",
    "__HIVE_DEFAULT_PARTITION__",
    "draft._COPYING_",
    "long " * 80,
]
BAD_DATES = [
    None,
    "",
    "2024-3-2",
    "2024/03/02",
    "2023-02-29",
    " 2024-03-02",
    "2024-03-02 10:00:00",
]
BAD_TIMES = [
    None,
    "",
    "pending",
    "2025-03-09T02:30:00",
    "2025-03-09 02:30:00Z",
    "2025-02-30 02:30:00",
    "2025-03-09 24:00:00",
    "2025-3-9 02:30:00",
]

DIRTY_CSV = [
    HEADER,
    "T01,C1,Laptop,Computing,1000.00,2,2024-01-05",
    "T01,C1,Laptop,Computing,1.0E+03,+2,2024-01-05",
    "T01,C1,Laptop,Computing,1000.00,1,2024-01-05",
    '"T02","C2","Mouse 3\\", grey","Accessories","25.50","4","2024-02-29"',
    "",
    'T03,C2,,"",10.00,3,2024-03-01',
    ",C3,Phone,Electronics,500.00,1,2024-03-02",
    "T05,,Phone,Electronics,500.00,1,2024-03-02",
    'T06,C3,Phone,Electronics,"12,50",1,2024-03-02',
    "T07,C3,Phone,Electronics,NaN,1,2024-03-02",
    "T08,C3,Phone,Electronics,500.00,2.0,2024-03-02",
    "T09,C3,Phone,Electronics,$5,2147483648,2024-03-02",
    "T10,C3,Phone,Electronics,500.00,-1,2024-03-02",
    "T11,C3,Phone,Electronics,500.00,1,2023-02-29",
    HEADER,
    "T14,C3,Phone,Electronics,500.00,1",
    "T15,C3,Phone,Electronics,500.00,3,2024-03-02,extra",
]
MALFORMED_JSON = [
    "",
    "{}",
    "upstream timed out",
    '{"user_id": 6, "product":',
    '{"user_id": "6", "product": "Mouse", "price": 3, "city": "A"}',
    '{"user_id": 6, "price": "3", "timestamp": 1741487400, "device": {"flags": [1, 2]}}',
    '{"user_id": 9007199254740993, "price": 2.5, "timestamp": "2025-03-09 02:30:00"}',
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables to ``data_dir``; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate low-cardinality tables so that ties, duplicates and boundary cases are common."""
    rng = random.Random(7)
    raw = [_random_order_line(rng) for _ in range(1500)] + _make_wholesale_orders()
    raw += rng.choices(raw, k=100) + [raw[0]] * 300 + [(None,) * 7] * 2
    delivery_rows = rng.choices(raw, k=40) + [
        _random_order_line(rng) for _ in range(60)
    ]
    purchases = [random_purchase(rng) for _ in range(1200)]
    purchases += rng.choices(purchases, k=60) + [(None,) * 5] * 2
    json_lines = [
        json.dumps(dict(zip(PURCHASE.names, row))) for row in purchases[:90]
    ] + MALFORMED_JSON
    csv_files = {
        "export 1.csv": ["", *DIRTY_CSV],
        "_hidden/é*.csv": ["Txn,Customer", *DIRTY_CSV[3:9]],
        "header-only.csv": [HEADER],
        "blank.csv": [""],
    }
    json_files = {
        "a+b %20.json": json_lines[:40],
        ".dot:[1].json": json_lines[30:],
        "": json_lines[:1],
        "blank.json": [""],
    }
    return {
        "raw_transactions": raw,
        "transaction_deliveries": [
            (*row, number)
            for number in (-3, 0, 9)
            for row in rng.choices(delivery_rows, k=60)
        ],
        "transaction_csv_lines": _number_lines(csv_files),
        "landed_purchases": [(*row, _random_timestamp(rng)) for row in purchases],
        "legacy_purchases": [
            (u, city, name, price) for u, name, price, city, _ in purchases[:30]
        ],
        "purchase_json_lines": [
            (*line, _random_timestamp(rng)) for line in _number_lines(json_files)
        ],
    }


def random_purchase(rng: random.Random) -> tuple:
    """Generate a purchase whose event time is independent of its ingestion time."""
    timestamp = (
        rng.choice(BAD_TIMES) if rng.random() < 0.08 else str(_random_timestamp(rng))
    )
    return (
        rng.choice([None, 7, 7, 7, 2**40, rng.randrange(30), rng.randrange(30)]),
        rng.choice(EDGE_CASE_NAMES),
        rng.choice([None, NAN, 0.0, -4.0, 1.25, 8.0, 8.0, 20.5, 400.0]),
        rng.choice(
            [None, "", "Ash", "Ash", "Ash", "Ash", "ash", "Birch", "\U0001f319", "～"]
        ),
        timestamp,
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Generate a timestamp in a range that spans midnight and New York's DST gap."""
    seconds = rng.randrange(40) * 600 + rng.choice([0, 0, 1, 9, 10, 299])
    return datetime(2025, 3, 8, 22) + timedelta(seconds=seconds)


def _random_order_line(rng: random.Random) -> tuple:
    day = date(2024, 1, 25) + timedelta(
        days=rng.choice([0, 1, 6, 7, 35, 100, 366, 408, 409])
    )
    return (
        rng.choice([None, ""]) if rng.random() < 0.02 else f"T{rng.randrange(500)}",
        rng.choice(
            [None, "", "guest", "guest", *(f"C{rng.randrange(90)}" for _ in range(6))]
        ),
        rng.choice(EDGE_CASE_NAMES),
        rng.choice([None, "Office", "Office", rng.choice(EDGE_CASE_NAMES)]),
        rng.choice(
            [None, NAN, 0.0, -1.0, 0.5, 2.5, 40.0, 99.75, *[10.0] * 8, *[12.25] * 4]
        ),
        rng.choice([None, 0, -1, *[1, 2, 3] * 6]),
        rng.choice(BAD_DATES) if rng.random() < 0.05 else str(day),
    )


def _make_wholesale_orders() -> list[tuple]:
    """Build three orders with overlapping products, each too large to count as a regular basket."""
    return [
        (f"W{start}", "guest", name, "Parts", 1.5, 1, "2024-01-25")
        for start, end in ((0, 140), (100, 250), (135, 300))
        for name in ["Desk Lamp", *(f"Part {part}" for part in range(start, end))]
    ]


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
