"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_key",
        "row",
        "place",
        "id_order",
        "start",
        "size",
        "score",
        "kept",
        "copies",
    ),
    *(
        "position",
        "length",
        "digest",
        "locator",
        "fingerprint",
        "lot",
        "_metadata",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "1234 5678",
    "Ünï çödé ΣΑΣ 漢字 と かな 🙂 e\N{COMBINING ACUTE ACCENT} \xa0no\N{EM SPACE} \x85 \x1c end",
    "it's  two  spaces,\n\n and   we'll\ttab.\r\n<|endoftext|> a.b, c ,d \n",
    "nul\0byte",
    "ab" * 700,
]


def generate_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Return a single line of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return edge-case texts, a very long text, a null ID and a duplicate row, ordered by ID."""
    duplicate = (50, generate_random_text(1, 60))
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=-2),
        (40, generate_random_text(0, 30_000)),
        duplicate,
        duplicate,
    ]
    return [
        *rows,
        (2**40, generate_random_text(2, 30)),
        (None, generate_random_text(1, 60)),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of doc_id, text, extra string and conflicting columns, in row order."""
    fields = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", *extra_columns)),
    ]
    columns = [[row[i] for row in rows] for i in range(len(fields))]
    df = spark.createDataFrame(pa.table(columns, schema=pa.schema(fields))).coalesce(1)
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def sort_by_doc_id(rows: list[Document]) -> list[Document]:
    """Return ``rows`` stably sorted by document ID, nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))
