"""Tests for how the CSV and JSON readers parse edge cases. All input lines are synthetic."""

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tillworks.reports.quality import csv_audit
from tillworks.sources.csv import read_csv_lines, read_raw_csv
from tillworks.sources.landed import read_landed
from tillworks.streaming.files import watch_csv
from tillworks.streaming.ingest import start_ingest
from tillworks.streaming.quarantine import validate_lines
from tillworks.streaming.sinks import DRAIN, append_to_parquet

# (raw CSV value, expected price, expected quantity)
CELLS = [
    ("12.5d", None, None),
    ("12f", None, None),
    ("0x1p3", None, None),
    ("Inf", None, None),
    ("٣", None, None),
    (" 3", None, None),
    ("+3", 3.0, 3),
    ("2.0", 2.0, None),
    (".5", 0.5, None),
    ("1.25E+01", 12.5, None),
    ("2147483648", 2147483648.0, None),
    ("-Infinity", -shop.INFINITY, None),
    ("NaN", shop.NAN, None),
]

NULLS = (None, None, None)
# Maps each input line to the (user_id, price, city) rows expected after ingestion.
JSON_LINES = {
    ' {"user_id": 1, "price": 2, "city": "A"} ': [(1, 2.0, "A")],
    '{"user_id": "2", "price": Infinity, "city": 7}': [(None, shop.INFINITY, "7")],
    '[{"user_id": 3}, {"user_id": 4.5, "price": 4}]': [
        (3, None, None),
        (None, 4.0, None),
    ],
    " [] ": [],
    "  ": [],
    '{"user_id": 5} garbage': [NULLS],
    '{"user_id": 6}{"user_id": 7}': [NULLS],
    '{"user_id": 6},{"user_id": 7}': [NULLS],
    '{"user_id": 8},null]': [NULLS],
    '{"user_id": 8}],[{}]]': [NULLS],
    '[{"user_id": 9}, {"user_id":': [NULLS],
    '[{"user_id": 9}] x': [NULLS],
    "[1, 2]": [NULLS],
    "null": [NULLS],
}


def test_csv_parsing_is_consistent_across_batch_stream_and_audit(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for index, (cell, _, _) in enumerate(CELLS):
        (input_dir / f"{index:02}.csv").write_text(
            f"{shop.HEADER}\n{cell},C,P,K,{cell},{cell},D"
        )
    stream = watch_csv(spark, str(input_dir))
    append_to_parquet(
        stream, output_dir, str(tmp_path / "checkpoint"), DRAIN
    ).awaitTermination()
    for df in (read_raw_csv(spark, str(input_dir)), spark.read.parquet(output_dir)):
        assert_same_rows(
            collect_rows(df.select("transaction_id", "price", "quantity")), CELLS
        )

    audit_df = csv_audit(read_csv_lines(spark, str(input_dir))).orderBy("file_name")
    expected_errors = [
        (price is None, quantity is None) for _, price, quantity in CELLS
    ]
    assert (
        collect_rows(audit_df.select("bad_prices", "bad_quantities")) == expected_errors
    )


def test_json_ingest_yields_one_row_per_object_or_null_row_if_malformed(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/lines.json").write_text("\n".join(JSON_LINES))
    paths = [str(tmp_path / name) for name in ("in", "out", "checkpoint")]
    start_ingest(spark, *paths, DRAIN).awaitTermination()
    landed_df = read_landed(spark, paths[1]).select("user_id", "price", "city")
    assert_same_rows(
        collect_rows(landed_df), [row for rows in JSON_LINES.values() for row in rows]
    )


def test_validation_handles_trailing_text_and_non_finite_prices(spark):
    def make_line(price, suffix=""):
        return f'{{"user_id": 1, "price": {price}, "timestamp": "2024-01-01 00:00:00"}}{suffix}'

    expected = {
        make_line(1): "ok",
        make_line("1e999"): "ok",
        make_line("Infinity"): "bad_price",
        make_line('"Infinity"'): "bad_price",
        make_line("NaN"): "bad_price",
        make_line("-1e999"): "bad_price",
        make_line(1, ",null]"): "malformed",
        f"[{make_line(1)}]": "malformed",
    }
    lines_df = spark.createDataFrame([(text,) for text in expected], "line string")
    assert (
        dict(collect_rows(validate_lines(lines_df).select("line", "verdict")))
        == expected
    )
