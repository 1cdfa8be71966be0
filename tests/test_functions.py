"""Tests for column expressions on synthetic boundary values and invalid inputs."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.shop import BAD_DATES, BAD_TIMES, INFINITY, NAN
from tillworks.functions import lines, money, text, times
from tillworks.schemas import PURCHASE

NEW_YORK_DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 7)


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn("value")).collect()]

    return evaluate


def test_parse_date_requires_valid_date_in_exact_format(apply):
    invalid = [*BAD_DATES, "2024-03-02\n", "2024-03-2T", "٢٠٢٤-03-02"]
    assert apply(times.parse_date, ["2024-02-29", *invalid]) == [date(2024, 2, 29)] + [
        None
    ] * len(invalid)


def test_parse_date_supports_custom_format(apply):
    parsed = apply(
        lambda col: times.parse_date(col, "dd.MM.yyyy"), ["29.02.2024", "2024-02-29"]
    )
    assert parsed == [date(2024, 2, 29), None]


def test_parse_event_time_ignores_session_time_zone(apply):
    parsed = apply(times.parse_event_time, [str(NEW_YORK_DST_GAP_TIME), *BAD_TIMES])
    assert parsed == [NEW_YORK_DST_GAP_TIME] + [None] * len(BAD_TIMES)


def test_strict_parsing_raises_on_invalid_text_but_allows_null(apply):
    def parse_strict(col):
        return times.parse_event_time(col, strict=True)

    assert apply(parse_strict, [str(NEW_YORK_DST_GAP_TIME), None]) == [
        NEW_YORK_DST_GAP_TIME,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Unparsable timestamp: 'pending'"):
        apply(parse_strict, ["pending"])


def test_bucket_start_is_inclusive_and_handles_pre_epoch_timestamps(apply):
    timestamps = [
        NEW_YORK_DST_GAP_TIME,
        datetime(2025, 1, 1, 0, 0, 10),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    assert apply(
        lambda col: times.bucket_start(col, 10), timestamps, "timestamp_ntz"
    ) == [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 1, 1, 0, 0, 10),
        datetime(1969, 12, 31, 23, 59, 50),
    ]


def test_currency_labels_truncate_toward_zero(apply):
    labels = {1025.9: "$1025", -3.7: "$-3", -0.4: "$0", -(2.0**63): f"$-{2**63}"}
    labels |= dict.fromkeys([None, NAN, INFINITY, -INFINITY, 2.0**63, -1e19])
    assert apply(money.whole_currency, labels, "double") == list(labels.values())


def test_match_key_normalizes_case_and_spaces(apply):
    names = [" CRÈME  Pot ", "Crème pot", "crème\tpot", "STRAßE", None]
    assert apply(text.match_key, names) == [
        "crème pot",
        "crème pot",
        "crème\tpot",
        "straße",
        None,
    ]


def test_csv_field_count_ignores_quoted_delimiters(apply):
    counts = {
        "a": 1,
        ",,": 3,
        '"a,b",c': 2,
        r'"a\",b",c': 2,
        'a 12",b': 2,
        'a,"open,end': 2,
    }
    counts['"' + r"\"," * 50_000 + '",b'] = 2
    assert apply(lines.csv_field_count, counts) == list(counts.values())


@pytest.mark.parametrize(
    ("check", "passing", "failing"),
    [
        (lines.is_number, ["12.500", "-1.25E+01", ".5"], ["$5", "1,5", "1e", "."]),
        (lines.is_number, ["NaN", "-Infinity"], ["nan", "Inf"]),
        (
            lines.is_int32,
            ["+7", "007", "-2147483648"],
            ["2.0", "two", "2147483648", " 7"],
        ),
    ],
)
def test_numeric_string_validation(apply, check, passing, failing):
    assert apply(check, passing + failing) == [True] * len(passing) + [False] * len(
        failing
    )


def test_parse_json_object_requires_single_complete_object(apply):
    invalid = ['{"price":', "{} x", "{},{}", "{}] x", "{},null]"]
    invalid += ["[{}]", "null", "1", "{'price': 1}"]
    wrong_type = ' {"user_id": "u1", "price": 3, "extra": [1]} '
    parsed = apply(
        lambda col: lines.parse_json_object(col, PURCHASE), ["{}", wrong_type, *invalid]
    )
    assert parsed == [(None,) * 5, (None, None, 3.0, None, None)] + [None] * len(
        invalid
    )
