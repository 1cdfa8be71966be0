"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.queries.sql import with_shared_ctes
from tillworks.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained ``statement`` in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as db:
        for name in TABLE_SCHEMAS:
            db.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(db.sql(statement))


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run ``statement`` with the shared CTEs and return its rows as tuples."""
    return _table_to_tuples(run_sql(data_dir, with_shared_ctes(statement)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` and the SQL result have the same column names, types and rows."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert _type_names(actual) == _type_names(expected)
    assert_same_rows(_table_to_tuples(actual), _table_to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, using a float tolerance and treating NaNs as equal."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        is_match = (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_values_match, got, wanted))
        )
        assert is_match, f"{got} != {wanted}"


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _type_names(table: pa.Table) -> list[str]:
    return [
        f"list<{t.value_type}>" if pa.types.is_list(t) else str(t)
        for t in table.schema.types
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([0.0 if isinstance(value, float) else value for value in row])
    floats = [value for value in row if isinstance(value, float)]
    return non_float_key, [
        (1, 0.0) if math.isnan(value) else (0, value) for value in floats
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
