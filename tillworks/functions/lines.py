"""Column functions for parsing and validating single lines of CSV or JSON."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StructType,
)

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.schemas import build_schema

# Even a permissive read fails on a line with more fields than maxColumns.
CSV_OPTIONS = {"mode": "PERMISSIVE", "maxColumns": "1000000"}
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_FIELD = r'(?<![^,])"(?:[^"\\]++|\\.)*+"?'
_NUMBER = r"^(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN)\z"
_DIGITS = r"^[+-]?\d++\z"
# Randomized so that it cannot collide with a field name in the input.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def csv_field_count(line: ColumnOrName) -> Column:
    """Count the fields in a CSV line. Quoted fields may contain commas and backslash escapes."""
    line = as_column(line)
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def is_number(text: ColumnOrName) -> Column:
    """Check for a number in decimal or scientific notation, NaN or Infinity. Null stays null."""
    return as_column(text).rlike(_NUMBER)


def is_int32(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a 32-bit integer with an optional sign. Null stays null."""
    text = as_column(text)
    return F.when(
        text.isNotNull(), text.rlike(_DIGITS) & text.try_cast("int").isNotNull()
    )


def to_string_schema(schema: StructType) -> str:
    """Return a DDL schema with the same column names and every type set to string."""
    return ", ".join(f"{name} string" for name in schema.names)


def cast_csv_columns(schema: StructType) -> list[Column]:
    """Cast CSV columns read with :func:`to_string_schema` to their types in ``schema``.

    Invalid values become null. This is stricter than Spark's CSV parser, which also accepts
    ``12.5d``, ``0x1p3`` and ``Inf`` as numbers.
    """
    validators = {DoubleType(): is_number, IntegerType(): is_int32}
    columns = []
    for field in schema:
        value = F.col(field.name).try_cast(field.dataType)
        is_valid = validators.get(field.dataType)
        columns.append(
            (F.when(is_valid(field.name), value) if is_valid else value).alias(
                field.name
            )
        )
    return columns


def parse_json_object(
    line: ColumnOrName, schema: StructType, strict: bool = False
) -> Column:
    """Parse ``line`` into a struct, or return null if it is not exactly one complete JSON object.

    Fields of the wrong type become null. NaN and Infinity are valid numbers unless ``strict``.
    """
    objects = _parse_array(F.concat(F.lit("["), line, F.lit("]")), schema, strict)
    return _evaluate_once(
        objects, lambda parsed: F.when(F.size(parsed) == 1, parsed[0])
    )


def parse_json_records(line: ColumnOrName, schema: StructType) -> Column:
    """Parse a JSON object or array of objects into an array. Other input returns ``[null]``."""
    line = as_column(line)
    records = F.when(line.rlike(r"^\s*+\["), _parse_array(line, schema))
    return F.coalesce(records, F.array(parse_json_object(line, schema)))


def _parse_array(text: Column, schema: StructType, strict: bool = False) -> Column:
    """Parse ``text``, or return null if it is not exactly one JSON array of objects.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped as ``[text, sentinel]`` and accepted only if the sentinel parses as the second element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',[{{"{_END_SENTINEL}":true}}]]'))
    element_schema = build_schema(schema, **{_END_SENTINEL: BooleanType()})
    options = JSON_OPTIONS | {"allowNonNumericNumbers": str(not strict)}

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.get(F.get(parsed, 1), 0)[_END_SENTINEL]
        objects = F.transform(
            parsed[0], lambda element: element.dropFields(_END_SENTINEL)
        )
        return F.when(has_sentinel & F.forall(F.get(parsed, 0), F.isnotnull), objects)

    return _evaluate_once(
        F.from_json(wrapped, ArrayType(ArrayType(element_schema)), options), unwrap
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
