"""Null-safe joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``rows`` on ``keys`` using null-safe equality.

    Null-safe join keys also force a separate exchange on each side, even one just aggregated on
    the same keys. Adaptive query execution needs that exchange to split skewed partitions; if
    ``table`` is small at runtime, it uses a broadcast join instead.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
