"""Prune rows that cannot match before a join or aggregation shuffles them.

The Bloom filter is stored as a table of 64-bit words. Its size is bounded regardless of the number
of keys, so it can always be broadcast. More keys only raise the false positive rate, passing more
rows on to the exact match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_INDEX_BITS = 20
_BLOOM_WORD_INDEX = f"shiftrightunsigned(_hash, {64 - _WORD_INDEX_BITS})"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(3)
)


def with_bloom_match(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``may_match``: true for rows whose ``keys`` occur in ``build_df`` and for false positives.

    The keys must have the same types on both sides. Matching is null-safe.
    """
    key_hash = F.xxhash64(*keys).alias("_hash")
    bloom_filter = (
        build_df.select(key_hash)
        .groupBy(F.expr(_BLOOM_WORD_INDEX).alias("_word"))
        .agg(F.bit_or(F.expr(_BLOOM_BIT_MASK)).alias("_marks"))
    )
    return (
        probe_df.select("*", key_hash)
        .join(F.broadcast(bloom_filter), F.expr(f"_word = {_BLOOM_WORD_INDEX}"), "left")
        .withColumn(
            "may_match", F.expr(f"(({_BLOOM_BIT_MASK}) & ~coalesce(_marks, 0)) = 0")
        )
        .drop("_hash", "_word", "_marks")
    )


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``build_df``, plus false positives, without shuffling them."""
    return (
        with_bloom_match(probe_df, build_df, keys).filter("may_match").drop("may_match")
    )
