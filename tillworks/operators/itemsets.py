"""Apriori-style frequent itemset mining using level-wise joins.

After the frequent pairs, each level only checks whether a group contains one more item of a
candidate itemset. Even a group containing every item therefore costs just one row per candidate.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.incidence import IncidenceIndex
from tillworks.operators.overlap import find_overlapping_pairs
from tillworks.sources.scratch import materialize

_PREFIX = "slice(items, 1, size(items) - 1)"
_LAST_ITEM = "element_at(items, -1)"


def mine_frequent_itemsets(index: IncidenceIndex, min_support: int) -> DataFrame:
    """Return ``names`` and ``shared`` for itemsets of size 2+ in ``min_support`` or more groups."""
    itemsets = reduce(DataFrame.union, _iter_itemset_levels(index, min_support))
    exploded = itemsets.selectExpr("*", "explode(items) AS item")
    return (
        index.named(exploded, item="name")
        .groupBy("items", "shared")
        .agg(F.sort_array(F.collect_list("name")).alias("names"))
        .select("names", "shared")
    )


def _iter_itemset_levels(
    index: IncidenceIndex, min_support: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size as ``items`` and support count (``shared``).

    Itemsets are extended from their least frequent item to limit the number of supporting groups.
    """
    pairs = materialize(find_overlapping_pairs(index, min_support), "pairs")
    frequent = pairs.selectExpr("array(item, other) AS items", "shared")
    yield frequent

    candidates = _generate_candidates(frequent, pairs)
    candidate_items = candidates.selectExpr("explode(items) AS item").distinct()
    members = materialize(
        index.members().join(candidate_items, "item", "semi"), "members"
    )
    prefixes = candidates.selectExpr(f"{_PREFIX} AS items").distinct()
    supporting_groups = _find_supporting_groups(
        prefixes, members.selectExpr("group", "array(item) AS items"), members
    )
    while not candidates.isEmpty():
        supporting_groups = materialize(
            _find_supporting_groups(candidates, supporting_groups, members), "holders"
        )
        support_counts = supporting_groups.groupBy("items").agg(
            F.count("*").alias("shared")
        )
        frequent = materialize(
            support_counts.filter(f"shared >= {min_support}"), "sets"
        )
        yield frequent
        candidates = _generate_candidates(frequent, pairs)


def _generate_candidates(frequent: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset by an item that is frequent with both its last item and its prefix."""
    extended = (
        frequent.selectExpr("items", f"{_LAST_ITEM} AS item")
        .join(pairs.select("item", "other"), "item")
        .selectExpr(
            "array_append(items, other) AS items",
            f"array_append({_PREFIX}, other) AS sibling",
        )
        .join(frequent.selectExpr("items AS sibling"), "sibling", "semi")
    )
    return materialize(extended.select("items"), "candidates")


def _find_supporting_groups(
    itemsets: DataFrame, prefix_groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Return (group, items) for groups that contain both an itemset's prefix and its last item."""
    return (
        prefix_groups.withColumnRenamed("items", "prefix")
        .join(
            itemsets.selectExpr(
                "items", f"{_PREFIX} AS prefix", f"{_LAST_ITEM} AS item"
            ),
            "prefix",
        )
        .join(members, ["group", "item"], "semi")
        .select("group", "items")
    )
