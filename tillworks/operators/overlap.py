"""Exact set-similarity join: find the item pairs that meet a group overlap threshold.

Small groups produce a bounded number of pairs, so their co-occurrences are counted directly.
Large groups use prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in
Data Cleaning", 2006): an item that requires an overlap of t defers its t - 1 largest groups,
because any qualifying pair must also co-occur in another group. Deferred groups are then checked
only for the candidate pairs that can still qualify. The largest groups therefore never generate
pairs, but all counts remain exact.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.frames import spread
from tillworks.operators.incidence import SMALL_GROUP_LIMIT, IncidenceIndex
from tillworks.sources.scratch import materialize

_PAIR_COLUMNS = ("item", "item_groups", "other", "other_groups")


def find_overlapping_pairs(
    index: IncidenceIndex, min_shared: int = 1, min_jaccard: float = 0
) -> DataFrame:
    """Return the item pairs that meet both the ``min_shared`` and ``min_jaccard`` thresholds.

    Each pair appears once, with the less frequent item first. The output columns are item,
    item_groups, other, other_groups and shared (the number of groups in common).
    """
    # Use integer arithmetic so that rounding cannot reject a pair exactly at the threshold.
    numerator, denominator = (
        Fraction(min_jaccard).limit_denominator().as_integer_ratio()
    )

    def meets_thresholds(overlap: str) -> str:
        union_size = f"item_groups + other_groups - {overlap}"
        return f"{overlap} >= {min_shared} AND {overlap} * {denominator} >= ({union_size}) * {numerator}"

    def count_overlap(cooccurrences: DataFrame) -> DataFrame:
        # The group count of the less frequent item is an upper bound on the overlap.
        eligible = cooccurrences.filter(meets_thresholds("item_groups"))
        return eligible.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))

    min_support_filter = f"item_groups >= {min_shared}"
    cooccurrences = _generate_small_group_pairs(
        index.small.filter(min_support_filter)
    ).drop("crowd")
    if index.crowded is None:
        return count_overlap(cooccurrences).filter(meets_thresholds("shared"))

    required_overlap = f"greatest({min_shared}, (item_groups * {numerator} + {denominator - 1}) div {denominator})"
    large_groups = _mark_deferred_groups(
        index.crowded.filter(min_support_filter), required_overlap
    )
    cooccurrences = cooccurrences.unionByName(
        _generate_blocked_pairs(large_groups.filter("NOT set_aside"))
    )
    candidates = _with_max_overlap_gain(
        count_overlap(cooccurrences), large_groups
    ).filter(meets_thresholds("(shared + gain)"))
    return _add_deferred_overlap(candidates, large_groups).filter(
        meets_thresholds("shared")
    )


def cooccurrences_of_small_group_pairs(index: IncidenceIndex) -> DataFrame:
    """Return co-occurrences in groups of any size for pairs that share at least one small group.

    The result has one row per pair and group, with the pair columns and the group size (``crowd``).
    """
    cooccurrences = _generate_small_group_pairs(index.small)
    if index.crowded is None:
        return cooccurrences
    large_group_cooccurrences = (
        cooccurrences.select(*_PAIR_COLUMNS)
        .distinct()
        .join(index.crowded.select("item", "group", "crowd"), "item")
        .join(
            index.crowded.selectExpr("item AS other", "group"),
            ["other", "group"],
            "semi",
        )
    )
    return cooccurrences.unionByName(large_group_cooccurrences.drop("group"))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions: (item, other) and (other, item)."""
    original = ", ".join(_PAIR_COLUMNS)
    swapped = ", ".join(
        f"{old} AS {new}"
        for old, new in zip(_PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS)
    )
    measures = pairs.drop(*_PAIR_COLUMNS).columns
    return pairs.selectExpr(
        f"inline(array(struct({original}), struct({swapped})))", *measures
    )


def _generate_small_group_pairs(small_groups: DataFrame) -> DataFrame:
    """Generate all pairs in each small group. The size limit bounds array size and pair count."""
    return (
        spread(small_groups, "group")
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_groups", "item"))).alias(
                "members"
            )
        )
        .selectExpr("members", "posexplode(members) AS (place, first)")
        .selectExpr(
            "first.item",
            "first.item_groups",
            "size(members) AS crowd",
            "inline(slice(members, place + 2, size(members))) AS (other_groups, other)",
        )
    )


def _mark_deferred_groups(large_groups: DataFrame, required_overlap: str) -> DataFrame:
    """Flag up to ``required_overlap`` - 1 of each item's largest groups as ``set_aside``.

    Groups of equal size get the same flag, so one ``cutoff`` size per item defines the deferred set.
    """
    size_desc_window = Window.partitionBy("item").orderBy(F.desc("crowd"))
    cutoffs = (
        large_groups.groupBy("item", "item_groups", "crowd")
        .count()
        .withColumn("this_large", F.sum("count").over(size_desc_window))
        .filter(f"this_large < {required_overlap}")
        .groupBy("item")
        .agg(F.min("crowd").alias("cutoff"))
    )
    with_cutoffs = large_groups.join(materialize(cutoffs, "cutoffs"), "item", "left")
    return with_cutoffs.selectExpr("*", "(crowd >= cutoff) IS TRUE AS set_aside")


def _generate_blocked_pairs(large_groups: DataFrame) -> DataFrame:
    """Self-join the non-deferred rows of large groups, split into blocks for parallelism."""
    num_blocks = f"(crowd div {SMALL_GROUP_LIMIT} + 1)"
    blocked = large_groups.selectExpr(
        "group", f"pmod(xxhash64(item), {num_blocks}) AS block", "item", "item_groups"
    )
    replicated = large_groups.selectExpr(
        "group",
        f"explode(sequence(0L, {num_blocks} - 1)) AS block",
        "item AS other",
        "item_groups AS other_groups",
    )
    return (
        spread(replicated, "group", "block")
        .join(blocked.hint("merge"), ["group", "block"])
        .filter(
            "item_groups < other_groups OR item_groups = other_groups AND item < other"
        )
        .select(*_PAIR_COLUMNS)
    )


def _with_max_overlap_gain(pairs: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Add an upper bound on uncounted overlap (``gain``) and the item that deferred it (``asker``).

    Every uncounted shared group is among the deferred groups of the item with the lower cutoff.
    """
    deferred_counts = large_groups.filter("set_aside").groupBy("item", "cutoff").count()
    for side in ("item", "other"):
        deferred_struct = (
            f"struct(cutoff, count AS gain, item AS asker) AS {side}_reserve"
        )
        pairs = pairs.join(
            deferred_counts.selectExpr(f"item AS {side}", deferred_struct), side, "left"
        )
    min_cutoff_side = "least(item_reserve, other_reserve)"
    return pairs.selectExpr(
        *_PAIR_COLUMNS,
        "shared",
        f"coalesce({min_cutoff_side}.gain, 0) AS gain",
        f"{min_cutoff_side}.asker AS asker",
    )


def _add_deferred_overlap(pairs: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Add to ``shared`` the deferred groups of ``asker`` that also contain the paired item."""
    deferred_groups = large_groups.filter("set_aside").selectExpr(
        "item AS asker", "group"
    )
    memberships = large_groups.selectExpr("group", "item AS partner", "true AS found")
    return (
        pairs.selectExpr("*", "IF(asker = item, other, item) AS partner")
        .join(deferred_groups, "asker", "left")
        .join(memberships, ["group", "partner"], "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("shared") + F.count("found")).alias("shared"))
    )
