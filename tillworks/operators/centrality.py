"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared groups.

Only small groups are expanded into edges. A large group acts as a hub: its members' contributions
are summed and joined back to each member, so the cost is linear in the group size.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import cached, spread
from tillworks.operators.incidence import IncidenceIndex
from tillworks.operators.joins import lookup
from tillworks.operators.overlap import symmetrize_pairs, find_overlapping_pairs
from tillworks.sources.scratch import materialize


def item_page_rank(
    index: IncidenceIndex, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each connected item's degree (``links``) and its ``score`` after ``iterations``."""
    edges = symmetrize_pairs(find_overlapping_pairs(replace(index, crowded=None)))
    edges = materialize(edges.selectExpr("item", "other", "shared AS weight"), "links")
    large_groups = index.crowded

    weights = edges.select("item", "weight")
    if large_groups is not None:
        weights = weights.union(large_groups.selectExpr("item", "crowd - 1"))
    nodes = materialize(
        weights.groupBy("item").agg(F.sum("weight").alias("weight")), "nodes"
    )
    uniform_score = 1 / max(nodes.count(), 1)

    scores = nodes.withColumn("score", F.lit(uniform_score))
    next_score = (F.col("inflow") * damping + (1 - damping) * uniform_score).alias(
        "score"
    )
    # Cache the edges partitioned and sorted, so each iteration's join only shuffles the scores.
    with cached(
        spread(edges, "item").sortWithinPartitions("item")
    ) as partitioned_edges:
        for _ in range(iterations):
            inflows = _sum_contributions(scores, partitioned_edges, large_groups)
            scores = materialize(inflows.select("item", "weight", next_score), "scores")
    return _compute_degrees(edges, large_groups).join(scores.drop("weight"), "item")


def _sum_contributions(
    scores: DataFrame, edges: DataFrame, large_groups: DataFrame | None
) -> DataFrame:
    """Sum incoming contributions per item. Edges are symmetric, so in-weight equals out-weight."""
    contributions = scores.selectExpr("item", "score / weight AS offer")
    incoming = edges.join(contributions, "item").selectExpr(
        "other AS item", "weight", "offer * weight AS inflow"
    )
    if large_groups is not None:
        incoming = incoming.union(
            _large_group_contributions(large_groups, contributions)
        )
    return incoming.groupBy("item").agg(
        F.sum("weight").alias("weight"), F.sum("inflow").alias("inflow")
    )


def _large_group_contributions(
    large_groups: DataFrame, contributions: DataFrame
) -> DataFrame:
    outgoing = large_groups.join(contributions, "item")
    group_totals = outgoing.groupBy("group").agg(F.sum("offer").alias("pool"))
    return lookup(outgoing, group_totals, ["group"]).selectExpr(
        "item", "crowd - 1", "pool - offer"
    )


def _compute_degrees(edges: DataFrame, large_groups: DataFrame | None) -> DataFrame:
    """Count the distinct items that each item shares a group with.

    Items in the same set of large groups have the same neighbours through them, so these are
    counted once per set, using its lowest item ID as the representative. The set's largest group
    adds its size without being enumerated. Other neighbours go into bitmaps, 64 items per word.
    """
    if large_groups is None:
        return edges.groupBy("item").agg(F.count("*").alias("links"))

    def build_bitmaps(
        df: DataFrame, key_col: str, member_col: str, output_col: str
    ) -> DataFrame:
        by_word = df.groupBy(key_col, F.expr(f"{member_col} div 64 AS word"))
        return by_word.agg(
            F.expr(f"bit_or(shiftleft(1L, int({member_col} % 64))) AS {output_col}")
        )

    item_summaries = materialize(_summarize_large_groups(large_groups), "peers")
    representatives = item_summaries.filter("item = first_item").drop("first_item")
    group_bitmaps = build_bitmaps(large_groups, "group", "item", "members")
    other_group_bitmaps = (
        large_groups.join(
            representatives.selectExpr("item", "group AS largest"), "item"
        )
        .filter("group != largest")
        .join(group_bitmaps, "group")
        .groupBy(
            F.col("item").alias("first_item"), F.col("largest").alias("group"), "word"
        )
        .agg(F.bit_or("members").alias("lesser"))
    )
    large_group_degrees = (
        other_group_bitmaps.join(group_bitmaps, ["group", "word"], "left")
        .selectExpr("first_item", "bit_count(lesser & ~coalesce(members, 0)) AS links")
        .union(representatives.selectExpr("item", "crowd - 1"))
        .groupBy("first_item")
        .agg(F.sum("links").alias("links"))
    )
    small_group_only_counts = (
        build_bitmaps(edges, "item", "other", "partners")
        .join(item_summaries, "item", "left")
        .join(group_bitmaps, ["group", "word"], "left")
        .join(other_group_bitmaps.drop("group"), ["first_item", "word"], "left")
        .selectExpr(
            "item", "bit_count(partners & ~coalesce(members, 0) & ~coalesce(lesser, 0))"
        )
    )
    counts = (
        item_summaries.join(large_group_degrees, "first_item")
        .select("item", "links")
        .union(small_group_only_counts)
    )
    return counts.groupBy("item").agg(F.sum("links").alias("links"))


def _summarize_large_groups(large_groups: DataFrame) -> DataFrame:
    """Return each item's largest group, its size, and the lowest item ID with the same groups.

    Sets of groups are identified by a 128-bit digest to avoid collecting each item's groups.
    """
    digest = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2)))
    items = large_groups.groupBy("item").agg(
        digest.alias("groups"), F.max(F.struct("crowd", "group")).alias("largest")
    )
    representatives = items.groupBy("groups").agg(F.min("item").alias("first_item"))
    return lookup(items, representatives, ["groups"]).select(
        "item", "first_item", "largest.*"
    )
