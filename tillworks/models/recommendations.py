"""Product recommendations from association rules over customers' purchase histories.

The confidence of a rule A -> B is the fraction of baskets containing A, of any size, that also
contain B. Products that occur in exactly the same large baskets form a bundle. Confidence from
those baskets is stored once per bundle, which avoids expanding very large orders into product
pairs. Pairs that also co-occur in a small basket get their remaining confidence from a pair rule.

A candidate's score for a customer is the sum of the confidences from the products they own.
Candidates with no matching rule fall back to a popularity score, which is below any confidence.
The top-k results are exact for this score without scoring the full catalog for each customer.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import spread, union_batches
from tillworks.operators.incidence import (
    SMALL_GROUP_LIMIT,
    IncidenceIndex,
    build_incidence_index,
)
from tillworks.operators.ordering import ranking_order, top_per_group, with_position
from tillworks.operators.overlap import (
    symmetrize_pairs,
    cooccurrences_of_small_group_pairs,
    find_overlapping_pairs,
)
from tillworks.operators.ranges import explode_range
from tillworks.operators.recency import with_age
from tillworks.session import run_concurrently, tune_parallelism
from tillworks.sources.scratch import materialize

# Minimum support and confidence. Weaker associations are treated as noise.
MIN_SHARED_BASKETS = 2
MIN_CONFIDENCE = 0.0078125
# Smoothing pseudocount that lowers the confidence of rules from rarely purchased products.
_PRIOR_BASKETS = 5
# Confidence is summed as integer millionths (points), so scores don't depend on summation order.
_POINTS_SCALE = 1_000_000
# A vote is a bit-packed long: rank in the high bits, points or the owned sentinel in the low bits.
_POINT_BITS = _POINTS_SCALE.bit_length()
_OWNED_SENTINEL = (1 << _POINT_BITS) - 1
# A customer's votes are aggregated in one salt bucket per this many owned products.
_OWNED_PER_SALT_BUCKET = 128
# Above this many salt buckets, a row has so few votes per bucket that each vote gets its own row.
_SALT_BUCKET_THRESHOLD = 16


class RecommenderModel(NamedTuple):
    """A trained recommender. Products are keyed by their ``rank`` by number of buyers.

    Attributes:
        catalog: product and rank.
        owned: customer_id and the rank of each product they purchased.
        rules: the points an owned rank contributes to a suggested_rank, excluding bundle points.
        bundles: rank, bundle and position within the bundle by rank. None without large baskets.
        bundle_rules: the points an owned rank contributes to every product in a bundle.
    """

    catalog: DataFrame
    owned: DataFrame
    rules: DataFrame
    bundles: DataFrame | None = None
    bundle_rules: DataFrame | None = None


class RecommendationResult(NamedTuple):
    """Recommendations and hit counts for customers who bought a new product in the holdout."""

    lists: DataFrame
    testable_customers: int
    hits: int
    popularity_hits: int


def learn(lines: DataFrame) -> RecommenderModel:
    """Train a recommender on valid order lines."""
    tune_parallelism(lines)
    lines = lines.filter("product IS NOT NULL")
    (catalog, owned), baskets = run_concurrently(
        lines.sparkSession,
        lambda: _build_ownership_tables(lines),
        lambda: build_incidence_index(lines, "transaction_id", "product"),
    )
    rules = _mine_association_rules(baskets, catalog)
    if baskets.crowded is None:
        return RecommenderModel(catalog, owned, rules)
    return RecommenderModel(catalog, owned, rules, *_mine_bundles(baskets, catalog))


def recommend(model: RecommenderModel, k: int = 10) -> DataFrame:
    """Return the top ``k`` products for each customer, excluding those they already own."""
    return _build_recommendations(model, k).drop("rank")


def backtest_recommendations(
    lines: DataFrame, k: int = 10, days: int = 90
) -> RecommendationResult:
    """Train on the order lines before the last ``days`` and evaluate on that holdout period."""
    spark = lines.sparkSession
    lines = with_age(
        lines.select("transaction_id", "customer_id", "product", "transaction_date")
    )
    model = learn(lines.filter(f"age >= {days}"))
    recommendations, holdout_purchases = run_concurrently(
        spark,
        lambda: materialize(_build_recommendations(model, k), "lists"),
        lambda: materialize(
            _get_first_time_purchases(model, lines.filter(f"age < {days}")), "held-out"
        ),
    )
    test_customers = holdout_purchases.select("customer_id").distinct()
    popularity_baseline = RecommenderModel(
        model.catalog,
        model.owned.join(test_customers, "customer_id", "semi"),
        model.rules.limit(0),
    )
    counts = run_concurrently(
        spark,
        test_customers.count,
        lambda: _count_customers_with_hits(recommendations, holdout_purchases),
        lambda: _count_customers_with_hits(
            _select_top_k(popularity_baseline, k), holdout_purchases
        ),
    )
    return RecommendationResult(recommendations.drop("rank"), *counts)


def _build_ownership_tables(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    purchases = materialize(lines.select("customer_id", "product").distinct(), "bought")
    ranked = with_position(
        purchases.groupBy("product").count(), ranking_order("count", "product")
    )
    catalog = materialize(ranked.selectExpr("product", "position AS rank"), "catalog")
    # Owners of the same product get identical votes, so sorting by rank improves compression.
    owned = (
        purchases.join(catalog, "product").drop("product").sortWithinPartitions("rank")
    )
    return catalog, materialize(owned, "owned")


def _confidence_points_sql(support_col: str) -> str:
    """Build SQL for smoothed confidence in points, or 0 below the minimum support or confidence."""
    points = f"{support_col} * {_POINTS_SCALE} div (item_groups + {_PRIOR_BASKETS})"
    meets_thresholds = f"{support_col} >= {MIN_SHARED_BASKETS} AND {points} >= {MIN_CONFIDENCE * _POINTS_SCALE}"
    return f"IF({meets_thresholds}, {points}, 0)"


def _mine_association_rules(baskets: IncidenceIndex, catalog: DataFrame) -> DataFrame:
    large_basket_count = F.count_if(F.col("crowd") > SMALL_GROUP_LIMIT)
    pairs = (
        cooccurrences_of_small_group_pairs(baskets)
        .groupBy("item", "item_groups", "other", "other_groups")
        .agg(F.count("*").alias("shared"), large_basket_count.alias("in_crowds"))
        .filter(f"shared >= {MIN_SHARED_BASKETS}")
    )
    rules = (
        symmetrize_pairs(pairs)
        .selectExpr(
            "item",
            "other",
            f"{_confidence_points_sql('shared')} - {_confidence_points_sql('in_crowds')} AS points",
        )
        .filter("points > 0")
    )
    rules_by_rank = (
        baskets.named(rules, item="product", other="suggestion")
        .join(catalog, "product")
        .join(catalog.toDF("suggestion", "suggested_rank"), "suggestion")
    )
    return materialize(rules_by_rank.drop("product", "suggestion"), "rules")


def _mine_bundles(
    baskets: IncidenceIndex, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the product bundles and the rules supported by large baskets alone."""
    bundle_hash = F.sha2(F.to_json(F.sort_array(F.collect_list("group"))), 256)
    members = (
        baskets.crowded.groupBy("item", "item_groups")
        .agg(bundle_hash.alias("name"), F.count("*").alias("in_crowds"))
        .filter(f"in_crowds >= {MIN_SHARED_BASKETS}")
    )
    members = materialize(members, "bundle-members")
    index = build_incidence_index(
        baskets.crowded.join(members, "item"), "group", "name"
    )
    bundle_pairs = union_batches(
        symmetrize_pairs(find_overlapping_pairs(index, MIN_SHARED_BASKETS)).select(
            "item", "other", "shared"
        ),
        index.items.selectExpr("item", "item AS other", "item_groups AS shared"),
    )
    indexed_members = members.join(
        index.items.selectExpr("name", "item AS bundle"), "name"
    )
    ranked = baskets.named(indexed_members, item="product").join(catalog, "product")
    ranked = ranked.select("rank", "bundle", "item_groups")
    bundles = materialize(with_position(ranked, ["rank"], by=["bundle"]), "bundles")
    rules = (
        bundles.join(bundle_pairs.withColumnRenamed("item", "bundle"), "bundle")
        .selectExpr(
            "rank", "other AS bundle", f"{_confidence_points_sql('shared')} AS points"
        )
        .filter("points > 0")
    )
    return bundles.drop("item_groups"), materialize(rules, "bundle-rules")


def _select_top_k(model: RecommenderModel, k: int) -> DataFrame:
    """Return the rank and points of each customer's top ``k`` unowned products.

    If a customer owns n products, the k most popular unowned ones are in the first n + k ranks.
    The same holds within a bundle. Products past that cutoff can be pruned unless a rule
    suggests them.

    All votes from an owned product are shuffled as one array per customer. The array is exploded
    only in the aggregating task, which outputs at most ``k`` candidates per salt bucket.
    """
    owned_counts = model.owned.groupBy("customer_id").count()
    owned_counts = owned_counts.withColumn(
        "parts", F.ceil(F.col("count") / _OWNED_PER_SALT_BUCKET)
    )
    owned_counts = materialize(owned_counts, "owned-counts")
    skewed_customers = owned_counts.filter("parts > 1").drop("count")
    skewed_customers = materialize(
        skewed_customers.hint("rebalance"), "split-customers"
    )

    ranks_sql = (
        f"sequence(part + 1, least(count + {k}, {model.catalog.count()}), parts)"
    )
    popularity_votes = owned_counts.withColumn(
        "part", F.expr("explode(sequence(0L, parts - 1))")
    ).selectExpr(
        "customer_id",
        "part",
        f"transform({ranks_sql}, rank -> {_pack_vote_sql('rank')}) AS votes",
    )
    suggestions = model.rules.groupBy("rank").agg(
        F.collect_list(F.expr(_pack_vote_sql("suggested_rank", "points"))).alias(
            "votes"
        )
    )
    rule_votes = model.owned.join(
        materialize(suggestions, "suggestions"), "rank", "left"
    ).selectExpr(
        "customer_id",
        f"concat(array({_pack_vote_sql('rank', _OWNED_SENTINEL)}), coalesce(votes, array())) AS votes",
    )
    votes = union_batches(popularity_votes, _salt_votes(rule_votes, skewed_customers))
    scored = (
        _score_unowned_candidates(votes)
        if model.bundles is None
        else _score_with_bundles(model, votes, skewed_customers, k)
    )
    for group_keys in (["customer_id", "part"], ["customer_id"]):
        scored = top_per_group(scored, group_keys, [F.desc("points"), "rank"], k).drop(
            "position"
        )
    return scored.drop("part")


def _build_recommendations(model: RecommenderModel, k: int) -> DataFrame:
    popularity_sql = f"{MIN_CONFIDENCE} * (1 - rank / {model.catalog.count() + 1})"
    scored = (
        _select_top_k(model, k)
        .join(model.catalog, "rank")
        .withColumn(
            "score", F.expr(f"greatest(points / {_POINTS_SCALE}, {popularity_sql})")
        )
    )
    recommendations = top_per_group(
        scored, ["customer_id"], ranking_order("score", "product"), k
    )
    return recommendations.select("customer_id", "position", "product", "score", "rank")


def _pack_vote_sql(rank: str, points: str | int = 0) -> str:
    return f"shiftleft(bigint({rank}), {_POINT_BITS}) + {points}"


def _salt_votes(votes: DataFrame, skewed_customers: DataFrame) -> DataFrame:
    """Add the salt column ``part``, splitting votes of ``skewed_customers`` by product rank."""

    def salt_sql(vote: str) -> str:
        return f"(shiftright({vote}, {_POINT_BITS}) - 1) % coalesce(parts, 1)"

    buckets_sql = f"transform(sequence(0L, parts - 1), n -> filter(votes, v -> {salt_sql('v')} = n))"
    chunks_sql = f"""CASE
        WHEN parts IS NULL THEN array(votes)
        WHEN parts <= {_SALT_BUCKET_THRESHOLD} THEN filter({buckets_sql}, piece -> size(piece) > 0)
        ELSE transform(votes, vote -> array(vote))
    END"""
    return (
        votes.join(skewed_customers, "customer_id", "left")
        .selectExpr("customer_id", "parts", f"explode({chunks_sql}) AS votes")
        .selectExpr("customer_id", f"{salt_sql('votes[0]')} AS part", "votes")
    )


def _score_unowned_candidates(votes: DataFrame) -> DataFrame:
    """Sum the points per customer and candidate, excluding products the customer already owns."""
    points = F.col("vote").bitwiseAND(_OWNED_SENTINEL)
    return (
        spread(votes, "customer_id", "part", factor=2)
        .select("customer_id", "part", F.explode("votes").alias("vote"))
        .groupBy("customer_id", "part", F.shiftright("vote", _POINT_BITS).alias("rank"))
        .agg(F.sum(points).alias("points"), F.max(points).alias("highest"))
        .filter(f"highest < {_OWNED_SENTINEL}")
        .drop("highest")
    )


def _score_with_bundles(
    model: RecommenderModel, votes: DataFrame, skewed_customers: DataFrame, k: int
) -> DataFrame:
    """Extend :func:`_score_unowned_candidates` with suggested bundles' points and top products."""
    bundle_scores = (
        model.owned.join(model.bundle_rules, "rank")
        .groupBy("customer_id", "bundle")
        .agg(F.sum("points").alias("bundle_points"))
    )
    bundle_scores = materialize(bundle_scores, "suggested-bundles")
    owned_counts = (
        model.owned.join(model.bundles, "rank").groupBy("customer_id", "bundle").count()
    )
    bundle_sizes = model.bundles.groupBy("bundle").agg(F.count("*").alias("size"))
    candidate_bundles = bundle_scores.join(
        owned_counts, ["customer_id", "bundle"], "left"
    ).join(bundle_sizes, "bundle")
    max_position = F.expr(f"least(coalesce(count, 0) + {k}, size)")
    bundle_votes = (
        explode_range(candidate_bundles, F.lit(1), max_position, "position")
        .join(model.bundles, ["bundle", "position"])
        .selectExpr("customer_id", f"array({_pack_vote_sql('rank')}) AS votes")
    )
    return (
        _score_unowned_candidates(
            union_batches(votes, _salt_votes(bundle_votes, skewed_customers))
        )
        .join(model.bundles, "rank", "left")
        .join(bundle_scores, ["customer_id", "bundle"], "left")
        .selectExpr(
            "customer_id",
            "part",
            "rank",
            "points + coalesce(bundle_points, 0) AS points",
        )
    )


def _get_first_time_purchases(model: RecommenderModel, lines: DataFrame) -> DataFrame:
    """Return first-time product purchases in ``lines`` by customers seen during training."""
    return (
        lines.filter("product IS NOT NULL")
        .select("customer_id", "product")
        .distinct()
        .join(model.catalog, "product", "left")
        .drop("product")
        .join(model.owned, ["customer_id", "rank"], "anti")
        .join(model.owned.select("customer_id").distinct(), "customer_id", "semi")
    )


def _count_customers_with_hits(recommendations: DataFrame, purchases: DataFrame) -> int:
    hits = recommendations.join(purchases, ["customer_id", "rank"], "semi")
    return hits.select("customer_id").distinct().count()
