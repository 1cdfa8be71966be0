"""Market basket analysis.

A basket is the set of products with the same order ID. Duplicate rows do not affect the results,
so these reports accept valid order lines with or without deduplication. All results are exact,
and large baskets and high-volume customers are never excluded.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.centrality import item_page_rank
from tillworks.operators.components import connected_components
from tillworks.operators.incidence import IncidenceIndex, build_incidence_index
from tillworks.operators.itemsets import mine_frequent_itemsets
from tillworks.operators.joins import lookup
from tillworks.operators.overlap import symmetrize_pairs, find_overlapping_pairs


def pair_rules(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute support, confidence and lift for product -> other_product association rules.

    Only pairs that appear in at least ``min_baskets`` baskets are included.
    """
    basket_index = _build_basket_index(lines)
    pairs = symmetrize_pairs(find_overlapping_pairs(basket_index, min_baskets))
    return basket_index.named(pairs, item="product", other="other_product").selectExpr(
        "product",
        "other_product",
        "shared AS shared_baskets",
        f"shared / {basket_index.group_count} AS support",
        "shared / item_groups AS confidence",
        f"shared / item_groups / other_groups * {basket_index.group_count} AS lift",
    )


def frequent_product_sets(
    lines: DataFrame, one_in: int = 5000, at_least: int = 5
) -> DataFrame:
    """Mine all product itemsets with support >= ``1 / one_in`` and basket count >= ``at_least``."""
    basket_index = _build_basket_index(lines)
    min_baskets = max(at_least, math.ceil(Fraction(basket_index.group_count, one_in)))
    return mine_frequent_itemsets(basket_index, min_baskets).selectExpr(
        "names AS products", "size(names) AS set_size", "shared AS baskets"
    )


def affinity_rank(lines: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute product PageRank, with edges weighted by the number of shared baskets."""
    basket_index = _build_basket_index(lines)
    scores = item_page_rank(basket_index, iterations)
    return basket_index.named(scores, item="product").select(
        "product", "links", "score"
    )


def product_families(
    lines: DataFrame, min_baskets: int = 3, min_jaccard: float = 0.05
) -> DataFrame:
    """Group products into families: connected components over strong co-purchase edges.

    Each family is named after its lexicographically first product.
    """
    basket_index = _build_basket_index(lines)
    components = connected_components(
        find_overlapping_pairs(basket_index, min_baskets, min_jaccard)
    )
    products = basket_index.items.join(components, "item", "left").selectExpr(
        "name AS product", "coalesce(component, item) AS component"
    )
    families = products.groupBy("component").agg(
        F.min("product").alias("family"), F.count("*").alias("family_size")
    )
    return lookup(products, families, ["component"]).drop("component")


def similar_products(
    lines: DataFrame, min_buyers: int = 10, min_similarity: float = 0.2
) -> DataFrame:
    """Find all product pairs whose buyer sets have Jaccard similarity >= ``min_similarity``."""
    buyer_index = build_incidence_index(
        lines, "customer_id", "product", min_groups=min_buyers
    )
    min_jaccard = Fraction(min_similarity).limit_denominator()
    # Lower bound on the overlap, reached when both products have exactly min_buyers buyers.
    min_shared = math.ceil(2 * min_buyers * min_jaccard / (1 + min_jaccard))
    pairs = find_overlapping_pairs(buyer_index, min_shared, min_similarity)
    return buyer_index.named(pairs, item="one", other="two").selectExpr(
        "least(one, two) AS product_a",
        "greatest(one, two) AS product_b",
        "shared AS shared_buyers",
        "shared / (item_groups + other_groups - shared) AS similarity",
    )


def _build_basket_index(lines: DataFrame) -> IncidenceIndex:
    return build_incidence_index(lines, "transaction_id", "product")
