"""Test pairs, itemsets, components and PageRank against brute force, with many oversized groups."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from tests.compare import assert_same_rows, collect_rows
from tillworks.operators.centrality import item_page_rank
from tillworks.operators.components import connected_components
from tillworks.operators.incidence import build_incidence_index
from tillworks.operators.itemsets import mine_frequent_itemsets
from tillworks.operators.overlap import find_overlapping_pairs

PRODUCT_NAMES = [f"item {n:03}" for n in range(150)]


@pytest.fixture(scope="module")
def groups() -> list[set[str]]:
    rng = random.Random(3)
    weights = [1 / (rank + 1) for rank in range(len(PRODUCT_NAMES))]
    sizes = [1, 2, 2, 3, 4, 5] * 30 + [9, 9, 12, 12, 20, 30] * 2
    sampled = [set(rng.choices(PRODUCT_NAMES, weights, k=size)) for size in sizes]
    return [
        *sampled,
        set(PRODUCT_NAMES[:140]),
        set(PRODUCT_NAMES[100:]),
        set(PRODUCT_NAMES[130:145]),
        {"alone"},
    ]


@pytest.fixture(scope="module", params=[5, 1000], ids=["crowded", "all small"])
def index(spark, groups, request):
    rows = [(str(n), name) for n, group in enumerate(groups) for name in group]
    df = spark.createDataFrame(
        [*rows, *rows[:50], ("x", None)], "basket string, product string"
    )
    return build_incidence_index(
        df, "basket", "product", small_group_limit=request.param
    )


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"),
    [(1, Fraction(0)), (3, Fraction(0)), (2, Fraction(1, 5))],
)
def test_overlapping_pairs(as_if_large, index, groups, min_shared, min_jaccard):
    item_counts = Counter(name for group in groups for name in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if n >= min_shared
        and Fraction(n, item_counts[a] + item_counts[b] - n) >= min_jaccard
    ]
    pairs_df = index.named(
        find_overlapping_pairs(index, min_shared, min_jaccard), item="a", other="b"
    )
    assert_same_rows(
        collect_rows(pairs_df.selectExpr("least(a, b)", "greatest(a, b)", "shared")),
        expected,
    )


def test_frequent_itemsets(index, groups):
    expected, level = [], [[name] for name in PRODUCT_NAMES]
    while level:
        candidates = (
            [*items, name]
            for items in level
            for name in PRODUCT_NAMES
            if name > items[-1]
        )
        supports = (
            (items, sum(group.issuperset(items) for group in groups))
            for items in candidates
        )
        frequent = [(items, support) for items, support in supports if support >= 6]
        expected += frequent
        level = [items for items, _ in frequent]
    assert max(len(items) for items, _ in expected) >= 4
    assert_same_rows(collect_rows(mine_frequent_itemsets(index, 6)), expected)


def test_page_rank(index, groups):
    graph = defaultdict(Counter)
    for group in groups:
        for a, b in permutations(group, 2):
            graph[a][b] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(3):
        contribs = {name: score / graph[name].total() for name, score in scores.items()}
        scores = {
            name: 0.15 / len(graph)
            + 0.85 * sum(contribs[b] * weight for b, weight in edges.items())
            for name, edges in graph.items()
        }
    ranks_df = index.named(item_page_rank(index, iterations=3), item="name")
    expected = [(name, len(graph[name]), score) for name, score in scores.items()]
    assert_same_rows(collect_rows(ranks_df.select("name", "links", "score")), expected)


def test_group_containing_all_items_avoids_quadratic_expansion(spark):
    """Enumerating the group's 20 billion pairs would not finish within this test's runtime."""
    num_items = 200_000
    df = spark.range(num_items).selectExpr(
        "id AS product", "explode(IF(id < 4, array(0, 1, 2), array(0))) AS basket"
    )
    index = build_incidence_index(df, "basket", "product")
    assert find_overlapping_pairs(index, min_shared=3).count() == 6
    assert mine_frequent_itemsets(index, 3).count() == 11
    assert collect_rows(item_page_rank(index, 1).groupBy("links").count()) == [
        (num_items - 1, num_items)
    ]


def test_node_degrees_are_exact_for_large_overlapping_groups(spark):
    """Joining each member of a group to each word of its bitmap would produce 4 billion rows."""
    size, offset = 500_000, 1000
    df = spark.range(size).selectExpr(
        f"posexplode(array(id, id + {offset})) AS (basket, product)"
    )
    degrees_df = (
        item_page_rank(build_incidence_index(df, "basket", "product"), 1)
        .groupBy("links")
        .count()
    )
    assert dict(collect_rows(degrees_df)) == {
        size - 1: 2 * offset,
        size + offset - 1: size - offset,
    }


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(120)]
    star = [(500, n) for n in range(400, 450)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (900, 900)], "item long, other long"
    )
    components = defaultdict(list)
    for item, component in collect_rows(connected_components(edges_df)):
        components[component].append(item)
    assert sorted(map(sorted, components.values())) == [
        list(range(121)),
        [*range(400, 450), 500],
        [900],
    ]
