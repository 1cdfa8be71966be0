"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (item, component) row per numeric node ID in ``edges`` (item, other).

    Each iteration contracts every node into its neighbour with the lowest hash. This removes a
    constant fraction of the nodes even from a long chain, so the iteration count is logarithmic
    (Boegeholz et al., "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("item", "other"), "edges")
    parent_mappings = []
    while not edges.isEmpty():
        parents = materialize(
            _find_min_hash_neighbours(edges, seed=len(parent_mappings)), "parents"
        )
        parent_mappings.append(parents)
        edges = materialize(_contract_edges(edges, parents), "edges")

    labels = edges.selectExpr("item", "other AS component")
    for parents in reversed(parent_mappings):
        labels = parents.join(
            labels.withColumnRenamed("item", "parent"), "parent", "left"
        )
        labels = labels.selectExpr("item", "coalesce(component, parent) AS component")
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_hash_node = f"IF(xxhash64({seed}, item) < xxhash64({seed}, other), item, other)"
    return (
        edges.selectExpr(
            "explode(array(item, other)) AS item", f"{min_hash_node} AS parent"
        )
        .groupBy("item")
        .agg(F.expr(f"min_by(parent, xxhash64({seed}, parent)) AS parent"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    return (
        edges.join(parents.toDF("item", "one"), "item")
        .join(parents.toDF("other", "two"), "other")
        .filter("one != two")
        .selectExpr("least(one, two) AS item", "greatest(one, two) AS other")
        .distinct()
    )
