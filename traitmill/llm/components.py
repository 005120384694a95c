"""Connected components of a graph stored as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from traitmill.operators.joins import Measured, lookup_join, materialize_with_stats
from traitmill.runtime import materialize


def connected_components(edges: DataFrame) -> Measured:
    """Return `(node, component)` for each node with an edge `(node, other)` to a different node.

    The component ID is its smallest node. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. The edge count never grows, and the number of
    iterations is polylogarithmic even for a chain. Joins are salted or use measured table sizes.
    """
    edges = _canonicalize_edges(edges)
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        nodes = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("n")
        )
        nodes = materialize_with_stats(
            nodes.select("node", least("node", "least").alias("component"), "n"),
            unsettled=count_if((col("component") < col("node")) & (col("n") > 1)),
        )
        if not nodes.facts["unsettled"]:
            return nodes.select("node", "component")
        centres = nodes.select(col("node").alias("other"), "component")
        large_star = lookup_join(edges, centres, ["other"]).select("node", "component")
        min_neighbours = materialize_with_stats(
            large_star.groupBy("node").agg(F.min("component").alias("other"))
        )
        sibling_edges = lookup_join(large_star, min_neighbours, ["node"]).select(
            "component", "other"
        )
        edges = _canonicalize_edges(min_neighbours.table.union(sibling_edges))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return materialize(edges.filter("node <> other").select(*endpoints).distinct())
