"""Compute connected components and link counts from the links between distinct items.

Tasks do not emit linked pairs, whose number is quadratic in the size of a near-duplicate cluster.
Instead, each task emits one row per linked item, with the number of rows it is linked to and one
item in the same component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from traitmill.llm.components import connected_components
from traitmill.operators.joins import lookup_join, materialize_with_stats
from traitmill.runtime import materialize

LINK_COUNTS_SCHEMA = "node long, other long, n_links long"


class LinkCounter:
    """Task-local union-find that also counts links, weighting each item by its number of copies."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self.roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the items at these indices. Each link must be passed only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def to_table(self) -> pa.Table:
        """Return one `LINK_COUNTS_SCHEMA` row per linked item.

        `other` is the smallest node in the item's task-local component.
        """
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self.roots, self._nodes)
        linked = np.flatnonzero(self._links)
        columns = (
            self._nodes[linked],
            min_nodes[self.roots[linked]],
            self._links[linked],
        )
        return pa.table(list(columns), names=["node", "other", "n_links"])


def assign_components(items: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add `n_links`, `component` and `component_id` to items `(node, first_id, copies, ...)`.

    `n_links` is the count per copy, so it includes the item's other copies. `component` is the
    smallest node in the item's component, and `component_id` is the smallest `first_id`.
    """
    link_counts = materialize(link_counts)
    components = connected_components(link_counts.select("node", "other"))
    link_totals = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = materialize_with_stats(lookup_join(link_totals, components, ["node"]))
    members = lookup_join(items.select("node", "first_id"), linked, ["node"])
    component_ids = materialize_with_stats(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    with_components = lookup_join(items, linked, ["node"], "left").withColumns(
        {
            "component": coalesce("component", "node"),
            "n_links": coalesce("n_links", lit(0)) + col("copies") - 1,
        }
    )
    with_component_ids = lookup_join(
        with_components, component_ids, ["component"], "left"
    )
    return with_component_ids.withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
