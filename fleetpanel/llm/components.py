"""Connected components over linked items, without enumerating pairs of exact duplicates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpanel.llm.tasks import Columns, map_batches
from fleetpanel.operators.partitioning import (
    LookupTable,
    explode_salts,
    salt,
    get_shuffle_partitions,
)
from fleetpanel.sources.scratch import materialize

# Output schema of `summarize_links`: one row per linked duplicate group.
LINK_SUMMARY_SCHEMA = "key bigint, n_links bigint, node bigint, root bigint"

# Skew threshold: duplicates of one item totalling more than this are never sent to a single task.
CROWD_BYTES = 1 << 20


def _find_roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest id reachable from each id. Edge endpoints are indices into ``ids``."""
    nodes, inverse = np.unique(ids, return_inverse=True)
    parents = np.arange(len(nodes))
    left = inverse[left]
    right = inverse[right]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return nodes[parents[inverse]]


def summarize_links(
    keys: np.ndarray,
    ids: np.ndarray,
    copies: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> Columns:
    """Aggregate a task's links per duplicate group into a link count and smallest reachable id."""
    n_groups = len(keys)
    n_links = np.bincount(left, copies[right], n_groups) + np.bincount(
        right, copies[left], n_groups
    )
    has_links = n_links > 0
    roots = _find_roots(ids, left, right)
    return (
        keys[has_links],
        n_links[has_links].astype(np.int64),
        ids[has_links],
        roots[has_links],
    )


def _contract_local_edges(batch: pa.RecordBatch):
    """Contract a batch's edges into stars to reduce the number of shuffle rounds."""
    nodes, endpoints = np.unique(
        [batch["node"].to_numpy(), batch["root"].to_numpy()], return_inverse=True
    )
    roots = _find_roots(nodes, *endpoints.reshape(2, -1))
    yield nodes[nodes != roots], roots[nodes != roots]


def _with_min_neighbour(edges: DataFrame, end: str) -> DataFrame:
    """Add a ``smallest`` column: the minimum of each edge's ``end`` node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias(end)).agg(
        F.min("root").alias("smallest")
    )
    return edges.join(min_neighbours, end, "left").withColumn(
        "smallest", F.coalesce("smallest", end)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    undirected = edges.union(edges.select("root", "node"))
    bounds = undirected.groupBy("node").agg(
        F.min("root").alias("low"), F.max("root").alias("high")
    )
    return bounds.filter("low < node AND low != high").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Input edges must satisfy ``root <= node``. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge in few rounds even for long chains. High-degree nodes cause no
    skew: their edges only go through partial aggregations and joins that AQE can split.
    """
    while True:
        edges = edges.select("node", "root").filter("node != root").distinct()
        edges = materialize(
            map_batches(edges, _contract_local_edges, "node bigint, root bigint")
        )
        if _is_star_forest(edges):
            return edges.distinct()
        edges = _with_min_neighbour(edges, "root").select(
            "node", F.col("smallest").alias("root")
        )
        edges = _with_min_neighbour(edges, "node").selectExpr(
            "IF(root = smallest, node, root) AS node", "smallest AS root"
        )


@dataclass(frozen=True)
class DuplicateGroups:
    """Items grouped by ``digest``, so that only one representative per group needs comparing.

    ``classes`` has one row per group, with a unique ``key``, its ``first_id`` and its number of
    ``copies``. ``crowded`` lists the skewed groups. An item with a null digest belongs to no group
    and has no links.
    """

    members: DataFrame
    classes: DataFrame
    crowded: LookupTable

    @classmethod
    def of(cls, items: DataFrame) -> DuplicateGroups:
        """Build the groups from items with ``id``, ``digest`` and ``n_bytes`` columns."""
        members = materialize(items.select("id", "digest", "n_bytes"))
        extra_salts = F.floor((F.sum("n_bytes") - F.max("n_bytes")) / CROWD_BYTES)
        groups = (
            members.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("id").alias("first_id"),
                F.count("*").alias("copies"),
                F.max("n_bytes").alias("n_bytes"),
                F.least(extra_salts + 1, F.lit(get_shuffle_partitions(items) + 1))
                .cast("int")
                .alias("n_parts"),
            )
        )
        groups = materialize(groups.withColumn("key", F.monotonically_increasing_id()))
        skewed_groups = groups.filter("n_parts > 1").select(
            "digest", "first_id", "n_parts"
        )
        return cls(
            members.drop("n_bytes"), groups, LookupTable.of(skewed_groups, ["digest"])
        )

    def thinned(self, items: DataFrame) -> DataFrame:
        """Keep only the first id of each skewed group, so the result is safe to shuffle by digest."""
        joined = self.crowded.join_to(items, "left")
        return joined.filter("first_id IS NULL OR first_id = id").select(*items.columns)

    def to_members(self, classes: DataFrame) -> DataFrame:
        """Join each item's ``id`` to its group's row in ``classes``. Ungrouped items get nulls."""
        members = self.crowded.join_to(
            self.members.dropna(subset="digest"), "left"
        ).select(
            "id", "digest", salt("id", F.coalesce("n_parts", F.lit(1))).alias("part")
        )
        salted_groups = classes.withColumn("part", explode_salts(F.col("n_parts")))
        ungrouped = self.members.filter("digest IS NULL")
        return members.join(salted_groups, ["digest", "part"]).unionByName(
            ungrouped, allowMissingColumns=True
        )

    def components(self, summaries: DataFrame) -> DataFrame:
        """Return every item with its group's columns, its ``n_links`` and its ``component_id``."""
        summaries = materialize(summaries)
        link_counts = summaries.groupBy("key").agg(F.sum("n_links").alias("n_links"))
        # Exact duplicates need edges too, because the same id can appear in several groups.
        duplicate_edges = self.to_members(self.classes.filter("copies > 1")).select(
            "id", "first_id"
        )
        edges = summaries.select("node", "root").union(duplicate_edges)
        roots = connected_components(edges).withColumnRenamed("node", "first_id")
        groups = self.classes.join(link_counts, "key", "left").join(
            roots, "first_id", "left"
        )
        return self.to_members(groups).withColumns(
            {
                "n_links": F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1),
                "component_id": F.coalesce("root", "first_id", "id"),
            }
        )
