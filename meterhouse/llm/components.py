"""Connected components of a graph of documents."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from meterhouse.operators.joins import salted_join
from meterhouse.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    Input rows are undirected edges between ``node`` and ``root``. Each iteration contracts every partition
    of the edges into stars, then points every node at its root's root (pointer jumping), which halves the
    tree depth. Edges are partitioned by their larger endpoint, so the centre of a huge star isn't a hot key.
    """
    edges = materialize(edges.select("node", "root"), "edges")
    # Initially the larger endpoint may be a hot key too; afterwards it has at most one edge from each task.
    partition_hash = xxhash64("node", "root")
    while True:
        stars = materialize(
            _contract_edges(edges, partition_hash, edges_per_task), "stars"
        )
        parents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("next_root")
        )
        if _are_disjoint_stars(stars):
            return stars
        with_next_root = salted_join(stars, parents, ["root"], "node", "left")
        edges = materialize(
            with_next_root.select(
                "node", coalesce("next_root", "root").alias("root")
            ).distinct(),
            "edges",
        )
        partition_hash = xxhash64("node")


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges as 0-based ``left`` and ``right`` indices."""
    roots = np.arange(num_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def build_star_edges(nodes: np.ndarray, root_indices: np.ndarray) -> pa.Table:
    """Build edges from ``nodes`` to the nodes at ``root_indices``, excluding self-loops."""
    is_edge = nodes != nodes[root_indices]
    return pa.table({"node": nodes[is_edge], "root": nodes[root_indices][is_edge]})


def _contract_edges(
    edges: DataFrame, partition_hash: Column, edges_per_task: int
) -> DataFrame:
    def contract(partition: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [partition["node"].to_numpy(), partition["root"].to_numpy()],
            return_inverse=True,
        )
        return build_star_edges(
            nodes, find_component_roots(*endpoints.reshape(2, -1), len(nodes))
        )

    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    return (
        edges.withColumn("share", pmod(partition_hash, lit(num_partitions)))
        .groupBy("share")
        .applyInArrow(contract, EDGE_SCHEMA)
    )


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and is not itself a root."""
    endpoints = stars.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_leaf").alias("as_leaf"), count("*").alias("in_all")
    )
    return degrees.where((col("as_leaf") > 0) & (col("in_all") > 1)).count() == 0
