"""Weighted PageRank (the stationary distribution of a random walk) for many small graphs in parallel."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def compute_stationary_distribution(
    edges: DataFrame,
    graph_keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Return ``weight_out``, ``weight_in`` and the stationary probability ``share`` per graph and ``node``.

    ``edges`` must be unique on the non-null ``graph_keys``, ``source`` and ``target``, and have an
    integer ``weight``. The walk follows an edge with probability ``damping``; otherwise, and from
    dangling nodes, it teleports to a uniformly random node in its graph.

    Each graph is solved in one task, so nodes must come from a bounded set such as a city's zones.
    Additional trips then only increase the weights.
    """
    num_iterations = math.ceil(math.log(tolerance * (1 - damping)) / math.log(damping))

    def compute_pagerank(table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [table["source"].to_numpy(), table["target"].to_numpy()],
            return_inverse=True,
        )
        source, target = endpoints.reshape(2, -1)
        weight = table["weight"].to_numpy()
        num_nodes = len(nodes)
        weight_out, weight_in = (
            np.bincount(ids, weight, num_nodes).astype(np.int64)
            for ids in (source, target)
        )
        transition_prob = damping * weight / weight_out[source]
        # Compute the expected visits before teleporting, starting one walk from each node. Teleports
        # are uniform, so these visit counts are proportional to the stationary probabilities.
        visits = np.ones(num_nodes)
        for _ in range(num_iterations):
            visits = 1 + np.bincount(
                target, transition_prob * visits[source], num_nodes
            )
        key_arrays = {name: pa.repeat(table[name][0], num_nodes) for name in graph_keys}
        share = visits / visits.sum()
        return pa.table(
            {
                **key_arrays,
                "node": nodes,
                "weight_out": weight_out,
                "weight_in": weight_in,
                "share": share,
            }
        )

    schema = edges.selectExpr(
        *graph_keys,
        "source AS node",
        "0L AS weight_out",
        "0L AS weight_in",
        "0D AS share",
    ).schema
    return edges.groupBy(*graph_keys).applyInArrow(
        compute_pagerank, schema.toNullable()
    )
