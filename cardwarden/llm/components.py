"""Connected components for graphs of any size and topology.

Edges are hash-partitioned into blocks of bounded size, and a task runs union-find on each block. Every node
then takes the label with the smallest hash across its blocks, and the graph is contracted onto those labels.
Each iteration is at least as effective as a step of randomised contraction (Bögeholz, Brand and Todor, 2020), so
the graph shrinks by a constant fraction per iteration. High-degree nodes are spread across many blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, pmod, xxhash64

from cardwarden.operators.joins import fits_broadcast, join_sized_lookup
from cardwarden.runtime import register_pickle_by_value, stored


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place. ``roots`` maps each index to the smallest in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def label_components(edges: DataFrame, block_size: int) -> DataFrame:
    """Label each ``node`` in ``edges`` (``node``, ``neighbour``) with the representative node of its ``component``.

    The result is materialized.
    """
    edges, label_history = stored(edges), []
    while True:
        edge_count = edges.count()
        labels = stored(
            _label_blocks(edges, edge_count // block_size + 1, len(label_history))
        )
        can_broadcast = fits_broadcast(labels, 2 * edge_count)
        if edge_count < block_size:
            break
        label_history.append((labels, can_broadcast))
        for _ in range(2):
            # Relabel one endpoint, then swap the endpoints.
            edges = join_sized_lookup(
                edges, labels, can_broadcast, ["node"], "neighbour"
            )
            edges = edges.selectExpr("neighbour AS node", "component AS neighbour")
        canonical_edges = edges.selectExpr(
            "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
        )
        edges = stored(canonical_edges.filter("node != neighbour").distinct())

    for prev_labels, can_broadcast_prev in reversed(label_history):
        joined = join_sized_lookup(
            prev_labels,
            labels.toDF("component", "root"),
            can_broadcast,
            ["component"],
            "node",
        )
        labels = stored(
            joined.selectExpr("node", "coalesce(root, component) AS component")
        )
        can_broadcast = can_broadcast_prev
    return labels


def _label_blocks(edges: DataFrame, num_blocks: int, iteration: int) -> DataFrame:
    priorities = (
        xxhash64(lit(iteration), endpoint).alias(f"{endpoint}_priority")
        for endpoint in ("node", "neighbour")
    )
    return (
        edges.select(
            "*",
            *priorities,
            pmod(F.hash("node", "neighbour"), num_blocks).alias("block"),
        )
        .groupBy("block")
        .applyInArrow(_label_block, "node long, component long, priority long")
        .groupBy("node")
        .agg(min_by("component", "priority").alias("component"))
    )


def _label_block(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["node"], edges["neighbour"]])
    # XXH64 of a single 64-bit integer is one-to-one, so priorities uniquely identify nodes.
    priorities = np.concatenate([edges["node_priority"], edges["neighbour_priority"]])
    priorities, first_indices, node_indices = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    roots = np.arange(len(priorities))
    union_components(roots, *np.split(node_indices, 2))
    return pa.table(
        {
            "node": endpoints[first_indices],
            "component": endpoints[first_indices[roots]],
            "priority": priorities[roots],
        }
    )


register_pickle_by_value(__name__)
