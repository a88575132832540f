"""Exact Hamming-radius search over 64-bit fingerprints using a vantage-point tree.

Each node splits its fingerprints at their median distance from one of them, the vantage point. By the triangle
inequality, a fingerprint can only have neighbours across the split if its own distance is within the radius of
that median. Spark builds the top of the tree level by level, until the leaves are shards of bounded size;
a fingerprint near a boundary is replicated to the other side, flagged as ``visitor``. Tasks build the lower levels.

Replicas multiply by about 1.7 per level, so a corpus with many shards uses several shallow trees instead of one
deep one. Neighbours differ in at most ``radius`` bit blocks, so they share a root for some combination of the rest.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    count,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    min_by,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
)

from cardwarden.llm.components import union_components
from cardwarden.llm.texts import find_run_bounds
from cardwarden.operators.joins import fits_broadcast, join_sized_lookup
from cardwarden.runtime import register_pickle_by_value, stored

_LEAF_SIZE = 128
_QUERIES_PER_BATCH = 512


class VantagePointTree:
    """Vantage-point tree over distinct fingerprints, each stored with its index in the caller's array."""

    def __init__(self, fingerprints: np.ndarray, indices: np.ndarray):
        self.sides = None
        if len(indices) <= _LEAF_SIZE:
            self.fingerprints = fingerprints
            self.places = indices
            return
        self.vantage = np.random.default_rng(len(indices)).choice(fingerprints)
        distances = np.bitwise_count(fingerprints ^ self.vantage)
        self.median = min(int(np.median(distances)), int(distances.max()) - 1)
        inner = distances <= self.median
        self.sides = [
            VantagePointTree(fingerprints[mask], indices[mask])
            for mask in (inner, ~inner)
        ]

    def link(
        self,
        queries: np.ndarray,
        indices: np.ndarray,
        is_replica: np.ndarray,
        radius: int,
        roots: np.ndarray,
    ) -> None:
        """Union each query with its neighbours in ``roots``. Member pairs are found from a split's inner side."""
        if self.sides is None:
            # In a dense cluster, most pairs are already connected and need no comparison.
            cluster_root = roots[self.places[len(self.places) // 2]]
            linked = roots[indices] == cluster_root
            self._compare(
                queries[~linked],
                indices[~linked],
                np.ones(len(self.places), bool),
                radius,
                roots,
            )
            self._compare(
                queries[linked],
                indices[linked],
                roots[self.places] != roots[cluster_root],
                radius,
                roots,
            )
            return
        margin = np.bitwise_count(queries ^ self.vantage).astype(np.int8) - self.median
        inner = np.flatnonzero(margin <= radius * is_replica)
        outer = np.flatnonzero(margin > -radius)
        self.sides[0].link(
            queries[inner], indices[inner], is_replica[inner], radius, roots
        )
        self.sides[1].link(
            queries[outer],
            indices[outer],
            (is_replica | (margin <= 0))[outer],
            radius,
            roots,
        )

    def _compare(
        self,
        queries: np.ndarray,
        indices: np.ndarray,
        member_mask: np.ndarray,
        radius: int,
        roots: np.ndarray,
    ) -> None:
        members = self.fingerprints[member_mask, None]
        member_indices = self.places[member_mask]
        for offset in range(0, len(queries) if len(members) else 0, _QUERIES_PER_BATCH):
            matches = (
                np.bitwise_count(
                    members ^ queries[offset : offset + _QUERIES_PER_BATCH]
                )
                <= radius
            )
            if matches.any():
                member_pos, query_pos = np.divmod(
                    np.flatnonzero(matches), matches.shape[1]
                )
                union_components(
                    roots, indices[offset + query_pos], member_indices[member_pos]
                )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. Tasks union the pairs they find, so a
    cluster of near-duplicates produces about one edge per member instead of one per pair.
    """
    shards = _assign_shards(fingerprints, radius, shard_size)
    # Shards are small but compute-heavy, so Spark must not coalesce their partitions by size.
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = shards.repartitionById(
        num_partitions, (col("shard") % num_partitions).cast("int")
    )
    sorted_shards = partitioned.sortWithinPartitions("shard", "visitor", "fingerprint")
    return sorted_shards.mapInArrow(
        partial(_find_shard_edges, radius), "node long, neighbour long"
    )


def _assign_roots(num_shards: float, radius: int) -> list[Column]:
    """Return a fingerprint's root ids: one shared root, or one per block combination if that replicates less."""
    # Use enough key blocks for their bits to distinguish twice as many groups as there are shards.
    bits = math.log2(max(2 * num_shards, 2))
    key_blocks = max(math.ceil(radius * bits / (64 - bits)), 1)
    num_keys = math.comb(key_blocks + radius, key_blocks)
    roots_per_key = math.ceil(2 * num_shards)
    if num_keys >= num_shards**0.75 / 2:
        return [lit(1).cast("long")]
    masks = [
        sum(1 << bit for bit in range(first, 63, key_blocks + radius))
        for first in range(key_blocks + radius)
    ]
    keys = (
        col("fingerprint").bitwiseAND(sum(key_masks))
        for key_masks in combinations(masks, key_blocks)
    )
    # Number the roots as one level of a single tree so that their descendants' ids can't collide.
    base_id = 1 << (num_keys * roots_per_key).bit_length()
    return [
        base_id + index + num_keys * pmod(xxhash64(key), roots_per_key)
        for index, key in enumerate(keys)
    ]


def _assign_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return (``shard``, ``visitor``, ``fingerprint``) rows. The children of node n are 2n (inner) and 2n + 1."""
    roots = _assign_roots(fingerprints.count() / shard_size, radius)
    rows = fingerprints.select(
        explode(array(*roots)).alias("shard"),
        lit(False).alias("visitor"),
        "fingerprint",
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("vantage")))
    vantage = min_by("fingerprint", xxhash64("shard", "fingerprint")).alias("vantage")
    # An exact percentile is cheap here: it keeps a count per value, and there are only 65 possible distances.
    median = least(floor(percentile(distance, 0.5)), F.max(distance) - 1).alias(
        "median"
    )
    leaf_dfs = []
    while True:
        members = rows.filter("NOT visitor")
        nodes = members.groupBy("shard").agg(vantage, count("*").alias("size"))
        nodes = stored(nodes.filter(col("size") > shard_size))
        if not (num_oversized := nodes.count()):
            return reduce(DataFrame.unionByName, leaf_dfs, rows)
        can_broadcast = fits_broadcast(nodes, num_oversized)
        members = join_sized_lookup(
            members, nodes, can_broadcast, ["shard"], "fingerprint", "inner"
        )
        splits = members.groupBy("shard", "vantage").agg(median)
        margin = distance - col("median")
        is_replica = col("visitor")
        inner = when(
            margin <= radius * is_replica.cast("int"),
            struct(2 * col("shard"), is_replica),
        )
        outer = when(
            margin > -radius, struct(2 * col("shard") + 1, is_replica | (margin <= 0))
        )
        unsplit = when(col("median").isNull(), struct("shard", is_replica))
        routes = array(
            *(
                route.cast("struct<shard: long, visitor: boolean>")
                for route in (inner, outer, unsplit)
            )
        )
        level = join_sized_lookup(rows, splits, can_broadcast, ["shard"], "fingerprint")
        level = stored(
            level.select(
                inline(array_compact(routes)),
                "fingerprint",
                isnull("median").alias("final"),
            )
        )
        leaf_dfs.append(level.filter("final").drop("final"))
        rows = level.filter("NOT final").drop("final")


def _find_shard_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges, holding one shard's members in memory at a time and streaming its replicas through the tree."""
    for (_, is_replica), blocks in groupby(
        _iter_shard_blocks(batches), key=lambda block: block[0]
    ):
        blocks = (fingerprints for _, fingerprints in blocks)
        if not is_replica:
            members = np.concatenate(list(blocks))
            tree, roots, blocks = (
                VantagePointTree(members, np.arange(len(members))),
                np.arange(len(members)),
                [members],
            )
        for queries in blocks:
            nodes = np.concatenate([members, queries]) if is_replica else members
            indices = np.arange(len(nodes) - len(queries), len(nodes))
            roots = np.concatenate([roots[: indices[0]], indices])
            previous_roots = roots.copy()
            tree.link(
                queries, indices, np.full(len(queries), bool(is_replica)), radius, roots
            )
            changed = roots != previous_roots
            signed_nodes = nodes.view(np.int64)
            yield pa.record_batch(
                {
                    "node": signed_nodes[changed],
                    "neighbour": signed_nodes[roots[changed]],
                }
            )


def _iter_shard_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["visitor"].to_numpy(
            zero_copy_only=False
        )
        for start, end in find_run_bounds(keys):
            yield divmod(keys[start], 2), batch["fingerprint"][
                start:end
            ].to_numpy().view(np.uint64)


register_pickle_by_value(__name__)
