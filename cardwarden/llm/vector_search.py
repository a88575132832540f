"""Exact top-k search over integer vectors, with a KD-tree per shard.

Each query first searches one shard. The k-th distance found there is an upper bound for all other shards,
where it prunes subtrees early and filters out results that can't reach the top k. A task processes one shard
and one block of queries, so neither side is broadcast or has to fit in memory.
"""

import heapq
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from cardwarden.operators.running import top_per_group
from cardwarden.runtime import register_pickle_by_value, stored

_MAX_DISTANCE = np.iinfo(np.int64).max


class Metric(NamedTuple):
    """A pairwise distance function, its lower bound for a bounding box, and the sign that converts it to a score."""

    distances: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bounds: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    sign: int


INNER_PRODUCT = Metric(
    distances=lambda queries, points: -(queries @ points.T),
    bounds=lambda queries, low, high: -(
        queries @ low + queries.clip(min=0) @ (high - low)
    ),
    sign=-1,
)
SQUARED_DISTANCE = Metric(
    distances=lambda queries, points: (queries**2).sum(1)[:, None]
    - 2 * queries @ points.T
    + (points**2).sum(1),
    bounds=lambda queries, low, high: ((queries - queries.clip(low, high)) ** 2).sum(1),
    sign=1,
)


class KdTree:
    """KD-tree whose nodes have tight bounding boxes and split at the median of their widest dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.least_id = ids.min()
        if len(ids) <= leaf_size:
            self.ids = ids
            self.points = points
            self.halves = []
        else:
            order = np.lexsort((ids, points[:, np.argmax(self.high - self.low)]))
            self.halves = [
                KdTree(ids[half], points[half], leaf_size)
                for half in np.array_split(order, 2)
            ]

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        limits: np.ndarray,
        k: int,
        metric: Metric,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and distances of each query's ``k`` nearest points within its distance limit.

        Queries traverse the tree as a batch, best-first. The node with the lowest bound is visited next, and only
        for queries where it could still contain a closer point, or an equally close one with a smaller id.
        """
        distances, ids = np.full((2, len(queries), k), _MAX_DISTANCE)
        tiebreaker = count()
        heap = [
            (
                0,
                next(tiebreaker),
                self,
                np.arange(len(queries)),
                np.full(len(queries), -_MAX_DISTANCE),
            )
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            kth_distance = distances[active, -1]
            can_improve = (bounds < kth_distance) | (
                (bounds == kth_distance) & (node.least_id < ids[active, -1])
            )
            if not len(active := active[can_improve & (bounds <= limits[active])]):
                continue
            vectors = queries[active]
            for child in node.halves:
                bounds = _as_longs(metric.bounds(vectors, child.low, child.high))
                heapq.heappush(
                    heap, (bounds.min(), next(tiebreaker), child, active, bounds)
                )
            if not node.halves:
                leaf_distances = _as_longs(metric.distances(vectors, node.points))
                leaf_distances[query_ids[active, None] == node.ids] = _MAX_DISTANCE
                improved = leaf_distances.min(axis=1) <= np.minimum(
                    distances[active, -1], limits[active]
                )
                active = active[improved]
                leaf_distances = leaf_distances[improved]
                all_distances = np.hstack([distances[active], leaf_distances])
                all_ids = np.hstack(
                    [ids[active], np.broadcast_to(node.ids, leaf_distances.shape)]
                )
                top_k = np.lexsort((all_ids, all_distances))[:, :k]
                distances[active] = np.take_along_axis(all_distances, top_k, 1)
                ids[active] = np.take_along_axis(all_ids, top_k, 1)
        valid = (distances < _MAX_DISTANCE) & (distances <= limits[:, None])
        return np.nonzero(valid)[0], ids[valid], distances[valid]


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if it isn't finite."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = INNER_PRODUCT,
    *,
    shard_size: int = 1 << 14,
    block_size: int = 1 << 13,
    leaf_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and a query never matches its own id. Shorter vectors are zero-padded.

    Rows with a null id, vector or component are dropped. Scores are exact, and saturate at the 64-bit limits.
    Duplicate candidates are kept; queries are deduplicated by id, keeping the smallest vector. If either
    input is empty, so is the result. The three size parameters bound task memory and don't affect the result.
    """
    candidates = stored(_filter_valid_vectors(candidates))
    queries = stored(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_shards = candidates.count() // shard_size + 1
    num_blocks = queries.count() // block_size + 1
    shard_id = pmod(xxhash64("vec_id", "vector"), num_shards)

    def search_shard(point_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _search_shard(point_table, query_table, k, metric, leaf_size)

    def search(routed_queries: DataFrame, num_blocks: int) -> DataFrame:
        points = candidates.select("*", shard_id.alias("shard"))
        points = points.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        query_blocks = routed_queries.select(
            col("vec_id").alias("query_id"),
            col("vector").alias("query"),
            "limit",
            "shard",
            pmod(F.hash("vec_id"), num_blocks).alias("block"),
        )
        cogrouped = points.groupBy("shard", "block").cogroup(
            query_blocks.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, distance long"
        )

    hits = search(
        queries.withColumns({"limit": lit(_MAX_DISTANCE), "shard": shard_id}),
        num_blocks // num_shards + 1,
    )
    if num_shards > 1:
        hits = stored(hits)
        limit = when(F.count("*") == k, F.max("distance")).alias("limit")
        bounded = queries.join(
            hits.groupBy(col("query_id").alias("vec_id")).agg(limit), "vec_id", "left"
        )
        other_shards = array_remove(
            sequence(lit(0).cast("long"), lit(num_shards - 1)), shard_id
        )
        bounded = bounded.withColumn(
            "limit", coalesce("limit", lit(_MAX_DISTANCE))
        ).withColumn("shard", explode(other_shards))
        hits = hits.unionByName(search(bounded, num_blocks))
    ranked = top_per_group(hits, ["query_id"], ["distance", "vec_id"], k, "rank")
    return ranked.select(
        "query_id", "rank", "vec_id", (metric.sign * col("distance")).alias("score")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    return df.filter(forall("vector", lambda x: x.isNotNull()))


def _search_shard(
    point_table: pa.Table, query_table: pa.Table, k: int, metric: Metric, leaf_size: int
) -> pa.Table:
    query_ids = query_table["query_id"].to_numpy()
    query_indices = ids = distances = np.empty(0, np.int64)
    if len(point_table) and len(query_table):
        candidates, queries = _to_matrices(
            point_table["vector"], query_table["query"], metric
        )
        tree = KdTree(point_table["vec_id"].to_numpy(), candidates, leaf_size)
        query_indices, ids, distances = tree.nearest(
            query_ids, queries, query_table["limit"].to_numpy(), k, metric
        )
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": ids, "distance": distances}
    )


def _to_matrices(
    points: pa.ChunkedArray, queries: pa.ChunkedArray, metric: Metric
) -> list[np.ndarray]:
    """Convert both inputs to matrices of row vectors, in the fastest dtype that represents every score exactly."""
    chunks = [*points.chunks, *queries.chunks]
    lengths = np.concatenate([chunk.value_lengths().to_numpy() for chunk in chunks])
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.concatenate(
        [chunk.flatten() for chunk in chunks]
    )
    sides = np.split(matrix, [len(points)])
    point_bound, query_bound = (
        np.abs(side.astype(float)).max(axis=0, keepdims=True) + 1 for side in sides
    )
    bound = 4 * metric.distances(query_bound, -point_bound).item()
    return [
        side.astype(
            np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object
        )
        for side in sides
    ]


def _as_longs(distances: np.ndarray) -> np.ndarray:
    return (
        distances.clip(1 - _MAX_DISTANCE, _MAX_DISTANCE - 1)
        if distances.dtype == object
        else distances
    ).astype(np.int64)


register_pickle_by_value(__name__)
