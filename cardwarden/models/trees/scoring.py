"""Scoring for trees stored as one row per node.

Every tree is rooted at node 1. From node n a row goes to 2n + 1 if its numeric ``feature`` exceeds
``threshold`` or its categorical ``feature`` equals ``match_value``, and otherwise to 2n. Traversal stops when
the node's ``feature`` is null or the child is missing, and returns that node's ``value``.

Trees are traversed in an Arrow UDF, without a shuffle. Expressed as nested CASE expressions, a forest would
exceed the JVM's method size limit for compilation.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    try_add,
    try_multiply,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from cardwarden.models.features import Scaler
from cardwarden.models.signature import Signature
from cardwarden.models.trees.kernels import Tree, find_leaves
from cardwarden.operators.joins import join_lookup
from cardwarden.runtime import materialize, register_pickle_by_value
from cardwarden.schema import KEY

register_pickle_by_value(__name__)

# At 40 bytes per node, this caps the model sent to each task at 160 MB.
MAX_BROADCAST_NODES = 4_000_000

_NODE_COLUMNS = ("tree_no", "node_no", "feature", "threshold", "match_value", "value")


def with_tree_sums(
    df: DataFrame,
    nodes: DataFrame,
    signature: Signature,
    scaler: Scaler,
    stages: Sequence[int] | None = None,
    max_shipped_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add ``trees`` (the tree count) and ``sums`` (the summed output of the first n trees, for each n in ``stages``).

    Without ``stages``, ``sums`` holds a single sum over all trees. Models too large to broadcast are scored
    with joins instead.
    """
    numeric = {name: expr(scaler.model_input_sql(name)) for name in signature.numeric}
    categorical = {name: col(name).cast("string") for name in signature.categorical}
    nodes = nodes.select(*_NODE_COLUMNS).filter("node_no > 0")
    table = nodes.limit(max_shipped_nodes + 1).toArrow()
    if len(table) > max_shipped_nodes:
        return _sum_by_joins(df, nodes, numeric, categorical, stages)

    trees, vocabularies = _compile_trees(table, list(numeric), list(categorical))
    tree_counts = list(stages or [len(trees)])
    n_numeric = len(numeric)

    def sum_trees(*columns: pa.Array) -> pa.Array:
        codes = (
            pc.index_in(values, vocabulary)
            for values, vocabulary in zip(columns[n_numeric:], vocabularies)
        )
        features = np.array(
            [column.to_numpy(False) for column in (*columns[:n_numeric], *codes)],
            np.float64,
        )
        running_sum = np.zeros(features.shape[1])
        sums = np.zeros((len(tree_counts), features.shape[1]))
        for count, tree in enumerate(trees[: max(tree_counts)], 1):
            running_sum += tree.value[find_leaves(tree, features)]
            if count in tree_counts:
                sums[tree_counts.index(count)] = running_sum
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, len(tree_counts), np.int32), sums.T.ravel()
        )

    sums = arrow_udf(sum_trees, ArrayType(DoubleType()))(
        *numeric.values(), *categorical.values()
    )
    return df.withColumns({"trees": lit(len(trees)), "sums": sums})


def _compile_trees(
    table: pa.Table, numeric: list[str], categorical: list[str]
) -> tuple[list[Tree], list[pa.Array]]:
    """Return the trees as arrays, plus each categorical column's vocabulary of split values, encoded by index."""
    table = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    # Split conditions that are incomplete or reference an unknown feature are always false.
    column = np.zeros(len(table), np.intp)
    low = np.full(len(table), np.inf)
    high = np.full(len(table), np.inf)
    vocabularies = []
    for feature_index, name in enumerate([*numeric, *categorical]):
        operand = table["threshold" if name in numeric else "match_value"]
        mask = (
            pc.and_(pc.equal(table["feature"], name), operand.is_valid())
            .fill_null(False)
            .to_numpy()
        )
        column[mask], operand = feature_index, operand.filter(mask)
        if name in numeric:
            low[mask] = operand.to_numpy()
        else:
            vocabularies.append(operand.unique())
            high[mask] = pc.index_in(operand, vocabularies[-1]).to_numpy()
            low[mask] = high[mask] - 1

    is_split = table["feature"].is_valid().to_numpy()
    node_ids = table["node_no"].to_numpy().astype(np.uint64)
    starts = np.flatnonzero(np.diff(table["tree_no"].to_numpy())) + 1
    by_tree = zip(
        *(
            np.split(arr, starts)
            for arr in (
                node_ids,
                is_split,
                column,
                low,
                high,
                table["value"].to_numpy(),
            )
        )
    )
    return [_build_tree(*nodes) for nodes in by_tree if 1 in nodes[0][:1]], vocabularies


def _build_tree(
    node_ids: np.ndarray,
    is_split: np.ndarray,
    column: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    value: np.ndarray,
) -> Tree:
    """Build a tree from the root and each split's children. A missing child becomes a leaf with its parent's value."""
    parents = np.repeat(np.flatnonzero(is_split), 2)
    expected_ids = np.concatenate(
        [
            node_ids[:1],
            2 * node_ids[parents] + np.arange(len(parents), dtype=np.uint64) % 2,
        ]
    )
    rows = np.searchsorted(node_ids, expected_ids).clip(max=len(node_ids) - 1)
    exists = node_ids[rows] == expected_ids
    rows, is_internal = (
        np.where(exists, rows, np.r_[0, parents]),
        exists & is_split[rows],
    )
    left = np.where(is_internal, 2 * np.cumsum(is_split)[rows] - 1, 0)
    return Tree(
        left,
        column[rows],
        np.where(is_internal, low[rows], np.inf),
        high[rows],
        value[rows],
    )


def _sum_by_joins(
    df: DataFrame,
    nodes: DataFrame,
    numeric: Mapping[str, Column],
    categorical: Mapping[str, Column],
    stages: Sequence[int] | None,
) -> DataFrame:
    """Compute the tree sums by traversing all trees at once, with one join per level."""
    tree_ids = sorted(
        row.tree_no for row in nodes.filter("node_no = 1").select("tree_no").collect()
    )
    goes_right = lit(False)
    for name in (*numeric, *categorical):
        condition = (
            col(name) > col("threshold")
            if name in numeric
            else col(name) == col("match_value")
        )
        goes_right |= (col("feature") == name) & condition
    child = try_add(try_multiply("node_no", lit(2)), when(goes_right, 1).otherwise(0))

    inputs = [value.alias(name) for name, value in {**numeric, **categorical}.items()]
    active = df.select(
        KEY, *inputs, explode(lit(tree_ids).cast("array<int>")).alias("tree_no")
    )
    active = active.withColumns({"node_no": lit(1).cast("bigint"), "reached": lit(0.0)})
    finished = active.limit(0)
    while not active.isEmpty():
        next_level = join_lookup(
            active, nodes, ["tree_no", "node_no"], KEY
        ).withColumns(
            {
                "node_no": when(isnotnull("feature"), child),
                "reached": coalesce("value", "reached"),
            }
        )
        next_level = materialize(next_level.select(*active.columns))
        finished = finished.union(next_level.filter("node_no IS NULL"))
        active = next_level.filter("node_no IS NOT NULL")

    sums = [
        F.sum(when(col("tree_no").isin(tree_ids[:count]), col("reached")))
        for count in stages or [len(tree_ids)]
    ]
    totals = finished.groupBy(KEY).agg(array(*sums).alias("sums"))
    return df.join(totals, KEY, "left").select(
        *df.columns, lit(len(tree_ids)).alias("trees"), "sums"
    )
