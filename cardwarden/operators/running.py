"""Running totals and ranks over groups of any size.

A standard window processes each group in a single task. To avoid this, rows are split into ordered blocks.
Windows run within each block, and the only group-wide window processes one aggregated row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from cardwarden.runtime import materialize


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    block_id: Column | None = None,
) -> DataFrame:
    """For each name in ``sums``, add ``<name>`` (the cumulative sum) and ``<name>_total`` (the group total).

    ``order`` must have no ties within a group, and ``groups`` must have no nulls. By default, blocks are range
    partitions of roughly equal size. To save a shuffle, pass a ``block_id`` expression that is non-decreasing
    with respect to ``order``.
    """
    if block_id is None:
        # Range boundaries are sampled, so checkpoint to keep block IDs consistent on both sides of the join.
        df = materialize(
            df.repartitionByRange(*groups, *order).withColumn(
                "_block", spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_block", block_id)
    keys = [*groups, "_block"]

    group_window = Window.partitionBy(*groups).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *keys,
            *(
                coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(name)
                for name in sums
            ),
            *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in sums),
        )
    )
    cumulative_window = (
        Window.partitionBy(keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(value).over(cumulative_window)
        for name, value in sums.items()
    }
    return df.join(offsets, keys).withColumns(totals).drop("_block")


def with_rank(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``groups`` is empty."""
    ranked = running_totals(
        df.withColumn("_all", lit(0)), groups or ["_all"], order, {rank_col: lit(1)}
    )
    return ranked.withColumn(rank_col, col(rank_col).cast("int")).drop(
        "_all", f"{rank_col}_total"
    )


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group with their rank. Each task shuffles only its local top ``k`` per group."""
    rank = row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)
