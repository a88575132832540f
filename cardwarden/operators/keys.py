"""Enforce primary key uniqueness on tables without key constraints by keeping the first valid row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from cardwarden.operators.columns import union_all
from cardwarden.operators.joins import is_small, join_lookup
from cardwarden.schema import KEY

INSERTED = "inserted"
INVALID = "invalid"
DUPLICATE = "repeated"
ALREADY_STORED = "stored"

# Sized for a full micro-batch of keys. May exceed the broadcast threshold because it avoids shuffling the table.
MAX_BROADCAST_KEY_BYTES = 64 << 20


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Each task keeps one candidate per key before the shuffle."""
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(min_by(payload, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str = KEY, spread_by: str | None = None
) -> DataFrame:
    """Semi join a large table to the keys in ``batch``. Only a very large batch requires a shuffle.

    If the table's keys may be skewed, pass ``spread_by`` as the column to salt by (see ``join_lookup``).
    """
    batch_keys = batch.select(key)
    if is_small(batch_keys, MAX_BROADCAST_KEY_BYTES):
        return table.join(broadcast(batch_keys), key, "left_semi")
    if spread_by:
        return join_lookup(table, batch_keys.distinct(), [key], spread_by, "left_semi")
    return table.join(batch_keys.distinct(), key, "left_semi")


def classify_inserts(
    batch: DataFrame, arrival_order: Column, target: DataFrame | None = None
) -> DataFrame:
    """Add the ``outcome`` of inserting each conformed row into ``target``, using the first rule that matches.

    ``invalid``: ``bad_column`` is set. ``stored``: the key already exists in ``target``. ``repeated``: a valid row
    with the same key has a lower ``arrival_order``. Otherwise ``inserted``. ``arrival_order`` must be unique.
    ``batch`` is read several times, so it should be materialized.
    """
    valid = batch.filter(isnull("bad_column"))
    key_dfs = [
        valid.select(KEY, arrival_order.alias("_arrival"), lit(False).alias("_stored"))
    ]
    if target is not None:
        key_dfs.append(
            filter_by_batch_keys(target, valid).select(KEY, lit(True).alias("_stored"))
        )
    # Most keys are unique, so joining only the duplicate keys usually avoids shuffling the wide rows.
    duplicate_keys = (
        union_all(key_dfs)
        .groupBy(KEY)
        .agg(
            F.min("_arrival").alias("_first"),
            F.max("_stored").alias("_stored"),
            count("*").alias("claims"),
        )
        .filter("claims > 1")
        .drop("claims")
    )
    outcome = (
        when(isnotnull("bad_column"), INVALID)
        .when(col("_stored"), ALREADY_STORED)
        .when(arrival_order > col("_first"), DUPLICATE)
        .otherwise(INSERTED)
    )
    return join_lookup(batch, duplicate_keys, [KEY], arrival_order).select(
        *batch.columns, outcome.alias("outcome")
    )
