"""Joins that handle key skew by broadcasting or salting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cardwarden.runtime import materialize

_FIXED_FIELD_BYTES = 16


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows of ``df`` fit within the broadcast threshold. Assumes fixed-width columns."""
    return n_rows * len(df.columns) * _FIXED_FIELD_BYTES <= _broadcast_threshold(df)


def is_small(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a materialized DataFrame fits in ``max_bytes`` (default: the session's broadcast threshold)."""
    max_bytes = _broadcast_threshold(df) if max_bytes is None else max_bytes
    if max_bytes < 0:
        return False
    varlen_cols = [
        F.col(f.name)
        for f in df.schema
        if isinstance(f.dataType, (StringType, BinaryType))
    ]
    varlen_cols += [
        to_json(f.name)
        for f in df.schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]
    n_rows, *varlen_bytes = df.agg(
        count("*"), *(F.sum(octet_length(col)) for col in varlen_cols)
    ).collect()[0]
    return (
        n_rows * len(df.columns) * _FIXED_FIELD_BYTES + sum(filter(None, varlen_bytes))
        <= max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame fits within the threshold; larger ones use a shuffle join."""
    return F.broadcast(df) if is_small(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Left, inner or semi join ``df``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise hot keys are salted with a hash
    of ``salt_by``, which should vary from row to row.
    """
    lookup = materialize(lookup)
    return join_sized_lookup(df, lookup, is_small(lookup), keys, salt_by, how)


def join_sized_lookup(
    df: DataFrame,
    lookup: DataFrame,
    broadcast: bool,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join like ``join_lookup``, given an already materialized lookup and whether to ``broadcast`` it."""
    if broadcast:
        return df.join(F.broadcast(lookup), list(keys), how)
    # Salt only the keys that would overload a partition, so the rest of the lookup is not replicated.
    n_salts = min(
        max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 64), 1_000
    )
    key_hash = xxhash64(*keys)
    hot_key_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], 1 / n_salts).first()[0]
    )
    salts_per_key = when(key_hash.isin(hot_key_hashes), n_salts).otherwise(1)
    return (
        df.withColumn("_salt", pmod(F.hash(salt_by), salts_per_key))
        .join(
            lookup.withColumn("_salt", explode(sequence(lit(0), salts_per_key - 1))),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def _broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
