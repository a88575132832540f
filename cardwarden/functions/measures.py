"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8% in 8 KB.
_SKETCH_BITS = 14


def sum_amount_if(condition: Column | None = None, amount: str = "amount") -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    value = col(amount) if condition is None else when(condition, col(amount))
    return coalesce(F.sum(value), lit(0)).cast("decimal(20,2)")


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def estimate_distinct(value: Column | str) -> Column:
    """Estimate the number of distinct non-null values with HyperLogLog."""
    sketch = hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _SKETCH_BITS)
    # A merged sketch is estimated from its registers alone, so the result is independent of row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
