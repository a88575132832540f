"""Column expressions and array helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, split, transform, xxhash64

from cardwarden.runtime import register_pickle_by_value

ROW_KEY = ["row_id", "row_check"]
# Broadcast lookup tables up to this size when doing so avoids shuffling the document text.
LOOKUP_BYTES = 16 << 20


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` join key columns: never null, and equal only for rows with the same ``doc_id`` and text."""
    doc_id = col("doc_id").cast("long")
    text = text_or_empty()
    return [
        coalesce(doc_id, xxhash64(text)).alias("row_id"),
        F.hash(doc_id, text).alias("row_check"),
    ]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark doesn't reuse subexpressions inside array functions."""
    return transform(array(value), lambda x: func(x))[0]


def string_array(values: Sequence[str]) -> Column:
    """Build a string array literal in one call instead of one per element. Values must not contain newlines."""
    return (
        split(lit("\n".join(values)), "\n") if values else array().cast("array<string>")
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each run of equal values."""
    starts = np.flatnonzero(
        np.r_[True, values[1:] != values[:-1]][: len(values)]
    ).tolist()
    return list(zip(starts, [*starts[1:], len(values)]))


register_pickle_by_value(__name__)
