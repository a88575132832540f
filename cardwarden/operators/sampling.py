"""Deterministic samples, train/test splits and folds that depend only on the keys and a seed.

A hash of the seed and key defines a pseudo-random row order. An exact fraction of a class then corresponds
to a hash threshold, so once that threshold is known, rows are assigned by a simple comparison without being
sorted or shuffled.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, concat, lit, md5, substring, when
from pyspark.sql.types import ArrayType

from cardwarden.schema import KEY, LABEL

SEED = 42
TRAIN = "train"
TEST = "test"

_HASH_DIGITS = 32
# Each search pass resolves this many hex digits of a threshold, so it collects at most 4,096 counts for each.
_DIGITS_PER_PASS = 3


def seeded_hash(key: str = KEY, seed: int | str = SEED) -> Column:
    """Return a pseudo-random sort key of 32 hex digits. Independent samples of the same rows need different seeds."""
    return md5(concat(lit(f"{seed}:"), col(key)))


def preview(
    df: DataFrame,
    n: int = 2,
    order_by: Column | None = None,
    key: str = KEY,
    row_number_col: str = "row_no",
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` and then by their unique ``key``, numbered from 1.

    The keys are selected first and the full rows fetched afterwards, which lets the scan skip most of the table.
    """
    sort_keys_df = df.select(
        (lit(0) if order_by is None else order_by).alias("_order"), key
    )
    top_keys = [
        row[key] for row in sort_keys_df.orderBy("_order", key).limit(n).collect()
    ]
    position = array_position(
        lit(top_keys).cast(ArrayType(df.schema[key].dataType)), col(key)
    )
    return df.filter(col(key).isin(top_keys)).select(
        position.cast("int").alias(row_number_col), "*"
    )


def sample_rows(
    df: DataFrame, n: int = 5, seed: int | str = SEED, key: str = KEY
) -> DataFrame:
    """Sample ``n`` rows without replacement and number them in ``example_no``."""
    return preview(df, n, seeded_hash(key, seed), key, "example_no")


def stratified_split(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = SEED,
    label: str = LABEL,
    key: str = KEY,
) -> DataFrame:
    """Add ``split`` (train or test), ``class_rows`` and ``class_test_rows`` to rows with a boolean label.

    The test set has exactly ``ceil(test_size * n)`` rows, allocated to classes by the largest remainder method.
    """

    def get_bucket_sizes(class_counts: Mapping[bool, int]) -> dict[bool, list[int]]:
        quotas = holdout_quotas(class_counts, test_size)
        return {
            value: [quotas[value], count - quotas[value]]
            for value, count in class_counts.items()
        }

    bucket, bucket_sizes = _assign_stratified_buckets(
        df, get_bucket_sizes, seeded_hash(key, seed), label
    )
    return df.withColumns(
        {
            "split": when(bucket == 0, TEST).otherwise(TRAIN),
            "class_rows": _class_count_column(
                label, {value: sum(sizes) for value, sizes in bucket_sizes.items()}
            ),
            "class_test_rows": _class_count_column(
                label, {value: sizes[0] for value, sizes in bucket_sizes.items()}
            ),
        }
    )


def stratified_folds(
    df: DataFrame, folds: int = 5, seed: int = SEED, label: str = LABEL, key: str = KEY
) -> DataFrame:
    """Add ``fold`` and ``class_rows``. Each class is split evenly, with any remainder going to the first folds."""

    def get_bucket_sizes(class_counts: Mapping[bool, int]) -> dict[bool, list[int]]:
        return {
            value: [count // folds + (fold < count % folds) for fold in range(folds)]
            for value, count in class_counts.items()
        }

    bucket, bucket_sizes = _assign_stratified_buckets(
        df, get_bucket_sizes, seeded_hash(key, seed), label
    )
    class_rows = _class_count_column(
        label, {value: sum(sizes) for value, sizes in bucket_sizes.items()}
    )
    return df.withColumns({"fold": bucket, "class_rows": class_rows})


def stratified_sample(
    df: DataFrame, max_rows: int, seed: int | str, label: str = LABEL, key: str = KEY
) -> DataFrame:
    """Sample exactly ``max_rows`` rows, preserving class proportions. Return ``df`` if it is within the limit."""
    if (total_rows := df.count()) <= max_rows:
        return df

    def get_bucket_sizes(class_counts: Mapping[bool, int]) -> dict[bool, list[int]]:
        quotas = holdout_quotas(class_counts, Fraction(max_rows, total_rows))
        return {
            value: [quotas[value], count - quotas[value]]
            for value, count in class_counts.items()
        }

    bucket, _ = _assign_stratified_buckets(
        df, get_bucket_sizes, seeded_hash(key, seed), label
    )
    return df.filter(bucket == 0).hint("rebalance")


def holdout_quotas(
    class_counts: Mapping[bool, int], test_size: float | Fraction
) -> dict[bool, int]:
    """Return the test row count per class, using the largest remainder method. Ties go to the fraud class."""
    n = sum(class_counts.values())
    n_test = math.ceil(n * Fraction(str(test_size)))
    quotas = {value: n_test * count // n for value, count in class_counts.items()}
    by_remainder = sorted(
        class_counts,
        key=lambda value: (n_test * class_counts[value] % n, value),
        reverse=True,
    )
    for value in by_remainder[: n_test - sum(quotas.values())]:
        quotas[value] += 1
    return quotas


@dataclass
class _RankSearch:
    """Radix selection state for one class: the target is the ``rank``-th of the ``rows`` hashes with ``prefix``."""

    label: bool
    rank: int
    rows: int
    prefix: str = ""

    def narrow(self, prefix_counts: Sequence[tuple[bool, str, int]]) -> None:
        for label, prefix, count in prefix_counts:
            if label == self.label and prefix.startswith(self.prefix):
                if self.rank <= count:
                    self.prefix, self.rows = prefix, count
                    return
                self.rank -= count

    @property
    def found(self) -> bool:
        return self.rank in (0, self.rows) or len(self.prefix) == _HASH_DIGITS

    @property
    def last_draw(self) -> str:
        return self.prefix.ljust(_HASH_DIGITS, "f") if self.rank else ""


def _assign_stratified_buckets(
    df: DataFrame,
    get_bucket_sizes: Callable[[Mapping[bool, int]], dict[bool, list[int]]],
    row_hash: Column,
    label: str,
) -> tuple[Column, dict[bool, list[int]]]:
    """Split each class into buckets in ``row_hash`` order. Return the bucket index column and sizes per class."""
    hashed_df = df.select(label, row_hash.alias("draw"))

    def count_prefixes(
        input_df: DataFrame, prefix_length: int
    ) -> list[tuple[bool, str, int]]:
        return sorted(
            map(
                tuple,
                input_df.groupBy(label, substring("draw", 1, prefix_length))
                .count()
                .collect(),
            )
        )

    prefix_length = _DIGITS_PER_PASS
    counts = count_prefixes(hashed_df, prefix_length)
    bucket_sizes = get_bucket_sizes(
        {
            value: sum(count for _, _, count in group)
            for value, group in itertools.groupby(counts, lambda row: row[0])
        }
    )
    searches_by_class = {
        value: [
            _RankSearch(value, rank, sum(sizes))
            for rank in itertools.accumulate(sizes[:-1])
        ]
        for value, sizes in bucket_sizes.items()
    }
    pending = [
        search
        for class_searches in searches_by_class.values()
        for search in class_searches
    ]
    while True:
        for search in pending:
            search.narrow(counts)
        pending = [search for search in pending if not search.found]
        if not pending:
            break
        candidates_df = hashed_df.filter(
            substring("draw", 1, prefix_length).isin(
                [search.prefix for search in pending]
            )
        )
        prefix_length += _DIGITS_PER_PASS
        counts = count_prefixes(candidates_df, prefix_length)

    bucket = lit(0)
    for boundary_searches in zip(*searches_by_class.values()):
        thresholds = {search.label: search.last_draw for search in boundary_searches}
        bucket += (
            row_hash
            > when(col(label), thresholds.get(True)).otherwise(thresholds.get(False))
        ).cast("int")
    return bucket, bucket_sizes


def _class_count_column(label: str, counts: Mapping[bool, int]) -> Column:
    return (
        when(col(label), counts.get(True, 0))
        .otherwise(counts.get(False, 0))
        .cast("bigint")
    )
