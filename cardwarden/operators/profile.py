"""Column profiling for any table. NaN is treated as missing throughout."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from cardwarden.functions.measures import estimate_distinct, sum_counts
from cardwarden.functions.parsing import quoted
from cardwarden.operators.columns import (
    split_columns_by_type,
    to_long,
    fill_missing_groups,
)
from cardwarden.operators.running import running_totals
from cardwarden.runtime import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_STATISTICS = (
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)
# Quantile sketches have a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 2_000
_SKETCH_TASKS = 8_192


def null_counts(df: DataFrame) -> DataFrame:
    """Count rows and missing values per column."""
    counts = df.agg(
        count("*").alias("_rows"),
        *(count(v).alias(n) for n, v in _nan_to_null_columns(df).items()),
    )
    non_null_counts = to_long(
        counts, df.columns, "column_name", "present", keep=["_rows"]
    )
    return non_null_counts.selectExpr(
        "column_name", "_rows AS n_rows", "_rows - present AS n_missing"
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Compute exact counts of rows, missing values and distinct values per column."""
    strings = {
        name: value.cast("string") for name, value in _nan_to_null_columns(df).items()
    }
    counts = (
        to_long(df, strings, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_counts(when(isnull("value"), col("count"))).alias("n_missing"),
            count("value").alias("n_distinct"),
        )
    )
    return fill_missing_groups(
        counts, {"column_name": df.columns}, ["n_rows", "n_missing", "n_distinct"]
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Count non-missing values and estimate cardinality per column. Only fixed-size sketches are shuffled."""
    summary = _coalesce_for_sketches(df).agg(
        *(
            struct(
                count(value).alias("n_values"),
                estimate_distinct(value).alias("approx_distinct"),
            ).alias(name)
            for name, value in _nan_to_null_columns(df).items()
        )
    )
    return to_long(summary, df.columns, "column_name", "counts").select(
        "column_name", "counts.*"
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    groups: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles per numeric column.

    ``groups`` maps names to filter conditions, which may overlap. Results are identified by ``label_group``.
    """
    doubles = _columns_as_doubles(df, columns)
    conditions = groups or {"all": lit(True)}
    series = list(itertools.product(conditions, doubles))
    value_array = array(
        *(when(conditions[group], doubles[name]) for group, name in series)
    )
    values = (
        _coalesce_for_sketches(df)
        .select(posexplode(value_array).alias("series", "value"))
        .filter("value IS NOT NULL")
    )
    summary = materialize(_summarise(values))

    labels = lit([list(pair) for pair in series])[col("series")]
    stats = summary.join(_exact_quartiles(values, summary), "series").select(
        labels[0].alias("label_group"), labels[1].alias("column_name"), *_STATISTICS
    )
    stats = fill_missing_groups(
        stats, {"label_group": conditions, "column_name": doubles}, ["n_values"]
    )
    return stats if groups else stats.drop("label_group")


def _summarise(values: DataFrame) -> DataFrame:
    """Compute summary statistics per series, including lower and upper bounds for each quartile."""
    margin = 4 / _SKETCH_ACCURACY
    quantile_levels = [
        level + offset for level in QUARTILES.values() for offset in (-margin, margin)
    ]
    # For a small series the margin can be less than one row, so use the min and max as bounds.
    bounds = when(
        count("*") < _SKETCH_ACCURACY,
        array([F.min("value"), F.max("value")] * len(QUARTILES)),
    )
    return values.groupBy("series").agg(
        count("*").alias("n_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        bounds.otherwise(
            percentile_approx("value", quantile_levels, _SKETCH_ACCURACY)
        ).alias("brackets"),
    )


def _exact_quartiles(values: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute exact quartiles by ranking only the values within each quartile's sketch-derived bounds.

    Other values are rounded up to the next lower bound (or the maximum), which does not affect the quartiles.
    Only about 1% of the values are shuffled, and no task has to hold an entire series.
    """
    when_clauses = " ".join(
        f"WHEN value <= brackets[{lower_index + 1}] THEN greatest(value, brackets[{lower_index}])"
        for lower_index in range(0, 2 * len(QUARTILES), 2)
    )
    counts = (
        # Safe to broadcast: the summary has one row per column and group, regardless of table size.
        values.join(broadcast(summary), "series")
        .groupBy(
            "series",
            "n_values",
            expr(f"CASE {when_clauses} ELSE max_value END").alias("value"),
        )
        .count()
    )

    def interpolate_quantile(level: float) -> Column:
        position = (col("n_values") - 1) * level
        lower = F.min(when(col("through") > floor(position), col("value")))
        upper = F.min(when(col("through") > ceil(position), col("value")))
        return lower + (upper - lower) * (position % 1)

    return (
        running_totals(counts, ["series"], ["value"], {"through": "count"})
        .groupBy("series", "n_values")
        .agg(
            *(
                interpolate_quantile(level).alias(name)
                for name, level in QUARTILES.items()
            )
        )
        .drop("n_values")
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Estimate numeric columns' quartiles (at most 0.05% rank error) in one pass, with exact count, min and max."""
    doubles = _columns_as_doubles(df, columns)
    summary = _coalesce_for_sketches(df).agg(
        *(
            struct(
                count(value).alias("n_values"),
                F.min(value).alias("min_value"),
                percentile_approx(
                    value, list(QUARTILES.values()), _SKETCH_ACCURACY
                ).alias("quartiles"),
                F.max(value).alias("max_value"),
            ).alias(name)
            for name, value in doubles.items()
        )
    )
    return to_long(summary, list(doubles), "column_name", "summary").select(
        "column_name",
        "summary.n_values",
        "summary.min_value",
        *(
            get("summary.quartiles", index).alias(name)
            for index, name in enumerate(QUARTILES)
        ),
        "summary.max_value",
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find the values that account for at least ``1 / inverse_support`` of a column's non-null values.

    A Misra-Gries pass produces a bounded candidate set with no false negatives. A second pass counts
    only the candidates individually, so the long tail is never shuffled.
    """
    hashes = _coalesce_for_sketches(df).select(
        *(xxhash64(name).alias(name) for name in columns)
    )
    candidates = hashes.freqItems(list(columns), 1 / (2 * inverse_support)).first()
    candidate_exprs = {
        name: when(
            isnotnull(name),
            struct(
                when(
                    xxhash64(name).isin(candidate_hashes), col(name).cast("string")
                ).alias("frequent_value")
            ),
        )
        for name, candidate_hashes in zip(columns, candidates)
    }
    counts = (
        to_long(df, candidate_exprs, "column_name", "cell")
        .filter(isnotnull("cell"))
        .groupBy("column_name", "cell.frequent_value")
        .agg(count("*").alias("approx_count"))
    )
    # Window partitions stay small: each column has one row per candidate, plus one for all other values.
    return counts.withColumn(
        "n_values", expr("sum(approx_count) OVER (PARTITION BY column_name)")
    ).filter(
        isnotnull("frequent_value")
        & (col("approx_count") * inverse_support >= col("n_values"))
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, using rows where both have a value.

    The correlation is null if either column is constant.
    """
    doubles = _columns_as_doubles(df, columns)
    pairs = list(itertools.combinations_with_replacement(range(len(doubles)), 2))
    stack_args = ", ".join(f"{a}, {b}, v{a}, v{b}" for a, b in pairs)
    upper_triangle = (
        df.select(
            *(value.alias(f"v{index}") for index, value in enumerate(doubles.values()))
        )
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (a, b, x, y)")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            count("*").alias("n_pairs"),
            # Rounding error can give a constant column a nonzero variance, so compare min and max instead.
            expr("min(x) < max(x) AND min(y) < max(y)").alias("varying"),
            expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))").alias(
                "r"
            ),
        )
        .withColumn(
            "correlation",
            expr("CASE WHEN varying THEN if(a = b OR abs(r) > 1, sign(r), r) END"),
        )
    )
    names = lit(list(doubles))
    matrix = upper_triangle.withColumn(
        "pair", expr("explode(array_distinct(array(array(a, b), array(b, a))))")
    ).select(
        names[col("pair")[0]].alias("column_a"),
        names[col("pair")[1]].alias("column_b"),
        "n_pairs",
        "correlation",
    )
    return fill_missing_groups(
        matrix, {"column_a": list(doubles), "column_b": list(doubles)}, ["n_pairs"]
    )


def _coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count regardless of table size, since a single reducer merges every task's sketch.

    The cap is at least ``_SKETCH_TASKS`` to preserve parallelism when executors have not been allocated yet.
    """
    return df.coalesce(
        max(4 * df.sparkSession.sparkContext.defaultParallelism, _SKETCH_TASKS)
    )


def _nan_to_null_columns(df: DataFrame) -> dict[str, Column]:
    return {
        name: (
            nanvl(quoted(name), lit(None))
            if dtype in ("float", "double")
            else col(quoted(name))
        )
        for name, dtype in df.dtypes
    }


def _columns_as_doubles(
    df: DataFrame, columns: Sequence[str] | None
) -> dict[str, Column]:
    names = split_columns_by_type(df)[0] if columns is None else columns
    return {
        name: value.cast("double")
        for name, value in _nan_to_null_columns(df.select(*map(quoted, names))).items()
    }
