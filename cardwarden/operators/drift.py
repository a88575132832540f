"""Feature drift metrics comparing live payments with a model's training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from cardwarden.functions.measures import sum_counts
from cardwarden.operators.columns import (
    split_columns_by_type,
    to_long,
    union_all,
    fill_missing_groups,
)
from cardwarden.operators.running import running_totals
from cardwarden.schema import MODEL_FEATURES, TEXT_FEATURES


def count_unseen_values(
    history: DataFrame, live: DataFrame, columns: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Count live rows per categorical feature whose value is null or unseen, and so sets no one-hot indicator."""
    value, n_live = col("value"), col("live")
    is_unseen = value.isNotNull() & (col("history") == 0)
    count_cols = ["n_known_values", "n_rows", "n_null", "n_unseen", "n_unseen_values"]
    summary = (
        _value_counts(history, live, columns, "string")
        .groupBy("source_column")
        .agg(
            count_if(value.isNotNull() & ~is_unseen).alias("n_known_values"),
            sum_counts(n_live).alias("n_rows"),
            sum_counts(when(value.isNull(), n_live)).alias("n_null"),
            sum_counts(when(is_unseen, n_live)).alias("n_unseen"),
            count_if(is_unseen).alias("n_unseen_values"),
            F.min(when(is_unseen, struct(-n_live, value)))["value"].alias(
                "top_unseen_value"
            ),
        )
        .selectExpr(
            "source_column",
            *count_cols,
            "try_divide(n_null + n_unseen, n_rows) AS ignored_share",
            "top_unseen_value"
        )
    )
    return fill_missing_groups(summary, {"source_column": columns}, count_cols)


def feature_drift(
    history: DataFrame, live: DataFrame, columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute an exact distance in [0, 1] per feature: Kolmogorov-Smirnov if numeric, otherwise total variation."""
    numeric, categorical = split_columns_by_type(history, columns)
    distances = []
    if numeric:
        counts = _value_counts(history, live, numeric, "double").filter(
            isnotnull("value")
        )
        sum_cols = {"history_so_far": "history", "live_so_far": "live"}
        cumulative = running_totals(counts, ["source_column"], ["value"], sum_cols)
        cdf_diff = _abs_proportion_diff(
            "history_so_far", "history_so_far_total", "live_so_far", "live_so_far_total"
        )
        distances.append(_summarise(cumulative, F.max(cdf_diff)))
    if categorical:
        counts = _value_counts(history, live, categorical, "string").filter(
            isnotnull("value")
        )
        totals = counts.groupBy("source_column").agg(
            F.sum("history").alias("history_total"), F.sum("live").alias("live_total")
        )
        # The totals have one row per feature, so they are safe to broadcast.
        joined = counts.join(broadcast(totals), "source_column")
        distances.append(
            _summarise(
                joined,
                F.sum(
                    _abs_proportion_diff(
                        "history", "history_total", "live", "live_total"
                    )
                )
                / 2,
            )
        )
    return fill_missing_groups(
        union_all(distances), {"source_column": columns}, ["n_history", "n_live"]
    )


def _value_counts(
    history: DataFrame, live: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    combined = union_all(
        df.select(*columns, lit(is_live).alias("is_live"))
        for df, is_live in ((history, False), (live, True))
    )
    values = {name: col(name).cast(data_type) for name in columns}
    return (
        to_long(combined, values, "source_column", "value", keep=["is_live"])
        .groupBy("source_column", "value")
        .agg(
            count_if(~col("is_live")).alias("history"),
            count_if("is_live").alias("live"),
        )
    )


def _abs_proportion_diff(
    history: str, history_total: str, live: str, live_total: str
) -> Column:
    return F.abs(try_divide(history, history_total) - try_divide(live, live_total))


def _summarise(counts: DataFrame, distance: Column) -> DataFrame:
    return counts.groupBy("source_column").agg(
        F.sum("history").alias("n_history"),
        F.sum("live").alias("n_live"),
        distance.alias("distance"),
    )
