"""Feature preparation: standardised numeric features, followed by a one-hot indicator per category seen in training.

The category vocabulary is a DataFrame and is applied with joins, so it can be arbitrarily large.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from cardwarden.operators.columns import split_columns_by_type, to_long, union_all
from cardwarden.operators.joins import is_small, join_lookup
from cardwarden.operators.payments import cast_model_inputs
from cardwarden.operators.running import with_rank
from cardwarden.runtime import materialize
from cardwarden.schema import KEY, MODEL_FEATURES


@dataclass(frozen=True)
class Scaler:
    """Holds each column's training mean (None if it had no values) and population standard deviation."""

    moments: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit the scaler. Constant columns get stddev 1, and are detected by min and max to avoid rounding error."""
        moments = [
            f"array(avg({value}), if(min({value}) < max({value}), stddev_pop({value}), 1))"
            for value in (f"double(`{name}`)" for name in columns)
        ]
        return cls(
            dict(zip(columns, map(tuple, train.selectExpr(*moments).collect()[0])))
            if columns
            else {}
        )

    def scaled_sql(self, name: str) -> str:
        """Return the SQL expression for the standardised column."""
        mean, stddev = self.moments[name]
        return (
            "double(NULL)"
            if mean is None
            else f"(double(`{name}`) - {mean!r}D) / {stddev!r}D"
        )

    def model_input_sql(self, name: str) -> str:
        """Like ``scaled_sql``, but impute nulls with the mean."""
        return f"coalesce({self.scaled_sql(name)}, 0D)"


def standard_scale(
    train: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``scaled_<column>`` to ``df``, standardised by the mean and standard deviation in ``train``."""
    scaler = Scaler.fit(train, columns)
    return df.withColumns(
        {f"scaled_{name}": expr(scaler.scaled_sql(name)) for name in columns}
    )


def feature_name(
    source_col: str = "source_column", value_col: str = "feature_value"
) -> Column:
    """Build the feature name: ``<column>`` for a numeric feature, ``<column>_<value>`` for a one-hot indicator."""
    return concat_ws("_", source_col, value_col).alias("feature_name")


def fit_vocabulary(
    train: DataFrame, categorical: Sequence[str], first_index: int
) -> DataFrame:
    """Assign a ``feature_index`` to every non-null category, ordered by column position and then by code point."""
    categories = array(*(col(name).cast("string") for name in categorical)).cast(
        "array<string>"
    )
    counts = (
        train.select(posexplode(categories))
        .filter(isnotnull("col"))
        .groupBy("pos", "col")
        .count()
    )
    return with_rank(counts, [], ["pos", "col"], "rank").select(
        (col("rank") + (first_index - 1)).alias("feature_index"),
        lit(list(categorical)).cast("array<string>")[col("pos")].alias("source_column"),
        col("col").alias("feature_value"),
        col("count").alias("n_rows"),
    )


def feature_names(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return each feature's index and name, with the number of training rows in which it is present."""
    numeric, categorical = split_columns_by_type(train, features)
    feature_dfs = [fit_vocabulary(train, categorical, len(numeric))]
    if numeric:
        counts = train.agg(*(count(name).alias(name) for name in numeric))
        position = (array_position(lit(numeric), col("source_column")) - 1).cast("int")
        feature_dfs.append(
            to_long(counts, numeric, "source_column", "n_rows").withColumn(
                "feature_index", position
            )
        )
    return union_all(feature_dfs).select(
        "feature_index", "source_column", "feature_value", feature_name(), "n_rows"
    )


def one_hot_encode(
    df: DataFrame, vocabulary: DataFrame, categorical: Sequence[str]
) -> DataFrame:
    """Replace each categorical column with its one-hot index; null and unseen values become null.

    ``vocabulary`` is read once per column, so it should be materialized.
    """
    can_broadcast = is_small(vocabulary)
    for name in categorical:
        lookup = vocabulary.filter(col("source_column") == name)
        lookup = lookup.selectExpr(f"feature_value AS `{name}`", "feature_index")
        df = (
            df.join(broadcast(lookup), name, "left")
            if can_broadcast
            else join_lookup(df, lookup, [name], KEY)
        )
        df = df.drop(name).withColumnRenamed("feature_index", name)
    return df


def assemble_features(
    train: DataFrame, df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the sparse feature matrix of ``df`` as one row per entry, with preprocessing fitted on ``train``."""
    numeric, categorical = split_columns_by_type(train, features)
    scaler = Scaler.fit(train, numeric)
    vocabulary = materialize(fit_vocabulary(train, categorical, len(numeric)))
    entries = [
        f"{index}, {scaler.scaled_sql(name)}" for index, name in enumerate(numeric)
    ]
    entries += [f"`{name}`, 1D" for name in categorical]
    return (
        one_hot_encode(
            cast_model_inputs(df.select(KEY, *features), features),
            vocabulary,
            categorical,
        )
        .selectExpr(
            KEY,
            f"stack({len(entries)}, {', '.join(entries)}) AS (feature_index, entry_value)",
        )
        .dropna()
        .withColumn("vector_size", lit(len(numeric) + vocabulary.count()))
    )
