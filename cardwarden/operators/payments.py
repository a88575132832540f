"""Queries on the payment tables. All filters and projections are pushed down to the scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from cardwarden.operators.columns import fill_defaults, split_columns_by_type
from cardwarden.schema import CARD, KEY, LABEL, MODEL_FEATURES, PREDICTION

_SCORING_DEFAULTS = {PREDICTION: False, "is_fraud_from_api": False}


def filter_labelled_payments(df: DataFrame) -> DataFrame:
    """Return rows with a non-null fraud label."""
    return df.filter(col(LABEL).isNotNull())


def filter_trainable_payments(df: DataFrame) -> DataFrame:
    """Return rows with a label and an amount. The other features may be null."""
    return filter_labelled_payments(df).filter(col("amount").isNotNull())


def filter_unscored_payments(df: DataFrame) -> DataFrame:
    """Return rows that have no prediction yet."""
    return df.filter(col(PREDICTION).isNull())


def is_scorable() -> Column:
    """Check whether a row is unscored and has an amount. Rows without an amount stay pending."""
    return col(PREDICTION).isNull() & col("amount").isNotNull()


def scorable_payments(df: DataFrame) -> DataFrame:
    return df.filter(is_scorable())


def filter_flagged_payments(
    df: DataFrame, prediction_col: str = "predict"
) -> DataFrame:
    """Return rows flagged as fraud in ``prediction_col``."""
    return df.filter(col(prediction_col))


def lookup_transaction(df: DataFrame, trans_num: str) -> DataFrame:
    """Return the row that exactly matches the transaction number, if any."""
    return df.filter(col(KEY) == trans_num)


def cast_model_inputs(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Cast numeric features to double and the rest to string, preserving nulls."""
    numeric, _ = split_columns_by_type(df, features)
    return df.withColumns(
        {
            name: col(name).cast("double" if name in numeric else "string")
            for name in features
        }
    )


def select_features(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select the key, label and features, casting the features to model input types."""
    return cast_model_inputs(df.select(KEY, LABEL, *features), features)


def prepare_scoring_input(table: DataFrame) -> DataFrame:
    """Prepare unscored payments as model input, with ``scorable`` false where the amount is missing."""
    pending = fill_defaults(
        cast_model_inputs(filter_unscored_payments(table)), _SCORING_DEFAULTS
    )
    return pending.select(
        KEY,
        CARD,
        *MODEL_FEATURES,
        *_SCORING_DEFAULTS,
        isnotnull("amount").alias("scorable")
    )


def row_count(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return a single row with ``n_rows``, ``is_empty`` and any ``extra_aggs``."""
    return df.agg(
        count("*").alias("n_rows"), (count("*") == 0).alias("is_empty"), *extra_aggs
    )


def table_status(table: DataFrame) -> DataFrame:
    """Return a single row of counts covering training data, the scoring backlog and flagged payments."""
    is_labelled = isnotnull(LABEL)
    is_pending = isnull(PREDICTION)
    has_amount = isnotnull("amount")
    return row_count(
        table,
        count_if(is_labelled).alias("n_labelled"),
        count_if(is_labelled & has_amount).alias("n_trainable"),
        count_if(LABEL).alias("n_fraud"),
        count_if(is_pending).alias("n_pending"),
        count_if(is_pending & has_amount).alias("n_scorable"),
        count_if(PREDICTION).alias("n_flagged"),
    )
