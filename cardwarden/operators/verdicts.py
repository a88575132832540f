"""Score deduplication, prediction write-backs to the scoring table, and fraud alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    max_by,
    when,
)

from cardwarden.operators.joins import join_lookup
from cardwarden.schema import CARD, KEY, PREDICTION

# Chat notifications for a scoring run. Recipients expect this exact wording.
ALERT_TEXT = ":rotating_light: FRAUD DETECT ! %d suspects transactions."
ALL_CLEAR_TEXT = ":tada: NO FRAUD DETECTED."


def distinct_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Select ``score_id`` and ``columns`` and deduplicate. Rows sharing a ``score_id`` are assumed identical."""
    return scores.select("score_id", *columns).distinct()


def latest_scores(
    scores: DataFrame, key: str, *columns: str, order: Column | str = "score_id"
) -> DataFrame:
    """Return ``columns`` of the latest score by ``order`` for each non-null key."""
    agg_exprs = (max_by(name, order).alias(name) for name in columns)
    return scores.filter(col(key).isNotNull()).groupBy(key).agg(*agg_exprs)


def write_back_predictions(
    table: DataFrame, predictions: DataFrame, key: str = KEY
) -> DataFrame:
    """Update ``fraud_predict`` from ``predict`` by joining on ``key``; ``predictions`` must have one row per key.

    Joining by transaction updates one payment. Joining by card updates all of the card's payments, including
    those already scored. Other columns of ``predictions`` are added to the result.
    """
    if key not in (KEY, CARD):
        raise ValueError(f"Verdicts are written back by {KEY} or {CARD}, not by {key}")
    joined_df = (
        table.join(predictions, KEY, "left")
        if key == KEY
        else join_lookup(table, predictions, [key], KEY)
    )
    extra_columns = [
        name for name in predictions.columns if name not in (key, "predict")
    ]
    return joined_df.withColumn(PREDICTION, coalesce("predict", PREDICTION)).select(
        *table.columns, *extra_columns
    )


def alert_message(flagged_count: Column) -> Column:
    """Format the chat notification for the given number of flagged payments."""
    return when(flagged_count > 0, format_string(ALERT_TEXT, flagged_count)).otherwise(
        ALL_CLEAR_TEXT
    )


def build_fraud_alerts(
    scores: DataFrame, *run_columns: str, more: tuple[Column, ...] = ()
) -> DataFrame:
    """Return scored and flagged counts and the alert message per run; always one row without ``run_columns``."""
    n_flagged = count_if("predict")
    return scores.groupBy(*run_columns).agg(
        count("*").alias("n_scored"),
        n_flagged.alias("n_flagged"),
        *more,
        alert_message(n_flagged).alias("message"),
    )


def card_write_back_conflicts(table: DataFrame, scores: DataFrame) -> DataFrame:
    """For each scored card, count the payment-level predictions that a card-level write-back would change."""
    prediction = col(PREDICTION)
    # Aggregate before joining the card-level prediction, so the join has only one row per card.
    card_counts_df = (
        write_back_predictions(
            table.select(KEY, CARD, PREDICTION), latest_scores(scores, KEY, "predict")
        )
        .groupBy(CARD)
        .agg(
            count("*").alias("n_payments"),
            count_if(prediction).alias("flagged"),
            count_if(~prediction).alias("cleared"),
        )
    )
    return card_counts_df.join(latest_scores(scores, CARD, "predict"), CARD).selectExpr(
        CARD,
        "predict AS card_verdict",
        "n_payments",
        "if(predict, flagged, cleared) AS n_agreeing",
        "if(predict, 0, flagged) AS n_flags_lost",
        "if(predict, cleared, 0) AS n_flags_added",
        "n_payments - flagged - cleared AS n_never_scored",
    )
