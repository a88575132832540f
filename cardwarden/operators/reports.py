"""Reports for analysts investigating fraud alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    try_divide,
    when,
)

from cardwarden.functions.measures import sum_amount_if
from cardwarden.functions.times import DAY, period_index
from cardwarden.operators.columns import to_long
from cardwarden.operators.joins import join_lookup
from cardwarden.operators.keys import filter_by_batch_keys
from cardwarden.operators.payments import (
    filter_flagged_payments,
    filter_labelled_payments,
)
from cardwarden.operators.running import top_per_group
from cardwarden.operators.verdicts import latest_scores
from cardwarden.runtime import materialize
from cardwarden.schema import CARD, KEY, LABEL, TEXT_FEATURES, PREDICTION


def flagged_with_history(
    scores: DataFrame, table: DataFrame, history: DataFrame
) -> DataFrame:
    """Return payments flagged by their latest score, enriched with a summary of the card's history."""
    flags = filter_flagged_payments(
        latest_scores(scores, KEY, "score_id", "model_run_id", "predict")
    ).drop("predict")
    flagged = materialize(
        flags.join(
            table.select(KEY, CARD, "merchant", "category", "amount", "cur_time"), KEY
        )
    )
    card_stats = history.groupBy(CARD).agg(
        count("*").alias("history_payments"),
        count_if(LABEL).alias("history_frauds"),
        F.max("amount").alias("history_max_amount"),
    )
    return (
        join_lookup(
            flagged, filter_by_batch_keys(card_stats, flagged, CARD), [CARD], KEY
        )
        .fillna(0, ["history_payments", "history_frauds"])
        .select(*flagged.columns, *card_stats.columns[1:])
    )


def daily_dashboard(table: DataFrame) -> DataFrame:
    """Aggregate volume, backlog, flagged payments, and caught and missed fraud amounts by day and category."""
    fraud, flagged = col(LABEL), col(PREDICTION)
    return table.groupBy(
        period_index(col("cur_time"), DAY).alias("epoch_day"), "category"
    ).agg(
        count("*").alias("n_payments"),
        count_if(flagged.isNull()).alias("n_pending"),
        count_if(flagged).alias("n_flagged"),
        count_if(fraud).alias("n_fraud"),
        sum_amount_if().alias("total_amount"),
        sum_amount_if(fraud & flagged).alias("caught_amount"),
        sum_amount_if(fraud & ~flagged).alias("missed_amount"),
    )


def top_merchants(table: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` merchants per day by number of flagged payments."""
    flagged = col(PREDICTION)
    counts = (
        table.filter(
            f"merchant IS NOT NULL AND cur_time IS NOT NULL AND {PREDICTION} IS NOT NULL"
        )
        .groupBy(period_index(col("cur_time"), DAY).alias("epoch_day"), "merchant")
        .agg(
            count("*").alias("n_scored"),
            count_if(flagged).alias("n_flagged"),
            count_distinct(when(flagged, col(CARD))).alias("n_flagged_cards"),
            sum_amount_if(flagged).alias("flagged_amount"),
        )
        .filter("n_flagged > 0")
    )
    order = [desc("n_flagged"), desc("flagged_amount"), "merchant"]
    ranked = top_per_group(counts, ["epoch_day"], order, k, "merchant_rank")
    return ranked.select("epoch_day", "merchant_rank", *counts.columns[1:])


def fraud_rates(
    payments: DataFrame, columns: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Compute the fraud rate for each value of ``columns`` and its lift over the rate across all labelled rows."""
    labelled = filter_labelled_payments(payments)
    overall_rate = labelled.agg(try_divide(count_if(LABEL), count("*"))).scalar()
    return (
        to_long(
            labelled, columns, "source_column", "feature_value", keep=[LABEL, "amount"]
        )
        .filter(isnotnull("feature_value"))
        .groupBy("source_column", "feature_value")
        .agg(
            count("*").alias("n_payments"),
            count_if(LABEL).alias("n_fraud"),
            sum_amount_if(col(LABEL)).alias("fraud_amount"),
        )
        .withColumn("fraud_rate", col("n_fraud") / col("n_payments"))
        .withColumn("lift", try_divide("fraud_rate", overall_rate))
    )
