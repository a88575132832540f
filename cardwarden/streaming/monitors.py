"""Streaming metrics for the topic and the models.

None of these streams uses a watermark, because late rows must still count toward their own hour or day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    max_by,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardwarden.functions.measures import estimate_distinct, sum_amount_if
from cardwarden.functions.times import HOUR, utc_day, utc_hour
from cardwarden.operators.messages import validate_messages, extract_valid_payments
from cardwarden.operators.metrics import confusion_counts, with_accuracy_and_f1
from cardwarden.operators.payments import filter_labelled_payments
from cardwarden.schema import CARD, KEY, LABEL
from cardwarden.sources.warehouse import Warehouse
from cardwarden.streaming.copies import deduplicate_scores, deduplicate_within_batches
from cardwarden.streaming.sinks import UpsertTable

HOURLY_HEALTH = UpsertTable("hourly_ingest_health", ["hour_start"])
DAILY_CARDS = UpsertTable("daily_cards", ["sent_day"])
MODEL_QUALITY = UpsertTable("daily_model_quality", ["model_run_id", "score_day"])
WATCH_LIST = UpsertTable("card_watch_list", [CARD])
LIVE_TABLES = (HOURLY_HEALTH, DAILY_CARDS, MODEL_QUALITY, WATCH_LIST)


def track_ingest_health(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track total, valid, invalid and late (over an hour old) message counts and the valid amount by hour sent."""
    is_valid = isnull("bad_column")
    by_hour = validate_messages(messages).groupBy(
        utc_hour("sent_at").alias("hour_start")
    )
    metrics = by_hour.agg(
        count("*").alias("n_messages"),
        count_if(is_valid).alias("n_valid"),
        count_if(~is_valid).alias("n_invalid"),
        count_if(is_valid & (col("cur_time") < unix_seconds("sent_at") - HOUR)).alias(
            "n_late"
        ),
        sum_amount_if(is_valid).alias("valid_amount"),
    )
    return HOURLY_HEALTH.follow(warehouse, metrics, interval)


def track_daily_cards(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track the valid message count and approximate distinct card and payment counts by day sent."""
    by_day = extract_valid_payments(messages).groupBy(
        utc_day("sent_at").alias("sent_day")
    )
    metrics = by_day.agg(
        count("*").alias("n_messages"),
        estimate_distinct(CARD).alias("approx_cards"),
        estimate_distinct(KEY).alias("approx_payments"),
    )
    return DAILY_CARDS.follow(warehouse, metrics, interval)


def track_model_quality(
    warehouse: Warehouse, scores: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track the confusion matrix, accuracy and F1 of labelled scores by model and scoring day."""
    counts = (
        deduplicate_scores(
            filter_labelled_payments(scores),
            "model_run_id",
            "scored_at",
            LABEL,
            "predict",
        )
        .groupBy("model_run_id", utc_day("scored_at").alias("score_day"))
        .agg(*confusion_counts())
    )
    return MODEL_QUALITY.follow(warehouse, with_accuracy_and_f1(counts), interval)


def track_flagged_cards(
    warehouse: Warehouse, scores: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a watch list of the cards flagged by any scoring run.

    A flagged score is exploded into two facts, the score and the flagged payment, each deduplicated on its
    own key. This keeps a card's aggregation state at a fixed size, regardless of how many payments it has.
    """
    is_flagged = col("predict")
    is_score = isnotnull("fact.score_id")
    facts = expr(f"""slice(
        array(struct(score_id, string(NULL) AS {KEY}), struct(bigint(NULL) AS score_id, {KEY})),
        1, if(predict, 2, 1))""")
    card_stats = (
        deduplicate_within_batches(
            scores.filter(isnotnull(CARD)), KEY, CARD, "scored_at", "amount", "predict"
        )
        .withColumn("fact", explode(facts))
        .dropDuplicates([CARD, "fact"])
        .groupBy(CARD)
        .agg(
            count_if(is_score).alias("n_scores"),
            count_if(~is_score).alias("n_flagged_payments"),
            F.min(when(is_flagged, col("scored_at"))).alias("first_flagged_at"),
            F.max(when(is_flagged, col("scored_at"))).alias("last_flagged_at"),
            F.max(when(is_flagged, col("amount"))).alias("max_flagged_amount"),
            max_by("predict", "score_id").alias("last_predict"),
        )
    )
    return WATCH_LIST.follow(
        warehouse, card_stats.filter("n_flagged_payments > 0"), interval
    )
