"""Streaming jobs that score payments, track the latest predictions, and measure prediction latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardwarden.functions.times import DAY, MICROS_PER_SECOND
from cardwarden.models.base import predict
from cardwarden.models.store import ModelStore
from cardwarden.operators.columns import union_all
from cardwarden.operators.joins import join_lookup
from cardwarden.operators.keys import (
    INSERTED,
    classify_inserts,
    first_per_key,
    filter_by_batch_keys,
)
from cardwarden.operators.messages import envelope_to_payments, extract_valid_payments
from cardwarden.runtime import materialize
from cardwarden.schema import CARD, KEY
from cardwarden.sources.topic import arrival_order
from cardwarden.sources.warehouse import Transaction, Warehouse
from cardwarden.streaming.copies import deduplicate_scores
from cardwarden.streaming.sinks import UpsertTable, start_stream

INSTANT_PREDICTIONS = "instant_verdicts"
LATEST_PREDICTIONS = UpsertTable("latest_verdicts", [KEY])
PREDICTION_LATENCY = UpsertTable("verdict_waits", [KEY])
LIVE_TABLES = (LATEST_PREDICTIONS, PREDICTION_LATENCY)

_SEEN_SCORES_TABLE = "verdict_waits_scores"
_INSTANT_PREDICTION_SCHEMA = "trans_num string, msg_offset bigint, cc_num bigint, amount decimal(10,2), probability double, predict boolean"
_LATENCY_SCHEMA = "trans_num string, msg_offset bigint, sent_at timestamp, score_id bigint, predict boolean, wait_seconds bigint"


def score_on_arrival(
    warehouse: Warehouse,
    messages: DataFrame,
    store: ModelStore,
    run_id: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each payment's first valid message with a saved model, appending to ``instant_verdicts``."""
    model = store.load_model(run_id)
    warehouse.ensure_table(
        INSTANT_PREDICTIONS, StructType.fromDDL(_INSTANT_PREDICTION_SCHEMA)
    )

    def score_batch(txn: Transaction, batch: DataFrame) -> None:
        classified = classify_inserts(
            materialize(batch), arrival_order(messages), txn.read(INSTANT_PREDICTIONS)
        )
        new_payments = classified.filter(col("outcome") == INSERTED)
        txn.append(INSTANT_PREDICTIONS, predict(model, new_payments), exclusive=True)

    columns = dict.fromkeys(
        (
            KEY,
            "msg_offset",
            "sent_at",
            CARD,
            "amount",
            "bad_column",
            *model.signature.inputs,
        )
    )
    return start_stream(
        warehouse,
        INSTANT_PREDICTIONS,
        envelope_to_payments(messages).select(*columns),
        score_batch,
        interval,
    )


def track_latest_predictions(
    warehouse: Warehouse, scores: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track each payment's latest score, its score count, and whether its prediction ever changed."""
    prediction_columns = ("model_run_id", "scored_at", "predict")
    payments = (
        deduplicate_scores(scores, KEY, *prediction_columns)
        .groupBy(KEY)
        .agg(
            F.max(struct("score_id", *prediction_columns)).alias("newest"),
            count("*").alias("n_scores"),
            (F.min("predict") != F.max("predict")).alias("changed"),
        )
    )
    return LATEST_PREDICTIONS.follow(
        warehouse, payments.select(KEY, "newest.*", "n_scores", "changed"), interval
    )


def track_prediction_latency(
    warehouse: Warehouse,
    messages: DataFrame,
    scores: DataFrame,
    interval: str | None = None,
    within_seconds: int = DAY,
) -> StreamingQuery:
    """Track the latency from each payment's first message to its first score within ``within_seconds``, if any.

    A stream-stream outer join would require watermarks, which drop late rows and delay unmatched ones.
    Instead, each batch recomputes the payments it references from their stored rows and stored scores.
    """
    scores = scores.select(KEY, "score_id", "scored_at", "predict")
    PREDICTION_LATENCY.create(warehouse, StructType.fromDDL(_LATENCY_SCHEMA))
    warehouse.ensure_table(_SEEN_SCORES_TABLE, scores.schema)
    arrival_columns = (KEY, "msg_offset", "sent_at")
    is_score = isnotnull("scored_at")

    def upsert_latencies(txn: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch)
        stored = union_all(
            txn.read(name) for name in (PREDICTION_LATENCY.name, _SEEN_SCORES_TABLE)
        )
        history = batch.union(
            materialize(
                filter_by_batch_keys(stored, batch, spread_by="score_id").select(
                    *batch.columns
                )
            )
        )
        payments = materialize(
            first_per_key(
                history.filter(~is_score).select(*arrival_columns),
                [KEY],
                arrival_order(messages),
            )
        )

        latency_micros = unix_micros("scored_at") - unix_micros("sent_at")
        first_scores = (
            join_lookup(
                history.filter(is_score).select(*scores.columns).distinct(),
                payments,
                [KEY],
                "score_id",
                "inner",
            )
            .filter(latency_micros.between(0, within_seconds * MICROS_PER_SECOND))
            .groupBy(KEY)
            .agg(
                F.min(
                    struct(latency_micros.alias("waited"), "score_id", "predict")
                ).alias("first")
            )
            .selectExpr(
                KEY,
                "first.score_id",
                "first.predict",
                f"first.waited div {MICROS_PER_SECOND} AS wait_seconds",
            )
        )
        PREDICTION_LATENCY.upsert(txn, payments.join(first_scores, KEY, "left"))
        txn.append(_SEEN_SCORES_TABLE, batch.filter(is_score).distinct())

    events = union_all(
        [extract_valid_payments(messages).select(*arrival_columns), scores]
    )
    return start_stream(
        warehouse, PREDICTION_LATENCY.name, events, upsert_latencies, interval
    )
