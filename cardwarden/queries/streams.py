"""Queries that run each streaming job until its input is exhausted and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cardwarden.functions.parsing import parse_as
from cardwarden.operators.messages import extract_envelope_fields
from cardwarden.plans import live_day
from cardwarden.plans.uploads import ledger_table_name
from cardwarden.queries.scratch import (
    PINNED_RUN_ID,
    create_empty_warehouse,
    create_seeded_model_store,
    create_seeded_warehouse,
)
from cardwarden.runtime import new_scratch_path
from cardwarden.schema import KEY, PAYMENT_SCHEMA, SCORING_TABLE
from cardwarden.sources.datasets import stream_dataset
from cardwarden.sources.topic import Sink, read_published
from cardwarden.streaming import ingestion, monitors, verdicts


def publish_payment_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the payment history and return each message with a subset of its decoded fields."""
    topic_dir = new_scratch_path(spark, "topic")
    payments = stream_dataset(spark, sf_dir, "payments", spread=True)
    ingestion.publish_payments(
        payments, Sink.folder(f"{topic_dir}/messages"), f"{topic_dir}/progress"
    ).awaitTermination()
    decoded_columns = (
        "cc_num",
        "amount",
        "street",
        "zip",
        "dob",
        "is_fraud",
        "cur_time",
    )
    return extract_envelope_fields(
        read_published(spark, f"{topic_dir}/messages")
    ).select(
        KEY,
        col("payload").cast("string").alias("message"),
        *(
            parse_as(name, PAYMENT_SCHEMA[name].dataType).alias(name)
            for name in decoded_columns
        ),
    )


def ingest_payment_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the topic and return the scoring table."""
    warehouse = create_seeded_warehouse(spark, sf_dir, SCORING_TABLE)
    ingestion.ingest_payment_stream(
        warehouse, _stream_messages(spark, sf_dir)
    ).awaitTermination()
    return warehouse.read(SCORING_TABLE)


def stream_quarantine_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the messages rejected during ingestion, with the reason and the stored payload size."""
    warehouse = create_seeded_warehouse(spark, sf_dir, SCORING_TABLE)
    ingestion.ingest_payment_stream(
        warehouse, _stream_messages(spark, sf_dir)
    ).awaitTermination()
    return (
        warehouse.read(ingestion.MESSAGE_REJECTS)
        .withColumn("payload_bytes", length("payload"))
        .drop("payload")
    )


def ingest_score_and_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the topic, score the backlog with the pinned model and return the daily summary."""
    warehouse = create_seeded_warehouse(spark, sf_dir, SCORING_TABLE)
    model_store = create_seeded_model_store(spark, sf_dir, PINNED_RUN_ID)
    return live_day.ingest_score_and_alert(
        warehouse, _stream_messages(spark, sf_dir), model_store, PINNED_RUN_ID
    )


def score_while_ingesting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ingestion and scoring concurrently and return the scoring table."""
    warehouse = create_seeded_warehouse(spark, sf_dir, SCORING_TABLE)
    model_store = create_seeded_model_store(spark, sf_dir, PINNED_RUN_ID)
    live_day.score_while_ingesting(
        warehouse, _stream_messages(spark, sf_dir), model_store, PINNED_RUN_ID
    )
    return warehouse.read(SCORING_TABLE)


def stream_score_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each payment with the pinned model when its first valid message arrives."""
    warehouse = create_empty_warehouse(spark)
    model_store = create_seeded_model_store(spark, sf_dir, PINNED_RUN_ID)
    verdicts.score_on_arrival(
        warehouse, _stream_messages(spark, sf_dir), model_store, PINNED_RUN_ID
    ).awaitTermination()
    return warehouse.read(verdicts.INSTANT_PREDICTIONS)


def stream_upsert_latest_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest prediction for each payment, handling late and duplicate scores."""
    warehouse = create_empty_warehouse(spark)
    verdicts.track_latest_predictions(
        warehouse, _stream_scores(spark, sf_dir)
    ).awaitTermination()
    return verdicts.LATEST_PREDICTIONS.read(warehouse)


def stream_time_to_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the prediction latency of each payment on the topic, or null if it wasn't scored within a day."""
    warehouse = create_empty_warehouse(spark)
    verdicts.track_prediction_latency(
        warehouse, _stream_messages(spark, sf_dir), _stream_scores(spark, sf_dir)
    ).awaitTermination()
    return verdicts.PREDICTION_LATENCY.read(warehouse).drop("msg_offset")


def stream_hourly_ingest_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly ingestion metrics: message volume, invalid messages, late payments and total amount."""
    warehouse = create_empty_warehouse(spark)
    monitors.track_ingest_health(
        warehouse, _stream_messages(spark, sf_dir)
    ).awaitTermination()
    return monitors.HOURLY_HEALTH.read(warehouse)


def stream_approx_daily_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct counts of cards and payments on the topic per day."""
    warehouse = create_empty_warehouse(spark)
    monitors.track_daily_cards(
        warehouse, _stream_messages(spark, sf_dir)
    ).awaitTermination()
    return monitors.DAILY_CARDS.read(warehouse)


def stream_daily_model_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's daily accuracy and F1 score."""
    warehouse = create_empty_warehouse(spark)
    monitors.track_model_quality(
        warehouse, _stream_scores(spark, sf_dir)
    ).awaitTermination()
    return monitors.MODEL_QUALITY.read(warehouse)


def stream_card_alert_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the watch list of flagged cards."""
    warehouse = create_empty_warehouse(spark)
    monitors.track_flagged_cards(
        warehouse, _stream_scores(spark, sf_dir)
    ).awaitTermination()
    return monitors.WATCH_LIST.read(warehouse)


def stream_load_csv_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger of inserted and rejected row counts per upload."""
    warehouse = create_empty_warehouse(spark)
    table = "uploaded_payments"
    ingestion.load_upload_stream(
        warehouse, stream_dataset(spark, sf_dir, "csv_uploads"), table
    ).awaitTermination()
    return warehouse.read(ledger_table_name(table))


def _stream_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_dataset(spark, sf_dir, "payment_messages", spread=True)


def _stream_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_dataset(spark, sf_dir, "scored_payments")
