"""Check that streaming results are unaffected by micro-batch boundaries, restarts and batch replays."""

from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from cardwarden.plans import live_day, scoring
from cardwarden.queries import streams
from cardwarden.queries import streams_sql as stated
from cardwarden.queries.scratch import (
    PINNED_RUN_ID,
    create_seeded_model_store,
    create_seeded_warehouse,
)
from cardwarden.queries.shared_sql import VALID_MESSAGES
from cardwarden.schema import SCORING_TABLE
from cardwarden.sources.datasets import stream_dataset
from cardwarden.sources.topic import Sink, read_published
from cardwarden.sources.warehouse import Warehouse
from cardwarden.streaming import ingestion, verdicts
from tests.awkward_data import write_edge_case_datasets
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_encoded_message,
    collect_as_map,
    append_dataset_file,
    messages,
    collect_rows,
    run_sql,
    stopping_at,
    make_upload_rows,
)

MESSAGES_DATASET = "payment_messages"
SCORES_DATASET = "scored_payments"

DAILY_COUNTS_SQL = f"""
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS n_messages,
           count(DISTINCT cc_num) AS approx_cards, count(DISTINCT trans_num) AS approx_payments
    FROM {VALID_MESSAGES} GROUP BY ALL"""


@pytest.fixture
def folder(spark, tmp_path):
    write_edge_case_datasets(tmp_path / "data", seed=11)
    return str(tmp_path / "data")


def stream_one_file_per_batch(spark, dataset_dir, dataset_name):
    return stream_dataset(spark, str(dataset_dir), dataset_name, files_per_batch=1)


def run_with_batch_replay(start_query):
    """Fail a query after its first batch is published but before the checkpoint commit, then restart it."""
    original_publish = Warehouse._publish

    def publish_then_fail(warehouse, version, manifest):
        published = original_publish(warehouse, version, manifest)
        if manifest["batches"]:
            raise RuntimeError("stopped by the test")
        return published

    with patch.object(Warehouse, "_publish", publish_then_fail), pytest.raises(
        StreamingQueryException
    ):
        start_query().awaitTermination()
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
        0,
        1,
    ]


def test_ingestion_matches_sql_after_failure_and_batch_replay(spark, folder):
    warehouse = create_seeded_warehouse(spark, folder, SCORING_TABLE)
    message_stream = stream_one_file_per_batch(spark, folder, MESSAGES_DATASET)
    with stopping_at(ingestion.MESSAGE_REJECTS):
        ingestion.ingest_payment_stream(warehouse, message_stream).awaitTermination()
    run_with_batch_replay(
        lambda: ingestion.ingest_payment_stream(warehouse, message_stream)
    )

    assert_same_rows(
        warehouse.read(SCORING_TABLE), run_sql(stated.INGEST_PAYMENT_STREAM, folder)
    )
    rejects_sql = f"""SELECT r.* EXCLUDE (payload_bytes), payload
                        FROM ({stated.STREAM_QUARANTINE_REJECTS}) r JOIN payment_messages USING (msg_offset)"""
    assert_same_rows(
        warehouse.read(ingestion.MESSAGE_REJECTS), run_sql(rejects_sql, folder)
    )


def test_topic_replay_does_not_modify_existing_payments(spark, warehouse, tmp_path):
    for amounts in ((1, 2), (3, 4)):
        append_dataset_file(
            tmp_path,
            MESSAGES_DATASET,
            messages(
                [make_encoded_message(trans_num="t", amt=amount) for amount in amounts],
                amounts[0],
            ),
        )
        ingestion.ingest_payment_stream(
            warehouse, stream_one_file_per_batch(spark, tmp_path, MESSAGES_DATASET)
        ).awaitTermination()
        assert warehouse.read(SCORING_TABLE).select(
            "amount", "fraud_predict"
        ).collect() == [(1, None)]


def test_ingestion_with_trigger_interval_stays_active_during_compaction(
    spark, warehouse, tmp_path
):
    append_dataset_file(
        tmp_path, MESSAGES_DATASET, messages([make_encoded_message(trans_num="a")])
    )
    query = ingestion.ingest_payment_stream(
        warehouse,
        stream_one_file_per_batch(spark, tmp_path, MESSAGES_DATASET),
        interval="1 second",
    )
    try:
        for offset, keys in ((10, "ab"), (20, "abc")):
            append_dataset_file(
                tmp_path,
                MESSAGES_DATASET,
                messages([make_encoded_message(trans_num=key) for key in keys], offset),
            )
            query.processAllAvailable()
            warehouse.compact(SCORING_TABLE)
        assert query.isActive
    finally:
        query.stop()
    assert sorted(row.trans_num for row in warehouse.read(SCORING_TABLE).collect()) == [
        "a",
        "b",
        "c",
    ]


def test_score_on_arrival_matches_sql_after_batch_replay(spark, warehouse, folder):
    store = create_seeded_model_store(spark, folder, PINNED_RUN_ID)
    message_stream = stream_one_file_per_batch(spark, folder, MESSAGES_DATASET)
    run_with_batch_replay(
        lambda: verdicts.score_on_arrival(
            warehouse, message_stream, store, PINNED_RUN_ID
        )
    )
    assert_same_rows(
        warehouse.read(verdicts.INSTANT_PREDICTIONS),
        run_sql(stated.STREAM_SCORE_PAYMENTS, folder),
    )


def test_prediction_latency_is_independent_of_stream_arrival_order(
    spark, warehouse, tmp_path
):
    for message_key, score_key in (("a", "b"), ("b", "a")):
        offset = ord(message_key)
        append_dataset_file(
            tmp_path,
            MESSAGES_DATASET,
            [
                dict(
                    msg_offset=offset,
                    sent_at=timestamp_at(),
                    payload=make_encoded_message(trans_num=message_key),
                )
            ],
        )
        append_dataset_file(
            tmp_path,
            SCORES_DATASET,
            [
                dict(
                    score_id=offset,
                    trans_num=score_key,
                    scored_at=timestamp_at(days=1),
                    predict=True,
                )
            ],
        )
        sources = [
            stream_one_file_per_batch(spark, tmp_path, name)
            for name in (MESSAGES_DATASET, SCORES_DATASET)
        ]
        verdicts.track_prediction_latency(warehouse, *sources).awaitTermination()
    assert collect_as_map(
        verdicts.PREDICTION_LATENCY.read(warehouse), "trans_num", "wait_seconds"
    ) == {"a": 86_400, "b": 86_400}


def test_uploads_are_loaded_exactly_once(spark, warehouse, tmp_path):
    for upload_id in range(2):
        append_dataset_file(
            tmp_path,
            "csv_uploads",
            make_upload_rows("trans_num,amount\na,1\n,2\n", first_id=upload_id),
        )
    upload_stream = stream_one_file_per_batch(spark, tmp_path, "csv_uploads")
    run_with_batch_replay(
        lambda: ingestion.load_upload_stream(warehouse, upload_stream, "t")
    )
    for table in ("t", "t_rejects", "t_ledger"):
        assert sorted(row.upload_id for row in warehouse.read(table).collect()) == [
            0,
            1,
        ]


def test_publishing_resumes_from_checkpoint(spark, tmp_path):
    sink = Sink.folder(str(tmp_path / "topic"))
    checkpoint_dir = str(tmp_path / "progress")
    for count in (1, 2):
        append_dataset_file(tmp_path, "payments", [{"trans_num": f"t{count}"}])
        ingestion.publish_payments(
            stream_one_file_per_batch(spark, tmp_path, "payments"), sink, checkpoint_dir
        ).awaitTermination()
        assert read_published(spark, str(tmp_path / "topic")).count() == count


def test_approx_daily_counts_are_within_five_percent(spark, data_dir):
    expected_by_day = {
        row["sent_day"]: row
        for row in collect_rows(run_sql(DAILY_COUNTS_SQL, data_dir))
    }
    for row in collect_rows(streams.stream_approx_daily_cards(spark, data_dir)):
        expected = expected_by_day.pop(row["sent_day"])
        assert row["n_messages"] == expected["n_messages"]
        for name in ("approx_cards", "approx_payments"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)
    assert not expected_by_day


def test_resumed_daily_pipeline_reports_stages_completed_before_failure(
    spark, warehouse, store, large_amounts, tmp_path
):
    append_dataset_file(
        tmp_path,
        MESSAGES_DATASET,
        messages(
            [
                make_encoded_message(trans_num="a", amt=500),
                make_encoded_message(trans_num="b"),
                b"junk",
            ]
        ),
    )

    def run_daily_pipeline():
        message_stream = stream_one_file_per_batch(spark, tmp_path, MESSAGES_DATASET)
        return (
            live_day.ingest_score_and_alert(
                warehouse, message_stream, store, large_amounts
            )
            .drop("message")
            .first()
        )

    for stage in (scoring.ALERTS, live_day.DAY_SUMMARIES):
        with stopping_at(stage):
            run_daily_pipeline()
    assert run_daily_pipeline() == (3, 2, 1, 2, 1, 1, Decimal(500), 1)
    assert run_daily_pipeline() == (0, 0, 0, 2, 0, 0, Decimal(0), 1)


def test_concurrent_scoring_and_ingestion_preserve_payments_and_predictions(
    spark, warehouse, store, large_amounts, tmp_path
):
    for i in range(6):
        append_dataset_file(
            tmp_path,
            MESSAGES_DATASET,
            messages([make_encoded_message(trans_num=f"t{i}", amt=50 * i)], i),
        )
    message_stream = stream_one_file_per_batch(spark, tmp_path, MESSAGES_DATASET)
    live_day.score_while_ingesting(
        warehouse, message_stream, store, large_amounts, seconds_between_runs=0.1
    )

    predictions_df = warehouse.read(SCORING_TABLE).select("trans_num", "fraud_predict")
    assert sorted(predictions_df.collect()) == [(f"t{i}", i > 2) for i in range(6)]
    alerts = warehouse.read(scoring.ALERTS).collect()
    assert len(alerts) > 1 and sum(alert.n_scored for alert in alerts) == 6
