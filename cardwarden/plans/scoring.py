"""Daily scoring job: score pending payments, write back the predictions and raise the alert."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from cardwarden.functions.measures import sum_amount_if
from cardwarden.models.base import predict
from cardwarden.models.store import ModelStore
from cardwarden.operators.columns import union_all
from cardwarden.operators.keys import filter_by_batch_keys
from cardwarden.operators.payments import is_scorable, scorable_payments
from cardwarden.operators.verdicts import (
    build_fraud_alerts,
    latest_scores,
    write_back_predictions,
)
from cardwarden.runtime import materialize
from cardwarden.schema import CARD, KEY, LABEL, SCORING_TABLE, PREDICTION
from cardwarden.sources.warehouse import Transaction, Warehouse

SCORES = "scores"
ALERTS = "alerts"


@dataclass(frozen=True)
class ScoringRun:
    """The rows that one run appended to the ``scores`` and ``alerts`` tables."""

    scores: DataFrame
    alert: DataFrame


def score_pending(
    warehouse: Warehouse,
    store: ModelStore,
    run_id: str,
    key: str = KEY,
    table: str = SCORING_TABLE,
) -> ScoringRun:
    """Score the backlog with the model saved under ``run_id``.

    Predictions, scores and the alert are committed atomically. Only the table files that receive a prediction
    are rewritten, and payments that arrive during the run are left for the next one. With ``key="cc_num"``,
    the prediction for a card's latest scored payment is applied to all of its payments.
    """
    model = store.load_model(run_id)
    run_metadata = [
        lit(run_id).alias("model_run_id"),
        lit(datetime.now(timezone.utc)).alias("scored_at"),
    ]
    with warehouse.transaction() as txn:
        predictions_df = materialize(predict(model, scorable_payments(txn.read(table))))
        scores_df = predictions_df.filter(isnotnull("predict"))
        if key == KEY:
            # The key is unique, so the scored rows can replace the pending ones without a join.
            updated_df = predictions_df.withColumn(PREDICTION, col("predict"))
            txn.update(
                table,
                lambda df: union_all([df.filter(~is_scorable()), updated_df]),
                scorable_payments,
            )
        else:
            latest_scores_df = latest_scores(
                scores_df, key, "predict", order=struct("cur_time", KEY)
            )
            _write_back(txn, table, materialize(latest_scores_df), key)

        alert_df = build_fraud_alerts(
            scores_df, more=(sum_amount_if(col("predict")).alias("flagged_amount"),)
        )
        appended = txn.append_all(
            {
                SCORES: scores_df.select(
                    *run_metadata, KEY, CARD, "amount", LABEL, "predict", "probability"
                ),
                ALERTS: alert_df.select(*run_metadata, "*"),
            }
        )
    return ScoringRun(appended[SCORES], appended[ALERTS])


def apply_scores(
    warehouse: Warehouse, scores: DataFrame, key: str = KEY, table: str = SCORING_TABLE
) -> DataFrame:
    """Write externally computed scores back to the table. Return the score applied for each key."""
    latest_scores_df = materialize(latest_scores(scores, key, "predict", "score_id"))
    with warehouse.transaction() as txn:
        _write_back(txn, table, latest_scores_df, key)
    return latest_scores_df


def _write_back(txn: Transaction, table: str, predictions: DataFrame, key: str) -> None:
    txn.update(
        table,
        lambda df: write_back_predictions(df, predictions.select(key, "predict"), key),
        affected=lambda df: filter_by_batch_keys(
            df, predictions, key, spread_by=None if key == KEY else KEY
        ),
    )
