"""Queries for scoring with saved models, prediction write-back and alerting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from cardwarden.models.base import predict, predict_with_each
from cardwarden.operators.joins import join_lookup
from cardwarden.operators.payments import (
    filter_flagged_payments,
    scorable_payments,
    prepare_scoring_input,
)
from cardwarden.operators.run_log import leaderboard
from cardwarden.operators.verdicts import (
    card_write_back_conflicts,
    distinct_scores,
    build_fraud_alerts,
)
from cardwarden.plans.scoring import apply_scores, score_pending
from cardwarden.queries.scratch import (
    PINNED_RUN_ID,
    create_seeded_model_store,
    create_seeded_warehouse,
)
from cardwarden.runtime import stored
from cardwarden.schema import CARD, HISTORY_TABLE, KEY, SCORING_TABLE, PREDICTION
from cardwarden.sources.datasets import read_dataset


def pending_scoring_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pending payments with model input types and defaults applied."""
    return prepare_scoring_input(read_dataset(spark, sf_dir, SCORING_TABLE))


def score_pending_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily scoring job and return the scoring table with newly scored rows marked."""
    warehouse = create_seeded_warehouse(spark, sf_dir, SCORING_TABLE)
    run = score_pending(
        warehouse,
        create_seeded_model_store(spark, sf_dir, PINNED_RUN_ID),
        PINNED_RUN_ID,
    )
    scored_df = run.scores.select(KEY, lit(True).alias("scored_now"))
    return (
        warehouse.read(SCORING_TABLE)
        .join(scored_df, KEY, "left")
        .fillna({"scored_now": False})
    )


def score_pending_by_card(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily scoring job with write-back by card and return each row's individual and stored predictions."""
    warehouse = create_seeded_warehouse(spark, sf_dir, SCORING_TABLE)
    run = score_pending(
        warehouse,
        create_seeded_model_store(spark, sf_dir, PINNED_RUN_ID),
        PINNED_RUN_ID,
        key=CARD,
    )
    scores_df = run.scores.selectExpr(KEY, "predict AS own_verdict")
    return (
        warehouse.read(SCORING_TABLE)
        .join(scores_df, KEY, "left")
        .select(KEY, CARD, "cur_time", "own_verdict", PREDICTION)
    )


def score_with_best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score pending payments with the top-ranked saved model, falling back to the pinned model."""
    ranked_df = leaderboard(
        read_dataset(spark, sf_dir, "run_log"),
        read_dataset(spark, sf_dir, "forest_nodes"),
    )
    best_run = ranked_df.filter("is_chosen").first()
    run_id = best_run.model_run_id if best_run else PINNED_RUN_ID
    run = score_pending(
        create_seeded_warehouse(spark, sf_dir, SCORING_TABLE),
        create_seeded_model_store(spark, sf_dir, run_id),
        run_id,
    )
    return run.scores.select(KEY, "model_run_id", "probability", "predict")


def explain_flagged_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feature contributions to the fraud probability of each pending payment the pinned model flags."""
    model = create_seeded_model_store(spark, sf_dir, PINNED_RUN_ID).load_model(
        PINNED_RUN_ID
    )
    pending_df = scorable_payments(read_dataset(spark, sf_dir, SCORING_TABLE)).select(
        KEY, *model.signature.inputs
    )
    return model.explain(
        stored(filter_flagged_payments(predict(model, pending_df)))
    ).select(
        KEY,
        "source_column",
        F.round("contribution", 9).alias("contribution"),
        "base_probability",
        "probability",
    )


def write_back_by_transaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each payment's latest score and return the updated scoring table with the previous predictions."""
    warehouse = create_seeded_warehouse(spark, sf_dir, SCORING_TABLE)
    before_df = warehouse.read(SCORING_TABLE).selectExpr(
        KEY, f"{PREDICTION} AS previous_predict"
    )
    apply_scores(warehouse, read_dataset(spark, sf_dir, "scored_payments"))
    return warehouse.read(SCORING_TABLE).join(before_df, KEY)


def write_back_by_card(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each card's latest score and return each payment's previous and updated predictions with the score ID."""
    warehouse = create_seeded_warehouse(spark, sf_dir, SCORING_TABLE)
    before_df = warehouse.read(SCORING_TABLE).selectExpr(
        KEY, f"{PREDICTION} AS previous_predict"
    )
    applied_df = apply_scores(
        warehouse, read_dataset(spark, sf_dir, "scored_payments"), CARD
    )
    after_df = (
        warehouse.read(SCORING_TABLE).select(KEY, CARD, PREDICTION).join(before_df, KEY)
    )
    return join_lookup(after_df, applied_df, [CARD], KEY).select(
        KEY, CARD, "previous_predict", PREDICTION, "score_id"
    )


def audit_card_write_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per card, the payment predictions that conflict with a card-level write-back."""
    payments_df, scores_df = (
        read_dataset(spark, sf_dir, name) for name in (SCORING_TABLE, "scored_payments")
    )
    return card_write_back_conflicts(payments_df, scores_df)


def fraud_alert_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a fraud alert or no-fraud message for every scoring run."""
    run_keys = ("model_run_id", "scored_at")
    return build_fraud_alerts(
        distinct_scores(
            read_dataset(spark, sf_dir, "scored_payments"), *run_keys, "predict"
        ),
        *run_keys,
    )


def predict_with_saved_forests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all historical payments that have an amount with every saved forest."""
    roots_df = read_dataset(spark, sf_dir, "forest_nodes").filter("node_no = 1")
    run_ids = sorted(
        row.model_run_id for row in roots_df.select("model_run_id").distinct().collect()
    )
    store = create_seeded_model_store(spark, sf_dir, *run_ids)
    payments_df = read_dataset(spark, sf_dir, HISTORY_TABLE, spread=True).filter(
        isnotnull("amount")
    )
    return predict_with_each(
        {run_id: store.load_model(run_id) for run_id in run_ids}, payments_df
    )
