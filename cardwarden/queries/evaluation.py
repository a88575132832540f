"""Evaluation queries for stored predictions, historical model scores and logged training runs."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.models.base import top_features
from cardwarden.models.node_forest import forest_importances
from cardwarden.operators import metrics, run_log
from cardwarden.operators.verdicts import distinct_scores
from cardwarden.plans.training import RUN_LOG, log_live_quality
from cardwarden.queries.scratch import create_seeded_warehouse
from cardwarden.schema import LABEL, SCORING_TABLE
from cardwarden.sources.datasets import read_dataset

_MODEL_KEY = ["model_run_id"]


def accuracy_and_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and F1 of the stored predictions, overall and by category, gender and state."""
    return metrics.metrics_by_segment(
        read_dataset(spark, sf_dir, SCORING_TABLE), ["category", "gender", "state"]
    )


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, with averages and accuracy."""
    return metrics.classification_report(
        _read_distinct_scores(spark, sf_dir, "predict"), _MODEL_KEY
    )


def roc_pr_curve_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return metrics.curve_points(
        _read_distinct_scores(spark, sf_dir, "probability"), _MODEL_KEY
    )


def probability_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact log loss, ROC AUC and average precision."""
    return metrics.probability_diagnostics(
        _read_distinct_scores(spark, sf_dir, "probability"), _MODEL_KEY
    )


def training_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the training metrics on each model's live scores, for comparison with the logged values."""
    return metrics.training_diagnostics(
        _read_distinct_scores(spark, sf_dir, "predict", "probability"), _MODEL_KEY
    )


def probability_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's mean probability with the observed fraud rate in ten equal-width bins."""
    return metrics.calibration(
        _read_distinct_scores(spark, sf_dir, "probability"), _MODEL_KEY
    )


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each scoring run's ROC AUC to within 0.01."""
    return metrics.approx_roc_auc(
        _read_distinct_scores(spark, sf_dir, "scored_at", "probability"),
        [*_MODEL_KEY, "scored_at"],
    )


def best_f1_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1, and report F1 at the default threshold too."""
    return metrics.best_f1_threshold(
        _read_distinct_scores(spark, sf_dir, "probability"), _MODEL_KEY
    )


def compare_model_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure agreement between each pair of models on the payments that both scored."""
    return metrics.compare_models(read_dataset(spark, sf_dir, "scored_payments"))


def log_run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append live accuracy and F1 to the run log, and return them with the previously logged values."""
    warehouse = create_seeded_warehouse(spark, sf_dir, RUN_LOG)
    previous_df = run_log.latest_metrics(warehouse.read(RUN_LOG)).withColumnRenamed(
        "metric_value", "previous_value"
    )
    appended_df = log_live_quality(
        warehouse, read_dataset(spark, sf_dir, "scored_payments")
    )
    join_keys = [*_MODEL_KEY, "entry_name"]
    return appended_df.select(
        *join_keys, "entry_kind", "logged_at", "metric_value"
    ).join(previous_df, join_keys, "left")


def run_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the logged runs by F1 and flag the best one that has a saved model."""
    return run_log.leaderboard(
        read_dataset(spark, sf_dir, RUN_LOG),
        read_dataset(spark, sf_dir, "forest_nodes"),
    )


def saved_forest_top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten features by importance for each saved forest."""
    return top_features(forest_importances(read_dataset(spark, sf_dir, "forest_nodes")))


def _read_distinct_scores(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return distinct_scores(
        read_dataset(spark, sf_dir, "scored_payments"), *_MODEL_KEY, LABEL, *columns
    )
