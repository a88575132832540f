"""Append-only training run log with one row per parameter or metric. The latest entry takes precedence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    when,
)

from cardwarden.functions.measures import is_finite
from cardwarden.operators.columns import to_long
from cardwarden.operators.metrics import confusion_counts, with_accuracy_and_f1
from cardwarden.operators.payments import filter_labelled_payments
from cardwarden.operators.running import with_rank
from cardwarden.operators.verdicts import distinct_scores
from cardwarden.schema import LABEL

METRIC = "metric"
PARAM = "param"


def metric_entries(metrics: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into log entries, keeping ``model_run_id`` and ``logged_at``."""
    values = {name: col(name).cast("double") for name in metric_names}
    entries = to_long(
        metrics,
        values,
        "entry_name",
        "metric_value",
        keep=["model_run_id", "logged_at"],
    )
    return entries.withColumn("entry_kind", lit(METRIC))


def live_quality_entries(scores: DataFrame) -> DataFrame:
    """Build accuracy and F1 log entries from each model's labelled scores, using their latest ``scored_at``."""
    counts = (
        distinct_scores(
            filter_labelled_payments(scores),
            "model_run_id",
            "scored_at",
            LABEL,
            "predict",
        )
        .groupBy("model_run_id")
        .agg(F.max("scored_at").alias("logged_at"), *confusion_counts())
    )
    return metric_entries(with_accuracy_and_f1(counts), ["accuracy", "f1_score"])


def latest_metrics(log: DataFrame) -> DataFrame:
    """Return the latest finite ``metric_value`` for each run and entry name."""
    return log.groupBy("model_run_id", "entry_name").agg(
        _latest_metric_value(lit(True)).alias("metric_value")
    )


def leaderboard(log: DataFrame, saved_runs: DataFrame) -> DataFrame:
    """Rank runs by F1, then accuracy, and mark the best run in ``saved_runs`` as chosen."""
    entry_name = col("entry_name")
    is_model_kind = (
        (col("entry_kind") == PARAM)
        & (entry_name == "model")
        & isnotnull("param_value")
    )
    runs = log.groupBy("model_run_id").agg(
        F.min("logged_at").alias("started_at"),
        _latest("param_value", is_model_kind).alias("model_kind"),
        _latest_metric_value(entry_name == "accuracy").alias("accuracy"),
        _latest_metric_value(entry_name == "f1_score").alias("f1_score"),
    )
    saved = saved_runs.select("model_run_id", lit(True).alias("is_saved")).distinct()
    order = [desc_nulls_last("f1_score"), desc_nulls_last("accuracy"), "model_run_id"]
    ranked = with_rank(
        runs.join(saved, "model_run_id", "left"), [], order, "run_rank"
    ).select(
        *runs.columns,
        when(isnotnull("f1_score"), col("run_rank")).alias("run_rank"),
        isnotnull("is_saved").alias("is_saved"),
    )
    best_saved_rank = ranked.filter("is_saved").agg(F.min("run_rank")).scalar()
    return ranked.withColumn(
        "is_chosen", coalesce(col("run_rank") == best_saved_rank, lit(False))
    )


def _latest_metric_value(condition: Column) -> Column:
    return _latest(
        "metric_value",
        condition & (col("entry_kind") == METRIC) & is_finite(col("metric_value")),
    )


def _latest(value_col: str, condition: Column) -> Column:
    """Return the latest value among rows matching ``condition``, breaking timestamp ties by the greatest value."""
    return F.max(when(condition, struct("logged_at", value_col)))[value_col]
