"""Common interface and helpers for fraud models."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct, when

from cardwarden.models.features import feature_names
from cardwarden.models.signature import Signature
from cardwarden.operators.columns import to_long
from cardwarden.operators.running import top_per_group, with_rank
from cardwarden.schema import KEY


class FraudModel(Protocol):
    """A fitted classifier together with its preprocessing."""

    signature: Signature

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fraud ``probability`` column."""

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ``feature_name`` and ``importance`` for each feature the model uses; importances sum to 1."""

    def save(self, path: str) -> dict:
        """Write the model to a new directory and return the metadata that ``load`` needs."""


def predict(model: FraudModel, df: DataFrame) -> DataFrame:
    """Validate ``df`` against the model's signature, then add ``probability`` and the predicted label ``predict``.

    Both are null if the amount is null. A tied vote is not flagged, even if rounding error puts it just above 0.5.
    """
    model.signature.require(df)
    probability = when(F.abs(col("probability") - 0.5) < 5e-10, 0.5).otherwise(
        col("probability")
    )
    if "amount" in model.signature.inputs:
        probability = when(isnotnull("amount"), probability)
    return (
        model.score(df)
        .withColumn("probability", probability)
        .withColumn("predict", col("probability") > 0.5)
    )


def predict_with_each(models: Mapping[str, FraudModel], df: DataFrame) -> DataFrame:
    """Return one prediction per payment and ``model_run_id``, using a single scan of ``df``."""
    if not models:
        schema = (
            "trans_num string, model_run_id string, probability double, predict boolean"
        )
        return df.sparkSession.createDataFrame([], schema)
    scores = {}
    for index, (run_id, model) in enumerate(models.items()):
        df = predict(model, df).select(
            *df.columns, struct("probability", "predict").alias(f"score_{index}")
        )
        scores[run_id] = col(f"score_{index}")
    return to_long(df, scores, "model_run_id", "score", keep=[KEY]).select(
        KEY, "model_run_id", "score.*"
    )


def feature_importances(model: FraudModel, train: DataFrame) -> DataFrame:
    """Rank every feature in the training data by importance; unused features get 0."""
    names = feature_names(train, list(model.signature.inputs)).select(
        "feature_name", "source_column"
    )
    importances = names.join(
        model.importances(train.sparkSession), "feature_name", "left"
    ).fillna(0.0, ["importance"])
    return with_rank(
        importances, [], [desc("importance"), "feature_name"], "feature_rank"
    )


def top_features(
    importances: DataFrame, k: int = 10, model_col: str = "model_run_id"
) -> DataFrame:
    """Return each model's ``k`` most important features. Ties at nine decimal places are broken by name."""
    order = [F.round("importance", 9).desc(), "feature_name"]
    ranked = top_per_group(importances, [model_col], order, k, "feature_rank")
    return ranked.select(model_col, "feature_rank", "feature_name", "importance")
