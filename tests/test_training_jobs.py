"""Test the training jobs on the datasets with full settings, evaluating on the held-out test set."""

import hashlib
import math

import numpy as np
import pytest

from cardwarden.models.base import predict
from cardwarden.queries import features, features_sql
from tests.support import assert_same_rows, run_sql


def compute_auc(df):
    positive_scores, negative_scores = (
        df.probability[df.is_fraud == label].to_numpy() for label in (True, False)
    )
    return ((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2).mean()


def f1(df):
    return 2 * (df.is_fraud & df.predict).sum() / (df.is_fraud.sum() + df.predict.sum())


def log_loss(df):
    return -np.log(
        np.where(df.is_fraud, df.probability, 1 - df.probability).clip(1e-15)
    ).mean()


def compute_class_metrics(df, label):
    """Return precision, recall and F1 for the given class."""
    actual = df.is_fraud == label
    predicted = df.predict == label
    true_positives = (actual & predicted).sum()
    return np.array(
        [
            true_positives / max(predicted.sum(), 1),
            true_positives / actual.sum(),
            2 * true_positives / (actual.sum() + predicted.sum()),
        ]
    )


def compute_weighted_metrics(df):
    return sum(
        (df.is_fraud == label).mean() * compute_class_metrics(df, label)
        for label in (True, False)
    )


def expected_log_entries(train_df, test_df):
    confusion_cells = {
        "tp": (True, True),
        "fp": (False, True),
        "fn": (True, False),
        "tn": (False, False),
    }
    metrics = {
        prefix + name: ((df.is_fraud == actual) & (df.predict == predicted)).sum()
        for prefix, df in (("", test_df), ("training_", train_df))
        for name, (actual, predicted) in confusion_cells.items()
    }
    metrics |= dict(
        zip(
            (f"training_{name}_score" for name in ("precision", "recall", "f1")),
            compute_weighted_metrics(train_df),
        )
    )
    metrics |= dict(
        accuracy=(test_df.predict == test_df.is_fraud).mean(),
        f1_score=f1(test_df),
        training_roc_auc=compute_auc(train_df),
    )
    metrics |= dict(
        training_accuracy_score=(train_df.predict == train_df.is_fraud).mean(),
        training_log_loss=log_loss(train_df),
    )
    params = {"model": "forest", "n_estimators": "20", "random_state": "42"}
    entries = [(name, "param", value, None) for name, value in params.items()]
    entries += [(name, "metric", None, float(value)) for name, value in metrics.items()]
    return [
        dict(zip(("entry_name", "entry_kind", "param_value", "metric_value"), entry))
        for entry in entries
    ]


def validate_train_test_split(predictions_df, data_dir):
    """Validate the predictions and their split assignment, then return the train and test sets."""
    columns = ["trans_num", "is_fraud", "split"]
    predictions = predictions_df.toArrow()
    assert_same_rows(
        predictions.select(columns),
        run_sql(features_sql.STRATIFIED_SPLIT, data_dir).select(columns),
    )
    predictions = predictions.to_pandas()
    assert (
        predictions.probability.between(0, 1).all()
        and (predictions.predict == (predictions.probability > 0.5)).all()
    )
    return (
        predictions[predictions.split == "train"],
        predictions[predictions.split == "test"],
    )


def assert_findings(report, test_df, importances_df):
    expected_metrics = {
        "fraud": compute_class_metrics(test_df, True),
        "legitimate": compute_class_metrics(test_df, False),
    }
    expected_metrics |= {
        "macro avg": sum(expected_metrics.values()) / 2,
        "weighted avg": compute_weighted_metrics(test_df),
    }
    np.testing.assert_allclose(
        report.loc[list(expected_metrics), "precision_score":"f1_score"],
        list(expected_metrics.values()),
    )
    assert report.f1_score["accuracy"] == pytest.approx(
        (test_df.predict == test_df.is_fraud).mean()
    )
    assert report.support[["fraud", "accuracy"]].tolist() == [
        test_df.is_fraud.sum(),
        len(test_df),
    ]
    top_features = report.loc[[f"feature {rank}" for rank in range(1, 11)]]
    expected_features = sorted(
        importances_df.collect(), key=lambda row: (-row.importance, row.feature_name)
    )[:10]
    assert top_features.feature_name.tolist() == [
        name for name, _ in expected_features
    ] and "amount" in dict(expected_features)
    assert (
        top_features.importance.tolist()
        == pytest.approx([importance for _, importance in expected_features])
        and len(report) == 15
    )


def test_tables_are_validated_against_model_signature(spark, data_dir):
    checks = (
        features.check_model_signature(spark, data_dir)
        .toPandas()
        .set_index(["table_name", "input_name"])
    )
    assert len(checks) == 21
    assert checks.xs("amount", level=1).status.to_dict() == {
        "payment_predictions": "ok",
        "staged_payments": "wrong_type",
        "scored_payments": "ok",
    }
    assert set(checks.index[checks.table_accepted].get_level_values(0)) == {
        "payment_predictions"
    }
    assert (
        checks.n_null.isna() == (checks.status == "missing")
    ).all() and checks.n_null.isna().sum() == 6
    live_payments = run_sql("FROM payment_predictions", data_dir)
    assert (
        checks.n_null["payment_predictions", "job"] == live_payments["job"].null_count
    )
