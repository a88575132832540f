"""Test reports on small synthetic datasets against hand-calculated results."""

from decimal import Decimal

import pytest

from cardwarden.queries import evaluation, features, scoring
from cardwarden.queries.scratch import PINNED_RUN_ID
from tests.support import timestamp_at, collect_as_map, append_dataset_file


def forest(run_id, *trees):
    """Build forest_nodes rows. Each tree is a list of (node number, row count, fraud share[, split condition])."""
    return [
        {
            "model_run_id": run_id,
            "tree_no": tree_no,
            "node_no": node_no,
            "n_rows": n_rows,
            "fraud_share": fraud_share,
        }
        | dict(*split_condition)
        for tree_no, nodes in enumerate(trees)
        for node_no, n_rows, fraud_share, *split_condition in nodes
    ]


LARGE = {"feature": "amount", "threshold": 100.0}
NURSE = {"feature": "job", "match_value": "nurse"}
TWO_TREES = (
    [(1, 8, 0.25, LARGE), (2, 4, 0.0), (3, 4, 0.5, NURSE), (6, 2, 0.0), (7, 2, 1.0)],
    [(1, 4, 0.5, LARGE), (2, 2, 0.75), (3, 2, 0.25)],
)


def test_feature_drift_distances(spark, tmp_path):
    for name, rows in (
        ("payments", zip([1, 2, 3, 4], "aaab")),
        ("payment_predictions", zip([3, 5], "ac")),
    ):
        append_dataset_file(
            tmp_path,
            name,
            [
                dict(trans_num=str(amount), amount=Decimal(amount), job=job)
                for amount, job in rows
            ],
        )
    distances = collect_as_map(
        features.feature_drift(spark, str(tmp_path)), "source_column", "distance"
    )
    # At amount 2, the historical CDF is 1/2 and the live CDF is 0. Job frequencies differ by 1/4, 1/4 and 1/2.
    assert (distances["amount"], distances["job"], distances["city"]) == (
        0.5,
        0.5,
        None,
    )


def test_best_threshold_maximizes_f1(spark, tmp_path):
    scores = enumerate(
        [(0.9, True), (0.7, False), (0.4, True), (0.3, True), (0.1, False)]
    )
    rows = [
        dict(score_id=score_id, model_run_id="m", probability=p, is_fraud=is_fraud)
        for score_id, (p, is_fraud) in scores
    ]
    append_dataset_file(tmp_path, "scored_payments", rows)
    assert evaluation.best_f1_threshold(spark, str(tmp_path)).collect() == [
        ("m", 0.3, 3, 1, 0, 6 / 7, 2 / 5)
    ]


def test_model_comparison_uses_latest_predictions_for_shared_payments(spark, tmp_path):
    predictions = [
        "a w 0",
        "a w 1",
        "b w 1",
        "a x 1",
        "b x 0",
        "a y 1",
        "b y 0",
        "a z 0",
        "b z 0",
        "a v 1",
    ]
    rows = [
        dict(
            score_id=score_id,
            model_run_id=run_id,
            trans_num=key,
            predict=flag == "1",
            is_fraud=key in "wx",
        )
        for score_id, (run_id, key, flag) in enumerate(map(str.split, predictions))
    ]
    append_dataset_file(tmp_path, "scored_payments", rows)
    assert evaluation.compare_model_verdicts(spark, str(tmp_path)).collect() == [
        ("a", "b", 4, 1, 2, 0, 1, 0.5, 1, 1)
    ]


def test_leaderboard_ranks_by_latest_finite_f1_and_selects_saved_run(spark, tmp_path):
    logged_scores = [
        ("unsaved", 0.8),
        ("revised", 0.9),
        ("revised", 0.5),
        ("kept", 0.6),
        ("kept", float("nan")),
    ]
    base_entry = {"entry_kind": "metric", "entry_name": "f1_score"}
    rows = [
        dict(
            base_entry,
            model_run_id=run_id,
            metric_value=f1,
            logged_at=timestamp_at(days=n),
        )
        for n, (run_id, f1) in enumerate(logged_scores)
    ]
    append_dataset_file(tmp_path, "run_log", rows)
    append_dataset_file(
        tmp_path,
        "forest_nodes",
        forest("revised", *TWO_TREES) + forest("kept", *TWO_TREES),
    )
    leaderboard_df = evaluation.run_leaderboard(spark, str(tmp_path)).select(
        "run_rank", "model_run_id", "f1_score", "is_chosen"
    )
    assert sorted(leaderboard_df.collect()) == [
        (1, "unsaved", 0.8, False),
        (2, "kept", 0.6, True),
        (3, "revised", 0.5, False),
    ]


def test_saved_forest_feature_importances(spark, tmp_path):
    append_dataset_file(tmp_path, "forest_nodes", forest("m", *TWO_TREES))
    # Split gains in the first tree are 1/2 for amount and 1 for job; the second tree splits only on amount.
    importances = collect_as_map(
        evaluation.saved_forest_top_features(spark, str(tmp_path)),
        "feature_name",
        "importance",
    )
    assert importances == pytest.approx({"amount": 2 / 3, "job_nurse": 1 / 3})


def test_flagged_payment_is_explained_by_decision_path_contributions(spark, tmp_path):
    append_dataset_file(tmp_path, "forest_nodes", forest(PINNED_RUN_ID, *TWO_TREES))
    unscored_payments = [
        dict(trans_num=job, amount=Decimal(500), job=job) for job in ("nurse", "pilot")
    ]
    append_dataset_file(tmp_path, "payment_predictions", unscored_payments)
    rows = scoring.explain_flagged_payments(spark, str(tmp_path)).collect()
    assert {(row.trans_num, row.base_probability, row.probability) for row in rows} == {
        ("nurse", 0.375, 0.625)
    }
    assert {
        row.source_column: row.contribution for row in rows if row.contribution
    } == {"job": 0.25} and len(rows) == 7
