"""Test the cost of distributed tree training and check that all execution strategies produce the same trees."""

import re
import uuid
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from cardwarden.models import boosting
from cardwarden.models.boosting import BoostingSettings, fit_boosted_models
from cardwarden.models.trees.kernels import add, sum_by_code, sum_by_key
from cardwarden.operators.payments import select_features
from cardwarden.runtime import stored
from cardwarden.schema import KEY, MODEL_FEATURES
from tests.support import assert_same_rows, make_dataframe
from tests.test_models import payments

MAX_COLLECTED_ENTRIES_TARGET = "cardwarden.models.trees.passes._MOST_COLLECTED_ENTRIES"


@pytest.fixture(scope="module")
def train(spark):
    return select_features(make_dataframe(spark, "payments", payments(600, noise=0.1)))


def fit_boosted_nodes(train_df, n_trees, rows_per_task=200):
    return fit_boosted_models(
        train_df, MODEL_FEATURES, [BoostingSettings(n_trees, 3, 0.3)], rows_per_task
    )[0].nodes


def test_boosting_runs_one_spark_job_per_tree_level(spark, train, monkeypatch):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_grow_trees = boosting.grow_trees

    def grow_trees_in_job_group(*args, **kwargs):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            return original_grow_trees(*args, **kwargs)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    monkeypatch.setattr(boosting, "grow_trees", grow_trees_in_job_group)
    fit_boosted_nodes(train, 6)
    n_levels, max_node_storage_jobs = 6 * 3, 4
    assert (
        n_levels
        <= len(sc.statusTracker().getJobIdsForGroup(job_group))
        <= n_levels + max_node_storage_jobs
    )


@pytest.mark.parametrize("entries", [0, 2_000], ids=["every level", "the last level"])
def test_shuffled_histograms_produce_same_boosted_trees(train, monkeypatch, entries):
    monkeypatch.setattr(MAX_COLLECTED_ENTRIES_TARGET, entries)
    assert_same_rows(
        fit_boosted_nodes(train, 3), fit_boosted_nodes(train, 3, rows_per_task=600)
    )


@pytest.mark.parametrize("width", [31, 100_000], ids=["dense", "sparse"])
@pytest.mark.parametrize("rows", [0, 200])
def test_sum_by_code_computes_per_code_sums_and_leaf_totals(width, rows):
    rng = np.random.default_rng(5)
    leaf_ids = rng.integers(4, size=rows)
    codes = rng.integers(10, size=(3, rows)) + [[0], [10], [20]]
    gradients = rng.integers(-8, 8, rows) / 8
    hessians = rng.integers(1, 8, rows) / 8
    keys = leaf_ids * width + np.vstack([codes, np.full(rows, width - 1)])
    expected = sum_by_key(keys.ravel(), np.tile(gradients, 4), np.tile(hessians, 4))
    np.testing.assert_array_equal(
        sum_by_code(leaf_ids, codes.astype(np.uint16), gradients, hessians, width),
        expected,
    )


def test_retained_checkpoints_do_not_grow_with_boosted_tree_count(spark, train):
    expected = fit_boosted_nodes(train, 18, rows_per_task=600)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    nodes = fit_boosted_nodes(train, 18)
    # Preprocessing creates two checkpoints: the ranked values and the row blocks.
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) <= 2
    assert_same_rows(nodes, expected)


def test_long_keys_do_not_increase_boosting_storage_size(train, monkeypatch, tmp_path):
    monkeypatch.setattr(
        boosting, "stored", lambda df: stored(df, str(tmp_path / "rows"))
    )
    long_keys_df = train.selectExpr(
        f"sha2({KEY}, 512) AS {KEY}", *train.columns[1:]
    ).coalesce(1)
    assert fit_boosted_nodes(long_keys_df, 1, rows_per_task=600).count() > 1
    assert sum(file.stat().st_size for file in (tmp_path / "rows").iterdir()) < 600 * 32
