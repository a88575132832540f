"""Test models on small synthetic payment datasets, comparing with brute force where an exact answer exists."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from cardwarden.models.base import predict
from cardwarden.models.boosting import (
    BoostingSettings,
    fit_boosted_models,
    fit_boosted_trees,
)
from cardwarden.models.gini_tree import grow_gini_tree
from cardwarden.models.trees.kernels import SiblingSubtraction, merge, sum_by_key
from cardwarden.models.trees.scoring import with_tree_sums
from cardwarden.operators.payments import filter_trainable_payments
from cardwarden.operators.sampling import sample_rows, stratified_folds
from cardwarden.queries.scratch import PINNED_RUN_ID, create_seeded_model_store
from cardwarden.schema import MODEL_FEATURES, TEXT_FEATURES
from cardwarden.sources.datasets import read_dataset
from tests.awkward_data import payment, write_edge_case_datasets
from tests.support import assert_same_rows, make_dataframe, collect_as_map


def payments(count, seed=0, noise=0.0):
    """Generate payments where large amounts in category ``a`` are fraud, flipping labels with probability ``noise``."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        row = {**payment(rng, f"t{seed}-{i}"), "amount": Decimal(rng.randrange(20))}
        row["category"] = rng.choice(["a", "a", "a", "", None])
        row["is_fraud"] = (row["amount"] >= 10 and row["category"] == "a") != (
            rng.random() < noise
        )
        rows.append(row)
    return rows


def enumerate_candidate_splits(rows):
    """Yield each split condition and a boolean mask of matching rows, in tie-breaking order."""
    for amount in sorted({row["amount"] for row in rows}):
        yield ("amount", amount, None), np.array(
            [row["amount"] > amount for row in rows]
        )
    for name in TEXT_FEATURES:
        for value in sorted({row[name] for row in rows} - {None}):
            yield (name, None, value), np.array([row[name] == value for row in rows])


def probabilities(model, df):
    return collect_as_map(predict(model, df), "trans_num", "probability")


class TestBoosting:
    def test_matches_exhaustive_newton_boosting(self, spark):
        rows = payments(200, noise=0.15)
        settings = BoostingSettings(7, 3, 0.3)
        labels = np.array([row["is_fraud"] for row in rows])
        split_masks = [mask for _, mask in enumerate_candidate_splits(rows)]
        margins = np.full(
            len(rows), math.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
        )

        def grow_subtree(node_mask, depth, gradients, hessians):
            def score(mask):
                return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

            splits = (
                [(node_mask & ~mask, node_mask & mask) for mask in split_masks]
                if depth
                else []
            )
            splits = [
                split
                for split in splits
                if min(hessians[child_mask].sum() for child_mask in split) >= 1
            ]
            best_split = max(
                splits, key=lambda split: round(sum(map(score, split)), 9), default=None
            )
            if best_split and sum(map(score, best_split)) > score(node_mask) + 1e-6:
                for child_mask in best_split:
                    grow_subtree(child_mask, depth - 1, gradients, hessians)
            else:
                margins[node_mask] += (
                    settings.learning_rate
                    * gradients[node_mask].sum()
                    / (hessians[node_mask].sum() + 1)
                )

        for _ in range(settings.n_trees):
            p = 1 / (1 + np.exp(-margins))
            grow_subtree(
                np.full(len(rows), True), settings.max_depth, labels - p, p * (1 - p)
            )

        train_df = make_dataframe(spark, "payments", rows)
        expected = {
            row["trans_num"]: 1 / (1 + math.exp(-margin))
            for row, margin in zip(rows, margins)
        }
        assert probabilities(
            fit_boosted_trees(train_df, settings=settings), train_df
        ) == pytest.approx(expected, abs=1e-5)

    def test_model_is_independent_of_partitioning_and_jointly_trained_models(
        self, spark
    ):
        train_df = make_dataframe(spark, "payments", payments(900, noise=0.1))
        settings = BoostingSettings(7, 3, 0.3)
        distributed_model = fit_boosted_models(
            train_df,
            MODEL_FEATURES,
            [BoostingSettings(3, 5), settings],
            rows_per_task=100,
        )[1]
        assert_same_rows(
            distributed_model.nodes,
            fit_boosted_trees(train_df, settings=settings).nodes,
        )

    def test_histogram_subtraction_matches_direct_aggregation(self):
        rng, num_bins = np.random.default_rng(3), 40
        leaf_ids = rng.integers(6, size=150)
        bin_ids = rng.integers(num_bins, size=150)
        gradients = rng.integers(-8, 8, 150) / 8
        hessians = rng.integers(1, 8, 150) / 8

        def build_histogram(node_ids, row_selector):
            return sum_by_key(
                (node_ids * num_bins + bin_ids)[row_selector],
                gradients[row_selector],
                hessians[row_selector],
            )

        subtraction = SiblingSubtraction(
            leaves=np.array([1, 4]),
            siblings=np.array([0, 5]),
            parents=np.array([0, 2]),
            width=num_bins,
        )
        inherited_histogram = subtraction.inherit(
            build_histogram(leaf_ids // 2, slice(None))
        )
        (merged_histogram,) = merge(
            [
                build_histogram(leaf_ids, ~np.isin(leaf_ids, subtraction.leaves)),
                inherited_histogram,
            ]
        )
        np.testing.assert_array_equal(
            subtraction.less_siblings(merged_histogram),
            build_histogram(leaf_ids, slice(None)),
        )


def test_join_based_scoring_matches_broadcast_scoring(spark, tmp_path):
    write_edge_case_datasets(tmp_path)
    forest = create_seeded_model_store(spark, str(tmp_path), PINNED_RUN_ID).load_model(
        PINNED_RUN_ID
    )
    model_args = (
        forest.nodes.withColumnRenamed("fraud_share", "value"),
        forest.signature,
        forest.scaler,
    )
    payments_df = read_dataset(spark, str(tmp_path), "payments")
    assert_same_rows(
        with_tree_sums(payments_df, *model_args, [1, 3], max_shipped_nodes=5),
        with_tree_sums(payments_df, *model_args, [1, 3]),
    )


@pytest.mark.parametrize("count", [0, 40, 400])
def test_gini_tree_matches_exhaustive_search_with_exact_arithmetic(spark, count):
    def weighted_impurity(labels):
        return Fraction(int(labels.sum()) * int((~labels).sum()), len(labels))

    def grow_subtree(rows, node_id):
        depth = node_id.bit_length() - 1
        labels = np.array([row["is_fraud"] for row in rows], bool)
        splits = [
            (
                weighted_impurity(labels[mask]) + weighted_impurity(labels[~mask]),
                condition,
                mask,
            )
            for condition, mask in enumerate_candidate_splits(rows)
            if depth < 5 and mask.any() and not mask.all()
        ]
        min_impurity, condition, mask = min(
            splits, key=lambda split: split[0], default=(None, None, None)
        )
        should_split = bool(splits) and min_impurity < weighted_impurity(labels)
        yield node_id, depth, *(condition if should_split else [None] * 3), len(
            rows
        ), labels.sum()
        for branch in (0, 1) if should_split else ():
            yield from grow_subtree(
                [row for row, matches in zip(rows, mask) if matches == branch],
                2 * node_id + branch,
            )

    rows = payments(count, noise=0.3)
    tree_df = grow_gini_tree(
        filter_trainable_payments(make_dataframe(spark, "payments", rows))
    )
    assert sorted(tree_df.collect()) == sorted(grow_subtree(rows, 1))
