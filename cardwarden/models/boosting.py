"""Gradient-boosted trees with logistic loss and regularised Newton steps (Chen and Guestrin, 2016).

Each tree is fitted level by level to the residuals of all previous trees. MLlib's booster takes only
first-order steps and fits one configuration at a time; here all configurations share each pass over the data.
"""

import math
from collections.abc import Container, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode_outer

from cardwarden.models.features import Scaler, feature_name
from cardwarden.models.signature import Signature, infer_signature
from cardwarden.models.trees.binned import ROWS_PER_TASK, BinnedRows, Coding
from cardwarden.models.trees.growing import GrowingTree, Node, Split
from cardwarden.models.trees.kernels import Histogram, rows_in_leaves, sum_by_code
from cardwarden.models.trees.passes import Counter, Start, Step, grow_trees
from cardwarden.models.trees.scoring import with_tree_sums
from cardwarden.operators.payments import select_features
from cardwarden.runtime import register_pickle_by_value, stored
from cardwarden.schema import KEY, MODEL_FEATURES

register_pickle_by_value(__name__)

L2 = 1.0
MIN_CHILD_WEIGHT = 1.0

# Sums of multiples of this are exact in any order, so ties between splits don't depend on the partitioning.
_GRADIENT_STEP = 2.0**-24


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults are the midpoint of the research parameter grid."""

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.max_depth < 1:
            raise ValueError("Boosting needs at least one tree with at least one level")


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. The fraud log-odds are ``base_margin`` plus the ``value`` of the node reached in each tree."""

    nodes: DataFrame
    signature: Signature
    scaler: Scaler
    base_margin: float
    settings: BoostingSettings

    def score(self, df: DataFrame) -> DataFrame:
        return self.score_stages(df, None, "probability").withColumn(
            "probability", col("probability")[0]
        )

    def score_stages(
        self, df: DataFrame, stages: Sequence[int] | None, output_col: str
    ) -> DataFrame:
        """Add an array column with the probability predicted by the first n trees, for each n in ``stages``."""
        summed = with_tree_sums(df, self.nodes, self.signature, self.scaler, stages)
        probabilities = expr(f"transform(sums, margin -> {self._probability_sql})")
        return summed.withColumn(output_col, probabilities).drop("trees", "sums")

    def score_by_stage(
        self, df: DataFrame, stages: Sequence[int], keep: Sequence[str]
    ) -> DataFrame:
        """Return the ``keep`` columns, the stage index ``pos`` and the ``probability`` per input row and stage."""
        summed = with_tree_sums(df, self.nodes, self.signature, self.scaler, stages)
        # For an inner explode, Spark first filters out empty arrays, and may re-evaluate all trees to do so.
        margins = summed.select(
            *keep, posexplode_outer("sums").alias("pos", "margin")
        ).filter("pos IS NOT NULL")
        return margins.select(
            *keep, "pos", expr(self._probability_sql).alias("probability")
        )

    @property
    def _probability_sql(self) -> str:
        return f"1 / (1 + exp(-(margin + {self.base_margin!r}D)))"

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's fraction of the total split gain."""
        splits = self.nodes.filter("gain > 0")
        gains = splits.groupBy(feature_name("feature", "match_value")).agg(
            F.sum("gain").alias("gain")
        )
        return gains.select(
            "feature_name",
            (col("gain") / splits.agg(F.sum("gain")).scalar()).alias("importance"),
        )

    def save(self, path: str) -> dict:
        self.nodes.write.parquet(path)
        return {
            "moments": self.scaler.moments,
            "base_margin": self.base_margin,
            "settings": asdict(self.settings),
        }

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        signature: Signature,
        moments: dict,
        base_margin: float,
        settings: dict,
    ) -> "BoostedTrees":
        return cls(
            spark.read.parquet(path),
            signature,
            Scaler(moments),
            base_margin,
            BoostingSettings(**settings),
        )


def fit_boosted_trees(
    train: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit scaling, encoding and trees on ``train``."""
    return fit_boosted_models(train, features, [settings])[0]


def fit_boosted_models(
    train: DataFrame,
    features: Sequence[str],
    param_grid: Sequence[BoostingSettings],
    rows_per_task: int = ROWS_PER_TASK,
    concurrent_fits: int = 1,
) -> list[BoostedTrees]:
    """Fit one model per entry in ``param_grid``, sharing the preprocessing and every pass over the data.

    ``concurrent_fits`` is the number of calls running concurrently. Each then launches fewer, longer tasks.
    """
    signature = infer_signature(train, features)
    # Hash the key: it is only used for partitioning here, and as a string it would dominate the stored size.
    train = stored(select_features(train, features).withColumn(KEY, F.hash(KEY)))
    data = BinnedRows.prepare(train, signature, rows_per_task, concurrent_fits)
    base_margin = math.log((data.frauds + 0.5) / (data.rows - data.frauds + 0.5))
    boosters = [_Booster(data.coding, settings, base_margin) for settings in param_grid]
    nodes = grow_trees(data, boosters, L2, MIN_CHILD_WEIGHT, subtract=True)
    nodes_by_model = (
        nodes.filter(col("learner_no") == index).drop("learner_no")
        for index in range(len(boosters))
    )
    return [
        BoostedTrees(model_nodes, signature, data.scaler, base_margin, settings)
        for model_nodes, settings in zip(nodes_by_model, param_grid)
    ]


def _compute_gradients(
    labels: np.ndarray, margins: np.ndarray, base_margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row residuals and Hessians in whole ``_GRADIENT_STEP`` units, computed in place for cache locality."""
    probability = -base_margin - margins
    np.exp(probability, out=probability)
    probability += 1
    np.divide(1, probability, out=probability)
    h = 1 - probability
    h *= probability
    g = np.subtract(labels, probability, out=probability)
    for values in (g, h):
        values *= 1 / _GRADIENT_STEP
        np.rint(values, out=values)
    h[h < 1] = 1
    return g, h


class _Booster:
    """Builds one model's trees. The last tree is in progress; per-block state is the margins from earlier trees."""

    def __init__(self, coding: Coding, settings: BoostingSettings, base_margin: float):
        self._coding = coding
        self._settings = settings
        self._base_margin = base_margin
        self.trees = [self._new_tree()]

    def start(self) -> Start:
        return lambda draws: np.zeros(len(draws))

    def counter(self, skipped_slots: Container[int]) -> Counter:
        width = self._coding.width
        no_indicator = self._coding.no_indicator
        base_margin = self._base_margin
        slots = {
            leaf.number: slot
            for slot, leaf in enumerate(self.trees[-1].open)
            if slot not in skipped_slots
        }
        conditions = self.trees[-1].tests_above(list(slots))

        def build_histogram(
            codes: np.ndarray, labels: np.ndarray, margins: np.ndarray
        ) -> Histogram:
            leaves = np.array(list(slots.values()))
            if conditions:
                rows_by_leaf = rows_in_leaves(codes, conditions, list(slots))
                rows = np.concatenate(rows_by_leaf)
                leaves = leaves.repeat(list(map(len, rows_by_leaf)))
                codes = codes.take(rows, axis=1)
                labels = labels.take(rows)
                margins = margins.take(rows)
            keys, g, h = sum_by_code(
                leaves, codes, *_compute_gradients(labels, margins, base_margin), width
            )
            is_candidate = keys % width != no_indicator
            return (
                keys[is_candidate],
                g[is_candidate] * _GRADIENT_STEP,
                h[is_candidate] * _GRADIENT_STEP,
            )

        return build_histogram

    def advance(self, splits: Iterator[Split | None]) -> Step | None:
        tree = self.trees[-1]
        tree.advance(splits)
        if tree.open or len(self.trees) == self._settings.n_trees:
            return None
        self.trees.append(self._new_tree())
        leaf_values = tree.leaf_values()
        default_value = leaf_values.pop(tree.likely_fullest_leaf())
        conditions = tree.tests_above(list(leaf_values))

        def update_margins(codes: np.ndarray, margins: np.ndarray) -> np.ndarray:
            predictions = np.full(len(margins), default_value)
            for rows, value in zip(
                rows_in_leaves(codes, conditions, list(leaf_values)),
                leaf_values.values(),
            ):
                predictions[rows] = value
            return np.add(margins, predictions, out=predictions)

        return update_margins

    def _new_tree(self) -> GrowingTree:
        def should_expand(leaf: Node, split_failed: bool) -> bool:
            # Even a leaf with too little weight to split gets one histogram, so its sibling's comes by subtraction.
            return not split_failed and leaf.depth < self._settings.max_depth

        return GrowingTree(
            self._coding,
            should_expand,
            lambda node: self._settings.learning_rate * node.g / (node.h + L2),
        )
