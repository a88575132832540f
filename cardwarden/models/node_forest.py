"""Random forests represented as a table of nodes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnotnull, lit, when

from cardwarden.models.features import Scaler, feature_name
from cardwarden.models.signature import Signature
from cardwarden.models.trees.scoring import with_tree_sums
from cardwarden.operators.columns import to_long
from cardwarden.runtime import materialize
from cardwarden.schema import FOREST_NODE_SCHEMA


@dataclass(frozen=True)
class NodeForest:
    """A fitted forest. ``nodes`` has tree_no, node_no, feature, threshold, match_value, n_rows and fraud_share."""

    nodes: DataFrame
    signature: Signature
    scaler: Scaler

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the mean fraud rate of the nodes reached; null if the forest has no trees."""
        summed = with_tree_sums(
            df,
            self.nodes.withColumnRenamed("fraud_share", "value"),
            self.signature,
            self.scaler,
        )
        return summed.withColumn(
            "probability", expr("try_divide(sums[0], trees)")
        ).drop("trees", "sums")

    def explain(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``source_column``, with that column's ``contribution`` to the probability.

        The change in fraud rate from a node to its child is attributed to the node's split feature. The
        contributions and ``base_probability``, the mean fraud rate of the roots, sum to the probability.
        """
        explained = df
        path_sums = materialize(
            _with_path_contributions(self.nodes, list(self.signature.inputs))
        )
        contributions = {name: col(f"_credit_{name}") for name in self.signature.inputs}
        for name in contributions:
            summed = with_tree_sums(
                explained,
                path_sums.withColumn("value", col(name)),
                self.signature,
                self.scaler,
            )
            explained = summed.withColumn(
                f"_credit_{name}", expr("try_divide(sums[0], trees)")
            ).drop("trees", "sums")
        base_probability = (
            self.nodes.filter("node_no = 1").agg(avg("fraud_share")).scalar()
        )
        unpivoted = to_long(
            explained, contributions, "source_column", "contribution", keep=df.columns
        )
        return unpivoted.withColumn("base_probability", base_probability)

    def importances(self, spark: SparkSession) -> DataFrame:
        return forest_importances(self.nodes.withColumn("model_run_id", lit(""))).drop(
            "model_run_id"
        )

    def save(self, path: str) -> dict:
        self.nodes.write.parquet(path)
        return {"moments": self.scaler.moments}

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        signature: Signature,
        moments: dict,
        run_id: str | None = None,
    ) -> "NodeForest":
        """Load a forest from Parquet. ``run_id`` selects one forest from a table that holds several."""
        nodes = spark.read.schema(FOREST_NODE_SCHEMA).parquet(path)
        if run_id is not None:
            nodes = nodes.filter(col("model_run_id") == run_id)
        return cls(nodes.drop("model_run_id"), signature, Scaler(moments))


def forest_importances(nodes: DataFrame) -> DataFrame:
    """Return importances per model and feature: the feature's fraction of a tree's Gini gain, averaged over trees."""
    tree_keys = ["model_run_id", "tree_no"]
    impurity = expr("n_rows * fraud_share * (1 - fraud_share)")

    def value_for(role: str, value: Column) -> Column:
        return F.max(when(col("role") == role, value))

    # Emit each node under its own id and its parent's, so one groupBy gathers a parent and both children.
    roles = "stack(2, node_no, 'parent', shiftright(node_no, 1), if(node_no % 2 = 0, 'left', 'right'))"
    gains = materialize(
        nodes.selectExpr("*", f"{roles} AS (family, role)")
        .filter("role != 'parent' OR feature IS NOT NULL")
        .groupBy(*tree_keys, "family")
        .agg(
            value_for("parent", feature_name("feature", "match_value")).alias(
                "feature_name"
            ),
            (
                value_for("parent", impurity)
                - value_for("left", impurity)
                - value_for("right", impurity)
            ).alias("gain"),
        )
        .filter(isnotnull("gain"))
        .groupBy(*tree_keys, "feature_name")
        .agg(F.sum("gain").alias("gain"))
    )
    tree_gains = (
        gains.groupBy(tree_keys)
        .agg(F.sum("gain").alias("tree_gain"))
        .filter("tree_gain > 0")
    )
    return (
        gains.join(tree_gains, tree_keys)
        .groupBy("model_run_id", "feature_name")
        .agg(F.sum(col("gain") / col("tree_gain")).alias("shares"))
        .join(tree_gains.groupBy("model_run_id").count(), "model_run_id")
        .selectExpr("model_run_id", "feature_name", "shares / count AS importance")
    )


def _with_path_contributions(nodes: DataFrame, features: list[str]) -> DataFrame:
    """Add a column per feature with its total contribution along the path from the root to the node."""
    node_keys = ["tree_no", "node_no"]
    parents = nodes.selectExpr(
        "tree_no", "node_no AS parent", "feature AS tested", "fraud_share AS before"
    )
    children = nodes.selectExpr(
        "tree_no", "node_no AS step", "shiftright(node_no, 1) AS parent", "fraud_share"
    )
    contribution = col("fraud_share") - col("before")
    totals = (
        nodes.selectExpr(
            *node_keys,
            "explode(transform(sequence(0, 62), up -> shiftright(node_no, up))) AS step",
        )
        .filter("step > 1")
        .join(children.join(parents, ["tree_no", "parent"]), ["tree_no", "step"])
        .groupBy(node_keys)
        .agg(
            *(
                F.sum(when(col("tested") == name, contribution)).alias(name)
                for name in features
            )
        )
    )
    return nodes.join(totals, node_keys, "left").fillna(0.0, features)
