"""Persistent model store, keyed by training run ID."""

import uuid
from dataclasses import asdict
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from cardwarden.models.base import FraudModel
from cardwarden.models.boosting import BoostedTrees
from cardwarden.models.node_forest import NodeForest
from cardwarden.models.signature import Signature
from cardwarden.schema import TEXT_FEATURES
from cardwarden.sources.files import Files

_MODEL_CLASSES = {"node_forest": NodeForest, "boosted_trees": BoostedTrees}


def new_run_id() -> str:
    return uuid.uuid4().hex


class ModelStore:
    """Stores each run in its own directory. ``model.json`` is written last and acts as the commit marker."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")
        self._files = Files(spark, self._root)

    def save_model(
        self, model: FraudModel, run_id: str, input_example: DataFrame
    ) -> None:
        """Save a model with its preprocessing, its signature and a few example inputs."""
        run_dir = self._folder(run_id)
        kind = next(
            name
            for name, model_class in _MODEL_CLASSES.items()
            if isinstance(model, model_class)
        )
        self.save_signature(model.signature, run_id)
        input_example.select(*model.signature.inputs).write.parquet(
            f"{run_dir}/input_example"
        )
        self._files.write_json(
            f"{run_dir}/model.json", {"kind": kind, **model.save(f"{run_dir}/model")}
        )

    def register_forest(self, run_id: str, nodes_path: str) -> None:
        """Register a forest stored in a shared node table. Its thresholds must apply to unscaled amounts."""
        self.save_signature(
            Signature({"amount": "double", **dict.fromkeys(TEXT_FEATURES, "string")}),
            run_id,
        )
        metadata = {
            "kind": "node_forest",
            "path": nodes_path,
            "run_id": run_id,
            "moments": {"amount": (0.0, 1.0)},
        }
        self._files.write_json(f"{self._folder(run_id)}/model.json", metadata)

    def has_model(self, run_id: str) -> bool:
        return self._files.exists(f"{self._folder(run_id)}/model.json")

    def load_model(self, run_id: str) -> FraudModel:
        """Load a run's model using the class recorded in its metadata. Raise ``LookupError`` for an unknown run."""
        if not self.has_model(run_id):
            raise LookupError(f"No model of run {run_id!r} in {self._root}")
        run_dir = self._folder(run_id)
        metadata = {
            "path": f"{run_dir}/model",
            **self._files.read_json(f"{run_dir}/model.json"),
        }
        return _MODEL_CLASSES[metadata.pop("kind")].load(
            self._spark, signature=self.load_signature(run_id), **metadata
        )

    def load_example(self, run_id: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder(run_id)}/input_example")

    def save_signature(self, signature: Signature, run_id: str) -> None:
        self._files.write_json(
            f"{self._folder(run_id)}/signature.json", asdict(signature)
        )

    def load_signature(self, run_id: str) -> Signature:
        return Signature(
            **self._files.read_json(f"{self._folder(run_id)}/signature.json")
        )

    def _folder(self, run_id: str) -> str:
        return f"{self._root}/run-{quote(run_id, safe='')}"
