"""Factories for the scratch warehouses and model stores that queries write to."""

from pyspark.sql import SparkSession

from cardwarden.models.store import ModelStore
from cardwarden.runtime import new_scratch_path
from cardwarden.sources.datasets import SCHEMAS, dataset_path
from cardwarden.sources.warehouse import Warehouse

# Run ID of the saved model used for daily scoring.
PINNED_RUN_ID = "5c0e9a47d1b34f28a6e3707b9d2c41f5"


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, sf_dir: str, table_name: str
) -> Warehouse:
    """Create a warehouse with ``table_name`` seeded from the dataset of the same name."""
    warehouse = create_empty_warehouse(spark)
    warehouse.ensure_table(
        table_name, SCHEMAS[table_name], dataset_path(sf_dir, table_name)
    )
    return warehouse


def create_empty_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_scratch_path(spark, "models"))


def create_seeded_model_store(
    spark: SparkSession, sf_dir: str, *run_ids: str
) -> ModelStore:
    """Create a model store and register the given runs' forests from the ``forest_nodes`` dataset."""
    store = create_empty_model_store(spark)
    for run_id in run_ids:
        store.register_forest(run_id, dataset_path(sf_dir, "forest_nodes"))
    return store
