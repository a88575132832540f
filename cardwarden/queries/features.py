"""Queries for dataset splitting, feature scaling and encoding, and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from cardwarden.models import features
from cardwarden.models.signature import infer_signature
from cardwarden.models.store import new_run_id
from cardwarden.operators import drift, sampling
from cardwarden.operators.columns import union_all
from cardwarden.operators.conform import rename_payment_columns
from cardwarden.operators.payments import select_features, filter_trainable_payments
from cardwarden.queries.scratch import create_empty_model_store
from cardwarden.schema import HISTORY_TABLE, KEY, LABEL, SCORING_TABLE
from cardwarden.sources.datasets import dataset_path, read_dataset

SCALED_COLUMNS = ("amount", "lat", "long", "city_pop", "merch_lat", "merch_long")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split trainable payments into train and test sets with an exact 20% stratified holdout."""
    return sampling.stratified_split(
        _read_trainable_payments(spark, sf_dir).select(KEY, LABEL)
    )


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign trainable payments to five stratified folds."""
    return sampling.stratified_folds(
        _read_trainable_payments(spark, sf_dir).select(KEY, LABEL)
    )


def sample_input_example(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of five trainable payments in model input format."""
    return sampling.sample_rows(
        select_features(_read_trainable_payments(spark, sf_dir)).drop(LABEL)
    )


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise the numeric columns of live payments using training data statistics."""
    live_df = read_dataset(spark, sf_dir, SCORING_TABLE).select(KEY, *SCALED_COLUMNS)
    return features.standard_scale(
        _read_trainable_payments(spark, sf_dir), live_df, SCALED_COLUMNS
    ).drop(*SCALED_COLUMNS)


def feature_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the index and name of each model feature."""
    return features.feature_names(_read_trainable_payments(spark, sf_dir))


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sparse feature matrix for live payments, with preprocessing fitted on the training data."""
    live_df = read_dataset(spark, sf_dir, SCORING_TABLE).filter(isnotnull("amount"))
    return features.assemble_features(_read_trainable_payments(spark, sf_dir), live_df)


def check_model_signature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the stored schemas of three candidate tables against a saved model signature."""
    store = create_empty_model_store(spark)
    run_id = new_run_id()
    store.save_signature(
        infer_signature(_read_trainable_payments(spark, sf_dir)), run_id
    )
    signature = store.load_signature(run_id)
    table_names = (SCORING_TABLE, "staged_payments", "scored_payments")
    tables = {
        name: spark.read.parquet(dataset_path(sf_dir, name)) for name in table_names
    }
    tables["staged_payments"] = rename_payment_columns(tables["staged_payments"])
    return union_all(
        signature.report(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def unseen_category_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often live payments have null or unseen categorical values, which the model ignores."""
    return drift.count_unseen_values(
        _read_trainable_payments(spark, sf_dir),
        read_dataset(spark, sf_dir, SCORING_TABLE),
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each model feature's drift between historical and live payments."""
    return drift.feature_drift(
        *(read_dataset(spark, sf_dir, name) for name in (HISTORY_TABLE, SCORING_TABLE))
    )


def _read_trainable_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_trainable_payments(read_dataset(spark, sf_dir, HISTORY_TABLE))
