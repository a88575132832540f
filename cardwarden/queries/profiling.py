"""Exact and approximate profiling queries for the payment history and its archive files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardwarden.operators import profile
from cardwarden.plans import research
from cardwarden.queries.scratch import create_empty_warehouse
from cardwarden.schema import CARD, HISTORY_TABLE, LABEL
from cardwarden.sources.datasets import read_dataset


def profile_payment_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and summary statistics for every archive column."""
    archives_df = read_dataset(spark, sf_dir, "payment_archives", spread=True)
    return research.profile_archives(create_empty_warehouse(spark), archives_df)


def archive_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of the archives' label and numeric columns, excluding the timestamp."""
    return research.archive_correlations(
        read_dataset(spark, sf_dir, "payment_archives", spread=True)
    )


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for all, fraudulent and legitimate payments."""
    groups = {"all": lit(True), "fraud": col(LABEL), "legitimate": ~col(LABEL)}
    return profile.describe_numeric(
        read_dataset(spark, sf_dir, HISTORY_TABLE, spread=True), groups=groups
    )


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of the history table's label and numeric columns, excluding the timestamp."""
    payments_df = read_dataset(spark, sf_dir, HISTORY_TABLE, spread=True)
    return profile.correlation_matrix(
        payments_df.drop("cur_time").withColumn(LABEL, col(LABEL).cast("int"))
    )


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null and NaN values in every column of the scored payments. Only the counts are shuffled."""
    return profile.null_counts(read_dataset(spark, sf_dir, "scored_payments"))


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the history table."""
    return profile.approx_distinct_counts(read_dataset(spark, sf_dir, HISTORY_TABLE))


def approx_numeric_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quartiles for the history table's numeric columns, excluding the card number."""
    return profile.approx_quartiles(
        read_dataset(spark, sf_dir, HISTORY_TABLE).drop(CARD)
    )


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the cards, merchants, cities and jobs that appear in at least 1% of historical payments."""
    return profile.frequent_values(
        read_dataset(spark, sf_dir, HISTORY_TABLE), [CARD, "merchant", "city", "job"]
    )
