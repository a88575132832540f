"""Reports and lookups for analysts and for the scheduler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardwarden.operators import payments, reports
from cardwarden.operators.cases import group_into_cases
from cardwarden.operators.columns import union_all
from cardwarden.operators.profile import distinct_counts
from cardwarden.operators.sampling import preview
from cardwarden.schema import HISTORY_TABLE, SCORING_TABLE
from cardwarden.sources.datasets import read_dataset
from cardwarden.sources.warehouse import Transform

EXAMPLE_TRANSACTION = "7d41c09be25f4a6683b1f0a9c3e85d12"


def table_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the total, labelled, pending and flagged rows in each payment table."""
    return _union_table_reports(spark, sf_dir, payments.table_status)


def null_and_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact null and distinct counts for every column of both payment tables."""
    return _union_table_reports(spark, sf_dir, distinct_counts)


def lookup_transaction(
    spark: SparkSession, sf_dir: str, trans_num: str = EXAMPLE_TRANSACTION
) -> DataFrame:
    """Look up a transaction in both payment tables."""
    return _union_table_reports(
        spark, sf_dir, lambda df: payments.lookup_transaction(df, trans_num)
    )


def preview_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first two labelled payments, ordered by transaction number."""
    return preview(
        payments.filter_labelled_payments(read_dataset(spark, sf_dir, HISTORY_TABLE))
    )


def flagged_payment_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return payments flagged by their latest score, enriched with card history."""
    table_names = ("scored_payments", SCORING_TABLE, HISTORY_TABLE)
    return reports.flagged_with_history(
        *(read_dataset(spark, sf_dir, name) for name in table_names)
    )


def daily_fraud_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate volume, backlog, flags, and caught and missed fraud amounts by day and category."""
    return reports.daily_dashboard(read_dataset(spark, sf_dir, SCORING_TABLE))


def top_flagged_merchants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten merchants per day by flagged payment count."""
    return reports.top_merchants(read_dataset(spark, sf_dir, SCORING_TABLE))


def group_flagged_into_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group flagged payments into cases: connected components linked by card or by merchant and hour."""
    return group_into_cases(read_dataset(spark, sf_dir, SCORING_TABLE))


def fraud_rate_by_feature_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the historical fraud rate and lift for every value of the model's categorical features."""
    return reports.fraud_rates(read_dataset(spark, sf_dir, HISTORY_TABLE))


def _union_table_reports(
    spark: SparkSession, sf_dir: str, build_report: Transform
) -> DataFrame:
    return union_all(
        build_report(read_dataset(spark, sf_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in (HISTORY_TABLE, SCORING_TABLE)
    )
