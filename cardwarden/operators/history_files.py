"""Classify and audit the records in zipped history files by their expected load outcome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, isnull, struct, when

from cardwarden.functions.measures import sum_amount_if
from cardwarden.operators.conform import conform_payments, from_history_file
from cardwarden.operators.keys import INSERTED, INVALID, DUPLICATE, classify_inserts
from cardwarden.runtime import stored
from cardwarden.schema import KEY
from cardwarden.sources.archives import scan_archives

EXTRA_FIELDS = "surplus"


def archived_payments(archives: DataFrame) -> DataFrame:
    """Read the archives with ``scan_archives``, then rename, cast and validate the payment columns."""
    return conform_payments(from_history_file(scan_archives(archives)))


def classify_archived(payments: DataFrame) -> DataFrame:
    """Add the ``outcome`` of loading ``archived_payments`` into an empty table, in delivery order.

    For an unreadable archive the outcome is its ``fault``; for an empty archive it is null.
    """
    classified = classify_inserts(stored(payments), struct("archive_id", "record_no"))
    outcome = when(isnull("record_no"), col("fault")).when(col("surplus"), EXTRA_FIELDS)
    return classified.withColumn("outcome", outcome.otherwise(col("outcome")))


def audit_archives(archives: DataFrame) -> DataFrame:
    """Count the records per archive that a load would insert, reject or skip as duplicates."""
    required_cols = (
        "archive_id",
        "fault",
        "record_no",
        "surplus",
        KEY,
        "amount",
        "bad_column",
    )
    outcome = col("outcome")
    return (
        classify_archived(archived_payments(archives).select(*required_cols))
        .groupBy("archive_id")
        .agg(
            bool_and(isnull("fault")).alias("readable"),
            count("record_no").alias("n_records"),
            count_if(outcome == EXTRA_FIELDS).alias("n_surplus"),
            count_if(outcome == INVALID).alias("n_invalid"),
            count_if(outcome == DUPLICATE).alias("n_repeated"),
            count_if(outcome == INSERTED).alias("n_loaded"),
            sum_amount_if(outcome == INSERTED).alias("loaded_amount"),
        )
    )
