"""Queries that parse and audit a dump of the payment topic."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.operators import messages, topic_audit
from cardwarden.sources.datasets import read_dataset


def decode_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's decode status and, for valid envelopes, their dimensions."""
    return messages.decode_messages(_read_messages(spark, sf_dir).drop("sent_at"))


def envelope_to_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each valid envelope into a typed payment and report the first column that fails validation."""
    return messages.envelope_to_payments(_read_messages(spark, sf_dir).drop("sent_at"))


def message_field_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields the producer sends, including non-null counts and first-seen offsets."""
    return topic_audit.profile_message_fields(_read_messages(spark, sf_dir))


def conflicting_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments delivered more than once and flag conflicting duplicates."""
    return topic_audit.find_redeliveries(_read_messages(spark, sf_dir))


def reconcile_topic_with_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the topic with the scoring table, marking each payment as missing, equal or different."""
    return topic_audit.reconcile(
        _read_messages(spark, sf_dir),
        read_dataset(spark, sf_dir, "payment_predictions"),
    )


def _read_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "payment_messages", spread=True)
