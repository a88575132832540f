"""Data quality checks on a topic dump: schema drift, conflicting duplicates and ingestion gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    substr,
    when,
)

from cardwarden.functions.measures import sum_counts
from cardwarden.functions.strict_json import TOKEN_MARKER
from cardwarden.operators.keys import first_per_key
from cardwarden.operators.messages import OK, parse_envelopes, extract_valid_payments
from cardwarden.schema import DELIVERED_COLUMNS, KEY, MESSAGE_FIELDS


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Count the messages in which each field is present, repeated and populated, and report its offset range.

    Messages are pre-aggregated by layout (field names and which values are non-null), which has low cardinality.
    """
    layouts_df = (
        parse_envelopes(messages)
        .filter(col("status") == OK)
        .groupBy(
            "names",
            expr("transform(`values`, value -> value IS NOT NULL)").alias("filled"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
        )
    )
    layout_fields_df = (
        layouts_df.selectExpr("*", "posexplode(names) AS (place, name)")
        .filter(col("name").startswith(TOKEN_MARKER))
        .groupBy(*layouts_df.columns, substr("name", lit(2)).alias("field_name"))
        .agg(
            (count("*") > 1).alias("repeated"),
            expr(
                "get(filled, max(place) FILTER (WHERE place < array_size(filled)))"
            ).alias("has_value"),
        )
    )
    return layout_fields_df.groupBy("field_name").agg(
        col("field_name").isin(*MESSAGE_FIELDS.values()).alias("expected"),
        sum_counts("messages").alias("n_messages"),
        sum_counts(when(col("repeated"), col("messages"))).alias("n_repeated"),
        sum_counts(when(col("has_value"), col("messages"))).alias("n_filled"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
    )


def find_redeliveries(messages: DataFrame) -> DataFrame:
    """Find payments with multiple valid messages, and flag those whose messages differ in any typed value."""
    versions_df = (
        extract_valid_payments(messages)
        .groupBy(*DELIVERED_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
        )
    )
    return (
        versions_df.groupBy(KEY)
        .agg(
            F.sum("copies").alias("n_messages"),
            count("*").alias("n_versions"),
            (count("*") > 1).alias("conflicting"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            min_by("amount", "first").alias("first_amount"),
            max_by("amount", "last").alias("last_amount"),
        )
        .filter("n_messages > 1")
    )


def reconcile(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Compare each payment's first valid message with its stored row: missing, equal or different."""
    value_columns = [name for name in DELIVERED_COLUMNS if name != KEY]
    stored_df = table.select(KEY, struct(*value_columns).alias("stored"))
    diff_sql = ", ".join(
        f"if(`{name}` <=> stored.`{name}`, NULL, '{name}')" for name in value_columns
    )
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("differing_columns"), "equal")
        .otherwise("different")
    )
    return (
        first_per_key(extract_valid_payments(messages), [KEY], "msg_offset")
        .join(stored_df, KEY, "left")
        .withColumn(
            "differing_columns",
            expr(f"if(stored IS NULL, NULL, nullif(concat_ws(',', {diff_sql}), ''))"),
        )
        .select(
            KEY, "msg_offset", "sent_at", status.alias("status"), "differing_columns"
        )
    )
