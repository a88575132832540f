"""Parse raw supplier records into typed payments and validate them against the payment table constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, isnull, when
from pyspark.sql.types import StringType

from cardwarden.functions.parsing import null_if_too_long, parse_as
from cardwarden.operators.columns import compute_once, drop_columns, to_long
from cardwarden.schema import (
    CSV_NAMES,
    CSV_ONLY_COLUMNS,
    DEFAULT_TEXT_LIMIT,
    KEY,
    LABEL,
    PAYMENT_COLUMNS,
    PAYMENT_SCHEMA,
    TEXT_LIMITS,
    PREDICTION,
)


def rename_payment_columns(
    df: DataFrame, supplier_names: Mapping[str, str] = CSV_NAMES
) -> DataFrame:
    """Rename supplier columns to match the payment schema."""
    return df.withColumnsRenamed(
        {source: target for target, source in supplier_names.items()}
    )


def from_history_file(records: DataFrame) -> DataFrame:
    """Drop the CSV-only columns of history file records and rename the rest. Values remain strings."""
    return rename_payment_columns(drop_columns(records, CSV_ONLY_COLUMNS))


def conform_payments(df: DataFrame) -> DataFrame:
    """Cast the payment columns of ``df`` from strings to their schema types and add ``bad_column``.

    Invalid values become null. ``bad_column`` names the first invalid column, counting a missing key as
    invalid, and is null for valid rows. Unparseable labels and predictions become null without invalidating
    the row. Other columns pass through and come first.
    """
    names = _payment_columns(df)
    validated = [name for name in names if name not in (KEY, LABEL, PREDICTION)]
    not_null_flags = expr(
        f"array({', '.join(f'`{name}` IS NOT NULL' for name in validated)})"
    )
    parsed = compute_once(
        df,
        {
            **{name: _parse_payment_column(name) for name in names},
            "_given": not_null_flags,
        },
    )
    when_clauses = " ".join(
        f"WHEN _given[{i}] AND `{name}` IS NULL THEN '{name}'"
        for i, name in enumerate(validated)
    )
    bad_column = expr(f"CASE WHEN {KEY} IS NULL THEN '{KEY}' {when_clauses} END")
    return compute_once(parsed, {"bad_column": bad_column}).drop("_given")


def count_validation_failures(
    df: DataFrame, source_col: str = "source_file", row_id_col: str = "row_id"
) -> DataFrame:
    """Count missing and invalid raw values per source and payment column."""
    # One flag per value: null if missing, true if invalid.
    flags = {
        name: when(isnotnull(name), isnull(_parse_payment_column(name)))
        for name in _payment_columns(df)
    }
    return (
        to_long(df, flags, "column_name", "broken", keep=[source_col, row_id_col])
        .groupBy(source_col, "column_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("broken")).alias("n_missing"),
            count_if("broken").alias("n_broken"),
            F.min(when(col("broken"), col(row_id_col))).alias("first_broken_row"),
        )
    )


def _payment_columns(df: DataFrame) -> list[str]:
    return [name for name in PAYMENT_COLUMNS if name in df.columns]


def _parse_payment_column(name: str) -> Column:
    data_type = PAYMENT_SCHEMA[name].dataType
    if isinstance(data_type, StringType):
        return null_if_too_long(name, TEXT_LIMITS.get(name, DEFAULT_TEXT_LIMIT))
    return parse_as(name, data_type)
