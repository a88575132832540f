"""Lineage, payment parsing and column type inference for uploaded CSV files.

An upload is a row with ``upload_id``, ``object_key``, ``csv_text`` and the metadata of the run that loads it.
Instead of ``csv_text``, its content may be supplied as one row per block, as it is for files read from disk.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from cardwarden.functions.measures import sum_amount_if
from cardwarden.functions.times import format_run_time
from cardwarden.operators.conform import conform_payments
from cardwarden.schema import PAYMENT_COLUMNS
from cardwarden.sources.csv_blocks import split_into_blocks, parse_records_by_header
from cardwarden.sources.csv_types import infer_types_per_file

LINEAGE_COLUMNS = ("execution_date", "dag_id", "task_id")


def add_lineage(
    df: DataFrame, execution_date: Column, dag_id: Column | str, task_id: Column | str
) -> DataFrame:
    """Add a run's execution date, DAG ID and task ID, replacing existing columns with the same names."""
    return df.withColumns(
        {
            "execution_date": format_run_time(execution_date),
            "dag_id": lit(dag_id),
            "task_id": lit(task_id),
        }
    )


def split_uploads_into_blocks(uploads: DataFrame) -> DataFrame:
    """Return the CSV blocks of each upload, with lineage columns."""
    with_lineage_df = add_lineage(uploads, *map(col, LINEAGE_COLUMNS))
    return (
        split_into_blocks(with_lineage_df)
        if "csv_text" in uploads.columns
        else with_lineage_df
    )


def uploaded_payments(uploads: DataFrame) -> DataFrame:
    """Parse uploads into typed payment records. An upload with no records yields a row with a null ``record_no``."""
    return conform_payments(
        parse_records_by_header(
            split_uploads_into_blocks(uploads), {name: name for name in PAYMENT_COLUMNS}
        )
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a typed record, or null if it is not rejected."""
    return when(col("surplus"), "surplus").when(
        ~col("surplus") & isnotnull("bad_column"), "invalid"
    )


def is_accepted() -> Column:
    """Return a predicate that excludes rejected records and the placeholder rows of empty uploads."""
    return isnotnull("record_no") & rejection_reason().isNull()


def build_upload_ledger(records: DataFrame) -> DataFrame:
    """Count inserted and rejected rows per upload. For payments, also sum the inserted amount."""
    agg_exprs = [
        count_if(is_accepted()).alias("rows_inserted"),
        count(rejection_reason()).alias("rows_refused"),
    ]
    if dict(records.dtypes).get("amount", "").startswith("decimal"):
        agg_exprs.append(sum_amount_if(is_accepted()).alias("inserted_amount"))
    return records.groupBy("upload_id", "object_key", "execution_date").agg(*agg_exprs)


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, with a value count, for each upload and header field."""
    return infer_types_per_file(
        split_into_blocks(uploads.select("upload_id", "csv_text")), "upload_id"
    )
