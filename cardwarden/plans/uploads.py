"""Jobs that append uploaded CSV files to a table, adding run lineage to every row.

For a table ``t``, they also maintain ``t_rejects`` (raw text and reason for each rejected record) and
``t_ledger`` (one row per upload). All three are updated atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.types import DataType, StructField, StructType

from cardwarden.functions.parsing import parse_lossless, quoted
from cardwarden.operators.columns import compute_once
from cardwarden.operators.uploads import (
    LINEAGE_COLUMNS,
    is_accepted,
    rejection_reason,
    split_uploads_into_blocks,
    build_upload_ledger,
    uploaded_payments,
)
from cardwarden.runtime import stored
from cardwarden.schema import PAYMENT_COLUMNS
from cardwarden.sources.csv_blocks import RAW_COLUMNS, parse_records_by_header
from cardwarden.sources.csv_types import MAX_COLUMNS, infer_merged_schema
from cardwarden.sources.warehouse import Warehouse

_METADATA_COLUMNS = ("upload_id", "record_no", *LINEAGE_COLUMNS)


def load_csv_with_lineage(
    warehouse: Warehouse, uploads: DataFrame, table: str
) -> DataFrame:
    """Append payment files to a table without enforcing a unique key. Return their ledger rows."""
    return _write(
        warehouse,
        build_payment_appends(stored(uploaded_payments(uploads)), table),
        table,
    )


def load_any_csv(
    warehouse: Warehouse, uploads: DataFrame, table: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Append files with any schema to a table, matching columns by name. Return their ledger rows.

    New columns are added with a type that holds all their values losslessly. Existing columns keep their type,
    and records that cannot be cast to it losslessly are rejected. Headers that differ only in case become
    separate columns, disambiguated by trailing underscores. For ``max_columns``, see ``infer_merged_schema``.
    """
    blocks_df = split_uploads_into_blocks(uploads)
    table_schema = (
        warehouse.read(table).schema if warehouse.has_table(table) else StructType()
    )
    columns = _target_columns(infer_merged_schema(blocks_df, max_columns), table_schema)
    headers_by_alias = {f"text_{index}": header for index, header in enumerate(columns)}
    fields = dict(zip(headers_by_alias, columns.values()))

    parse_exprs = {
        f"typed_{alias}": parse_lossless(alias, field.dataType)
        for alias, field in fields.items()
    }
    parse_errors = (
        when(isnotnull(alias) & isnull(f"typed_{alias}"), field.name)
        for alias, field in fields.items()
    )
    records_df = compute_once(
        parse_records_by_header(blocks_df, headers_by_alias), parse_exprs
    )
    records_df = records_df.withColumn(
        "bad_column", coalesce(*parse_errors, lit(None).cast("string"))
    ).drop(*headers_by_alias)
    select_exprs = [
        f"typed_{alias} AS {quoted(field.name)}" for alias, field in fields.items()
    ]
    return _write(
        warehouse, _build_appends(stored(records_df), select_exprs, table), table
    )


def build_payment_appends(records: DataFrame, table: str) -> dict[str, DataFrame]:
    """Build the rows to append to the target, rejects and ledger tables from ``uploaded_payments`` output."""
    return _build_appends(records, list(map(quoted, PAYMENT_COLUMNS)), table)


def ledger_table_name(table: str) -> str:
    return f"{table}_ledger"


def _build_appends(
    records: DataFrame, select_exprs: list[str], table: str
) -> dict[str, DataFrame]:
    bad_column = when(~col("surplus"), col("bad_column")).alias("bad_column")
    validation_df = records.select(
        *_METADATA_COLUMNS, rejection_reason().alias("reason"), bad_column, *RAW_COLUMNS
    )
    return {
        table: records.filter(is_accepted()).selectExpr(
            "upload_id", "record_no", *select_exprs, *LINEAGE_COLUMNS
        ),
        f"{table}_rejects": validation_df.filter(isnotnull("reason")),
        ledger_table_name(table): build_upload_ledger(records),
    }


def _write(
    warehouse: Warehouse, appends: dict[str, DataFrame], table: str
) -> DataFrame:
    with warehouse.transaction() as txn:
        for name, df in appends.items():
            txn.ensure_table(name, df.schema)
        return txn.append_all(appends)[ledger_table_name(table)]


def _target_columns(
    inferred_schema: dict[str, DataType], table_schema: StructType
) -> dict[str, StructField]:
    """Map each header to its target column, skipping headers that match a metadata column name."""
    existing_fields = {field.name.lower(): field for field in table_schema}
    columns, used_names = {}, set(_METADATA_COLUMNS)
    for header, inferred_type in inferred_schema.items():
        if header in _METADATA_COLUMNS:
            continue
        name = header or "unnamed"
        while name.lower() in used_names or (
            name.lower() in existing_fields
            and existing_fields[name.lower()].name != name
        ):
            name += "_"
        used_names.add(name.lower())
        columns[header] = existing_fields.get(
            name.lower(), StructField(name, inferred_type)
        )
    return columns
