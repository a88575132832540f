"""Infer CSV column types from all values. Values with leading zeros, such as ZIP codes, are treated as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    format_string,
    length,
    posexplode,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType

from cardwarden.functions.parsing import (
    EXPONENT,
    MANTISSA,
    fits_double,
    parse_date,
    parse_timestamp,
)
from cardwarden.sources.csv_blocks import split_records

MAX_COLUMNS = 2_000

# Each value has a bitmask of compatible types; a column gets the first type whose bit is set for all its values.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}
_DECIMAL_DIGITS = 38


def infer_types_per_file(blocks: DataFrame, file_id_column: str) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its non-null and missing values."""
    return (
        _explode_fields(blocks, file_id_column)
        .groupBy(file_id_column, "column_no", "column_name")
        .agg(
            _narrowest_type().alias("inferred_type"),
            count("mask").alias("n_values"),
            (count_if(~col("surplus")) - count("mask")).alias("n_missing"),
        )
    )


def infer_merged_schema(
    blocks: DataFrame, max_columns: int = MAX_COLUMNS, null_token: str = ""
) -> dict[str, DataType]:
    """Infer a lossless type for each column across all files, ordered by earliest header position.

    Numbers that would lose precision as doubles fall back to decimal, then string. Exceeding ``max_columns`` raises
    an error, since it suggests headerless files whose first records are being read as column names.
    """
    base_type = _narrowest_type()
    value = col("value")
    is_number = col("mask").bitwiseAND(_TYPE_BITS["double"]) != 0
    is_string = col("mask") == 0

    def max_digits(pattern: str) -> Column:
        return F.max(when(is_number, length(regexp_extract(value, pattern, 1))))

    def all_values_parse(parsed: Column) -> Column:
        return count(when(is_string, parsed)) == count("mask")

    scale = max_digits(r"\.([0-9]+)")
    has_exponent = bool_or(is_number & value.rlike("[eE]"))
    fits_decimal = ~has_exponent & (
        max_digits(r"^[+-]?([0-9]*)") + scale <= _DECIMAL_DIGITS
    )
    data_type = (
        when(base_type.isin("bigint", "boolean"), base_type)
        .when(
            (base_type == "double") & bool_and(when(is_number, fits_double("value"))),
            "double",
        )
        .when(
            (base_type == "double") & fits_decimal,
            format_string(f"decimal({_DECIMAL_DIGITS},%d)", scale),
        )
        .when((base_type == "string") & all_values_parse(parse_date("value")), "date")
        .when(
            (base_type == "string") & all_values_parse(parse_timestamp("value")),
            "timestamp",
        )
        .otherwise("string")
    )
    cells_by_column = _explode_fields(blocks, null_token=null_token).groupBy(
        "column_name"
    )
    schema_rows = cells_by_column.agg(F.min("column_no"), data_type).take(
        max_columns + 1
    )
    if len(schema_rows) > max_columns:
        raise ValueError(
            f"The files have over max_columns={max_columns} header names; do they all have a header?"
        )
    return {
        name: DataType.fromDDL(ddl)
        for name, _, ddl in sorted(schema_rows, key=lambda row: (row[1], row[0]))
    }


def _explode_fields(
    blocks: DataFrame, *passthrough_columns: str, null_token: str = ""
) -> DataFrame:
    """Explode blocks into one row per record and column, with each value's type bitmask."""
    records = split_records(blocks).withColumn(
        "fields", expr("if(NOT surplus, fields, array())")
    )
    cells = records.select(
        *passthrough_columns, "surplus", posexplode(arrays_zip("header", "fields"))
    )
    value_sql = "trim(col.fields)"
    return cells.withColumn(
        "filled", ~col("col.fields").isin("", null_token)
    ).selectExpr(
        *passthrough_columns,
        "surplus",
        "pos + 1 AS column_no",
        "col.header AS column_name",
        f"{value_sql} AS value",
        rf"""CASE WHEN filled IS NOT TRUE THEN NULL
                  WHEN {value_sql} RLIKE r'^(?!0[0-9]){MANTISSA}(?:{EXPONENT})?\z'
                  THEN {_TYPE_BITS["double"]} + if(
                      {value_sql} RLIKE r'^[+-]?[0-9]++\z' AND try_cast({value_sql} AS bigint) IS NOT NULL,
                      {_TYPE_BITS["bigint"]}, 0)
                  WHEN {value_sql} RLIKE r'^(?i:true|false)\z' THEN {_TYPE_BITS["boolean"]}
                  ELSE 0 END AS mask""",
    )


def _narrowest_type() -> Column:
    when_clauses = " ".join(
        f"WHEN bit_and(mask) & {bit} != 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return expr(
        f"CASE WHEN count(mask) = 0 THEN 'empty' {when_clauses} ELSE 'string' END"
    )
