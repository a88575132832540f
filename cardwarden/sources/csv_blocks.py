"""Parse CSV files stored in a DataFrame column, using each file's own header.

Spark's CSV reader applies one header to all files and can't split a file with multiline fields.
This module first splits each file into *blocks* of complete records, which is cheap, and shuffles the blocks
before parsing, so a large file is parsed in parallel. A block is a row with ``header``,
``first_record_no`` and ``records``, plus any file metadata columns.

CSV dialect: comma-delimited; LF or CRLF; double-quoted fields may contain commas, line breaks and doubled quotes;
backslashes are literal; a byte order mark and blank lines are skipped.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    substr,
    transform,
    when,
)

from cardwarden.operators.columns import compute_once

RECORDS_PER_BLOCK = 1_000
# The original, unparsed header line and record text.
RAW_COLUMNS = ("raw_header", "raw_record")

_QUOTED_CONTENT_PATTERN = r'(?>[^"]*)(?:""[^"]*)*+'
# A quote opens a quoted section only at the start of a field. The regex is valid in both Java and Python.
RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?|"|\r(?!\n))++'
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*)'


def split_into_blocks(files: DataFrame, text_column: str = "csv_text") -> DataFrame:
    """Split each file's ``text_column`` into blocks. A file with no records produces one empty block."""
    content = when(
        col(text_column).startswith("\ufeff"), substr(text_column, lit(2))
    ).otherwise(col(text_column))
    lines = compute_once(
        files, {"_lines": regexp_extract_all(content, lit(RECORD_PATTERN), 0)}
    )
    return lines.selectExpr(
        *(name for name in files.columns if name != text_column),
        "get(_lines, 0) AS header",
        f"""inline(transform(
            sequence(1, greatest(array_size(_lines) - 1, 1), {RECORDS_PER_BLOCK}),
            n -> struct(bigint(n) AS first_record_no, slice(_lines, n + 1, {RECORDS_PER_BLOCK}) AS records)))""",
    )


def split_records(
    blocks: DataFrame, block_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Explode blocks into one row per record.

    Rows have ``header`` and ``fields`` arrays, a 1-based ``record_no``, ``surplus`` and ``RAW_COLUMNS``.
    ``surplus`` flags a record with more fields than its header. A file with no records produces one row with a
    null ``record_no``. ``block_columns`` adds columns that are computed once per block rather than per record.
    """
    metadata_columns = [
        name
        for name in blocks.columns
        if name not in ("header", "first_record_no", "records")
    ]
    repartitioned = blocks.repartition(*metadata_columns, "first_record_no")
    with_header = compute_once(
        repartitioned, {"header": header_names(), "raw_header": col("header")}
    )
    with_header = with_header.withColumns(dict(block_columns or {}))
    records = with_header.select(
        "*", posexplode_outer("records").alias("_offset", "raw_record")
    )
    return (
        compute_once(records, {"fields": _parse_fields("raw_record")})
        .withColumns(
            {
                "record_no": col("first_record_no") + col("_offset"),
                "surplus": array_size("fields") > array_size("header"),
            }
        )
        .drop("first_record_no", "records", "_offset")
    )


def parse_records_by_header(
    blocks: DataFrame, column_to_header: Mapping[str, str], unnamed: str = ""
) -> DataFrame:
    """Explode blocks like ``split_records``, with one string column per entry in ``column_to_header``.

    Empty header names are replaced by ``unnamed``, and duplicate names resolve to the first occurrence. Empty and
    missing fields are null. If a record has extra fields, all are null because they can't be aligned to the header.
    """
    normalized_header = transform(
        "header", lambda name: when(name == "", unnamed).otherwise(name)
    )
    requested_names = lit(list(column_to_header.values())).cast("array<string>")
    positions = transform(
        requested_names, lambda name: array_position(normalized_header, name)
    )
    records = split_records(blocks, {"_positions": positions.cast("array<int>")})
    return records.selectExpr(
        *(
            name
            for name in records.columns
            if name not in ("header", "fields", "_positions")
        ),
        *(
            f"nullif(get(if(surplus, NULL, fields), _positions[{index}] - 1), '') AS `{name}`"
            for index, name in enumerate(column_to_header)
        ),
    )


def header_names() -> Column:
    """Parse a block's ``header`` into an array of column names."""
    return _parse_fields("header")


def _parse_fields(line_column: str) -> Column:
    return expr(f"""
        transform(
            regexp_extract_all(concat(',', {line_column}), r'{_FIELD_PATTERN}', 1),
            field -> if(startswith(field, '"'),
                        replace(regexp_replace(field, r'^"({_QUOTED_CONTENT_PATTERN})"?', '$1'), r'""', '"'),
                        field))""")
