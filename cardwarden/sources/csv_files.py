"""Read and write CSV files on a file system or object store."""

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    raise_error,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cardwarden.functions.parsing import parse_lossless
from cardwarden.operators.columns import compute_once
from cardwarden.operators.joins import join_lookup
from cardwarden.runtime import register_pickle_by_value, stored
from cardwarden.sources.csv_blocks import (
    RECORD_PATTERN,
    RECORDS_PER_BLOCK,
    header_names,
    parse_records_by_header,
)
from cardwarden.sources.csv_types import MAX_COLUMNS, infer_merged_schema

register_pickle_by_value(__name__)

# Spark's CSV reader can't split files with multiline fields, so keep each exported file small enough for one task.
_ROWS_PER_FILE = 500_000
# Spark reads any field equal to nullValue as null, so exports are read with a sentinel that won't occur in the data.
_NO_NULL_MARKER = "\uffff" * 256
_EXPORT_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CHUNK_KEY = ["path", "split", "chunk_no"]


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_token: str = "",
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Read CSV files using each file's own header, inferring lossless types unless a schema is given.

    Empty fields, fields equal to ``null_token`` and missing columns are null; an empty header name becomes
    ``unnamed``. The read fails if a record has extra fields, or if a header or value doesn't match ``schema``.
    """
    blocks = read_csv_blocks(spark, path)
    if schema is None:
        blocks = stored(blocks)
        column_types = infer_merged_schema(blocks, max_columns, null_token)
    else:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        column_types = {field.name: field.dataType for field in fields}
        missing_columns = array_except(lit(list(column_types)), header_names())
        error_message = format_string(
            "The header of %s lacks %s", "path", array_join(missing_columns, ", ")
        )
        blocks = blocks.filter(
            when(array_size(missing_columns) > 0, raise_error(error_message)).otherwise(
                True
            )
        )

    alias_to_header = {f"text_{index}": name for index, name in enumerate(column_types)}
    records = parse_records_by_header(blocks, alias_to_header).withColumns(
        {alias: nullif(alias, lit(null_token)) for alias in alias_to_header}
    )
    typed_columns = {
        f"typed_{alias}": parse_lossless(alias, column_types[name])
        for alias, name in alias_to_header.items()
    }
    parse_errors = (
        when(isnotnull(alias) & isnull(f"typed_{alias}"), f"column {name}")
        for alias, name in alias_to_header.items()
    )
    error_reason = coalesce(when(col("surplus"), "its header"), *parse_errors)
    error_message = format_string(
        "Record %d of %s doesn't fit %s", "record_no", "path", error_reason
    )
    return (
        compute_once(records.filter(isnotnull("record_no")), typed_columns)
        .filter(
            when(error_reason.isNotNull(), raise_error(error_message)).otherwise(True)
        )
        .select(
            *(
                col(f"typed_{alias}").alias(name or "unnamed")
                for alias, name in alias_to_header.items()
            )
        )
    )


def read_csv_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size in parallel as blocks (see ``csv_blocks``) with a ``path`` column.

    A task can't know whether its lines start inside a quoted field, so it counts each chunk's records for both
    cases. A sequential pass then resolves the quote state, and a chunk that starts mid-record is merged into
    the previous one.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "validate_utf8(value) AS line",
    )
    key_schema = "path string, split long, chunk_no long"
    chunks = stored(
        lines.mapInArrow(
            _build_line_chunks,
            f"{key_schema}, text string, starts array<long>, ends_inside array<boolean>",
        )
    )
    record_numbers = (
        chunks.drop("text")
        .groupBy("path")
        .applyInArrow(_number_records, f"{key_schema}, first_record_no long")
    )
    block_text = array_join(
        sort_array(collect_list(struct("split", "chunk_no", "text")))["text"], ""
    )
    blocks = (
        join_lookup(chunks, record_numbers, _CHUNK_KEY, "chunk_no", "inner")
        .groupBy("path", "first_record_no")
        .agg(regexp_extract_all(block_text, lit(RECORD_PATTERN), 0).alias("records"))
    )
    headers = blocks.filter("first_record_no = 0").selectExpr(
        "path", "get(records, 0) AS header"
    )
    return blocks.join(stored(headers), "path").selectExpr(
        "path",
        "header",
        "greatest(first_record_no, 1) AS first_record_no",
        "slice(records, if(first_record_no = 0, 2, 1), array_size(records)) AS records",
    )


def read_csv_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as uploads that are already split into blocks."""
    return read_csv_blocks(spark, path).selectExpr(
        "path AS upload_id", "path AS object_key", "* EXCEPT (path)"
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Nulls become empty fields, and empty strings quoted empty fields."""
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_EXPORT_DIALECT,
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv``, preserving every value exactly."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        nullValue=_NO_NULL_MARKER,
        mode="FAILFAST",
        **_EXPORT_DIALECT,
    )


def _build_line_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group consecutive lines into chunks.

    ``starts`` counts the records that begin in a chunk, and ``ends_inside`` flags an open quote at its end.
    Both are pairs, assuming that the chunk begins outside and inside a quoted field, respectively.
    """
    lines = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False) for column in batch.columns))
    )
    for (path, split), rows in itertools.groupby(lines, key=lambda row: row[:2]):
        for chunk_no, chunk in enumerate(itertools.batched(rows, RECORDS_PER_BLOCK)):
            text = "".join(f"{line}\n" for *_, line in chunk)
            records_if_unquoted, records_if_quoted = (
                re.findall(RECORD_PATTERN, prefix + text) for prefix in ("", '"')
            )
            record_counts = [len(records_if_unquoted), len(records_if_quoted) - 1]
            ends_in_quotes = [
                bool(records) and records[-1].endswith("\n")
                for records in (records_if_unquoted, records_if_quoted)
            ]
            row = dict(
                path=path,
                split=split,
                chunk_no=chunk_no,
                text=text,
                starts=record_counts,
                ends_inside=ends_in_quotes,
            )
            yield pa.RecordBatch.from_pylist([row])


def _number_records(chunks: pa.Table) -> pa.Table:
    """Assign each chunk of a file the ``first_record_no`` of its block. The header is record 0."""
    chunks = chunks.sort_by([("split", "ascending"), ("chunk_no", "ascending")])
    block_starts = []
    total_records = 0
    in_quotes = False
    for record_counts, ends_in_quotes in zip(
        chunks["starts"].to_pylist(), chunks["ends_inside"].to_pylist()
    ):
        block_starts.append(
            block_starts[-1]
            if block_starts and (in_quotes or not record_counts[0])
            else total_records
        )
        total_records = total_records + record_counts[in_quotes]
        in_quotes = ends_in_quotes[in_quotes]
    return chunks.select(_CHUNK_KEY).append_column(
        "first_record_no", pa.array(block_starts, pa.int64())
    )
