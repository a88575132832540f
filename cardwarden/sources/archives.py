"""Readers for ZIP archives that each contain one CSV file.

Spark has no ZIP codec, and a deflate stream is not splittable. Python tasks therefore only decompress each
archive in chunks and emit its records in blocks; parsing is then distributed across the cluster.
"""

import io
import itertools
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnotnull
from pyspark.sql.types import StringType

from cardwarden.runtime import register_pickle_by_value
from cardwarden.schema import HISTORY_FILE_COLUMNS
from cardwarden.sources.csv_blocks import (
    RAW_COLUMNS,
    RECORD_PATTERN,
    RECORDS_PER_BLOCK,
    parse_records_by_header,
)

register_pickle_by_value(__name__)

_CHUNK_CHARS = 1 << 20
_MAX_CACHED_CHUNKS = 32
# Exceptions raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported archives.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_archive_files(
    spark: SparkSession, path: str, max_inline_bytes: int = 256 << 20
) -> DataFrame:
    """Read the ZIP files at ``path`` as ``archive_id`` (the file URI, used as the sort key) and ``zip_bytes``.

    ``zip_bytes`` is null for files larger than ``max_inline_bytes``. These are streamed through PyArrow's file
    systems during decompression instead, so there is no file size limit.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("archive_id", col("_metadata.file_path"))
    )
    fits_inline = col("length") <= max_inline_bytes
    inline_files = files.filter(fits_inline).select(
        "archive_id", col("content").alias("zip_bytes")
    )
    return inline_files.unionByName(
        files.filter(~fits_inline).select("archive_id"), allowMissingColumns=True
    )


def scan_archives(
    archives: DataFrame, columns: Sequence[str] = HISTORY_FILE_COLUMNS
) -> DataFrame:
    """Parse all archives into string ``columns``, plus ``archive_id``, ``record_no`` and ``surplus``.

    An archive with no records produces one row with a null ``record_no``; if it is unreadable, ``fault``
    holds the reason. The column with an empty header name is read as ``row_index``.
    """
    id_type = archives.schema["archive_id"].dataType.simpleString()
    blocks = archives.select("archive_id", "zip_bytes").mapInArrow(
        _extract_archives,
        f"archive_id {id_type}, fault string, header string, first_record_no bigint, records array<string>",
    )
    return parse_records_by_header(
        blocks, {name: name for name in columns}, unnamed="row_index"
    )


def scan_zipped_csv(
    archives: DataFrame, columns: Sequence[str] = HISTORY_FILE_COLUMNS
) -> DataFrame:
    """Return the records from all readable archives, with values unchanged."""
    return (
        scan_archives(archives, columns)
        .filter(isnotnull("record_no"))
        .drop("fault", *RAW_COLUMNS)
    )


def find_unreadable_archives(archives: DataFrame) -> DataFrame:
    """Return the archives that a scan would skip, with the reason in ``fault``, without parsing any records."""
    error_reason = arrow_udf(_detect_archive_faults, StringType()).asNondeterministic()(
        "archive_id", "zip_bytes"
    )
    return (
        archives.withColumn("fault", error_reason)
        .filter(isnotnull("fault"))
        .drop("zip_bytes")
    )


def _detect_archive_faults(archive_ids: pa.Array, contents: pa.Array) -> pa.Array:
    return pa.array(
        [
            _validate_archive(stream)[0]
            for _, stream in _open_archives(archive_ids, contents)
        ],
        pa.string(),
    )


def _open_archives(
    archive_ids: pa.Array, contents: pa.Array
) -> Iterator[tuple[pa.Scalar, BinaryIO]]:
    for archive_id, content in zip(archive_ids, contents):
        if content.is_valid or not isinstance(uri := archive_id.as_py(), str):
            yield archive_id, io.BytesIO(content.as_py())
            continue
        fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        with fs.open_input_file(path) as stream:
            yield archive_id, stream


def _extract_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_id, stream in _open_archives(*batch.columns):
            error_reason, chunks = _validate_archive(stream)
            lines = _lines(chunks)
            header = next(lines, None)
            for first_record_no in itertools.count(1, RECORDS_PER_BLOCK):
                records = list(itertools.islice(lines, RECORDS_PER_BLOCK))
                if not records and first_record_no > 1:
                    break
                yield pa.record_batch(
                    {
                        "archive_id": pa.array([archive_id]),
                        "fault": pa.array([error_reason], pa.string()),
                        "header": pa.array([header], pa.string()),
                        "first_record_no": pa.array([first_record_no], pa.int64()),
                        "records": pa.array([records], pa.list_(pa.string())),
                    }
                )


def _validate_archive(stream: BinaryIO) -> tuple[str | None, Iterable[str]]:
    """Return ``(None, text_chunks)`` for a readable archive, or ``(error_reason, ())`` otherwise.

    Verifying the checksum requires full decompression. Only text too large to cache is decompressed twice.
    """
    try:
        with zipfile.ZipFile(stream) as archive:
            if len(_list_file_members(archive)) != 1:
                return "not_one_file", ()
        chunks = _read_text_chunks(stream)
        cached_chunks = list(itertools.islice(chunks, _MAX_CACHED_CHUNKS))
        return None, (
            _read_text_chunks(stream) if sum(map(len, chunks)) else cached_chunks
        )
    except UnicodeDecodeError:
        return "not_utf8", ()
    except _ARCHIVE_READ_ERRORS as error:
        # A storage I/O error doesn't mean the archive is corrupt; re-raise so that the task is retried.
        if isinstance(error, OSError) and not isinstance(stream, io.BytesIO):
            raise
        return "damaged_archive", ()


def _read_text_chunks(stream: BinaryIO) -> Iterator[str]:
    with zipfile.ZipFile(stream) as archive, archive.open(
        _list_file_members(archive)[0]
    ) as member:
        reader = io.TextIOWrapper(member, "utf-8-sig", newline="\n")
        while chunk := reader.read(_CHUNK_CHARS):
            yield chunk


def _lines(chunks: Iterable[str]) -> Iterator[str]:
    """Yield the header and each record as unparsed strings."""
    buffer, scanned_chars = "", 0
    for chunk in chunks:
        buffer += chunk
        # When a record spans many chunks, rescan the buffer only after it has doubled in size.
        if len(buffer) >= 2 * scanned_chars:
            matches = list(re.finditer(RECORD_PATTERN, buffer))
            # The last record may continue in the next chunk.
            buffer = buffer[matches.pop().start() :] if matches else ""
            scanned_chars = len(buffer)
            yield from (match[0] for match in matches)
    yield from re.findall(RECORD_PATTERN, buffer)


def _list_file_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [member for member in archive.infolist() if not member.is_dir()]
