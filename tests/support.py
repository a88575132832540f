"""Test data builders and assertion helpers. All personal and card data in the tests is synthetic."""

import io
import json
import math
import os
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwarden.sources.datasets import SCHEMAS
from cardwarden.sources.warehouse import Transaction

BASE_TIMESTAMP = datetime(2024, 7, 15, tzinfo=timezone.utc)


def timestamp_at(**offset):
    return BASE_TIMESTAMP + timedelta(**offset)


def make_dataset_table(name, rows):
    """Build an Arrow table from dicts using the dataset's schema. Missing columns are null."""
    schema = (
        StructType.fromDDL(SCHEMAS[name])
        if isinstance(SCHEMAS[name], str)
        else SCHEMAS[name]
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(make_dataset_table(name, rows))


def append_dataset_file(data_dir, name, rows):
    """Append a Parquet file to a dataset. Streaming queries read the files in the order they were appended."""
    dataset_dir = Path(data_dir) / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(dataset_dir.iterdir()))
    # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
    temp_path = dataset_dir / f".{file_index}.parquet"
    pq.write_table(make_dataset_table(name, rows), temp_path)
    os.utime(temp_path, (BASE_TIMESTAMP.timestamp() + file_index,) * 2)
    temp_path.rename(dataset_dir / f"{file_index}.parquet")


def make_encoded_message(layers=2, **fields):
    text = json.dumps({"columns": list(fields), "data": [list(fields.values())]})
    return encoded(text, layers)


def encoded(text, layers=2):
    for _ in range(layers - 1):
        text = json.dumps(text)
    return text.encode()


def messages(payloads, first_offset=0):
    return [
        {
            "msg_offset": offset,
            "sent_at": timestamp_at(minutes=offset),
            "payload": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def zipped(*files):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file_index, content in enumerate(files):
            archive.writestr(f"{file_index}.csv", content)
    return buffer.getvalue()


def make_archive_rows(*contents):
    return [
        dict(archive_id=i, file_name="a.zip", zip_bytes=content)
        for i, content in enumerate(contents)
    ]


def make_upload_rows(*texts, first_id=0):
    run_metadata = {
        "object_key": "in/a.csv",
        "execution_date": timestamp_at(seconds=1.9),
        "dag_id": "daily",
        "task_id": "copy",
    }
    return [
        {"upload_id": upload_id, "csv_text": text, **run_metadata}
        for upload_id, text in enumerate(texts, first_id)
    ]


def collect_rows(result):
    """Collect a result as a list of dicts, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def collect_as_map(result, key_column, value_column):
    return {row[key_column]: row[value_column] for row in collect_rows(result)}


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.sql(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two results contain the same rows, ignoring order and floating-point rounding error."""

    def collect_sorted(result):
        def sort_key(row):
            values = [
                value.timestamp() if isinstance(value, datetime) else value
                for _, value in sorted(row.items())
            ]
            non_float_values = [
                value
                for value, (_, raw) in zip(values, sorted(row.items()))
                if not isinstance(raw, float)
            ]
            return repr(non_float_values), repr(values)

        return sorted(collect_rows(result), key=sort_key)

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(a) and math.isnan(b)
            )
        return type(a) is type(b) and a == b

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(table):
    """Inject a failure into the enclosed job right after it writes its rows for ``table``."""
    original_append = Transaction.append

    def append_then_fail(transaction, name, rows, **options):
        result = original_append(transaction, name, rows, **options)
        if name == table:
            raise RuntimeError("stopped by the test")
        return result

    with patch.object(Transaction, "append", append_then_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
