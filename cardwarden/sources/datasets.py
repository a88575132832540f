"""Readers for the Parquet input datasets, each stored as ``<base_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from cardwarden.schema import (
    FOREST_NODE_SCHEMA,
    HISTORY_FILE_COLUMNS,
    PAYMENT_SCHEMA,
    RUN_LOG_SCHEMA,
)
from cardwarden.sources.files import Files

_UPLOAD_SCHEMA = "upload_id bigint, object_key string, execution_date timestamp, dag_id string, task_id string, csv_text string"
SCHEMAS = {
    "payments": PAYMENT_SCHEMA,
    "payment_predictions": PAYMENT_SCHEMA,
    "payment_messages": "msg_offset bigint, sent_at timestamp, payload binary",
    "payment_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "staged_payments": ", ".join(
        [
            "row_id bigint",
            "source_file string",
            *(f"`{name}` string" for name in HISTORY_FILE_COLUMNS),
        ]
    ),
    "csv_uploads": _UPLOAD_SCHEMA,
    "feed_uploads": f"{_UPLOAD_SCHEMA}, feed string",
    "scored_payments": (
        "score_id bigint, model_run_id string, scored_at timestamp, trans_num string, cc_num bigint, "
        "amount decimal(10,2), is_fraud boolean, predict boolean, probability double"
    ),
    "forest_nodes": FOREST_NODE_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_CHEAP_SHUFFLE_BYTES = 8 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024


def dataset_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_dataset(
    spark: SparkSession, base_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a dataset with its declared schema. If ``spread`` is set, apply ``repartition_if_needed``."""
    path = dataset_path(base_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_if_needed(df, path) if spread else df


def stream_dataset(
    spark: SparkSession,
    base_dir: str,
    name: str,
    *,
    spread: bool = False,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a dataset as a stream that processes new files in arrival order.

    If neither limit is set, a micro-batch reads all available files. Messages must arrive in ``msg_offset``
    order: when two messages for the same payment fall in different batches, the first to arrive is kept.
    """
    path = dataset_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    df = reader.parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet}}")
    return repartition_if_needed(df, path) if spread else df


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source at ``path`` has too few row groups to utilize the cluster.

    Use this before work that costs far more per row than a shuffle, such as parsing. Large datasets are unchanged.
    """
    spark = df.sparkSession
    size_bytes = Files(spark, path).size(path)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= parallelism * _ROW_GROUP_BYTES:
        return df
    if size_bytes > _CHEAP_SHUFFLE_BYTES:
        # Counting non-empty partitions reads only the Parquet footers.
        scan = spark.read.schema(df.schema).parquet(path)
        if 2 * scan.select(spark_partition_id()).distinct().count() > num_partitions:
            return df
    return df.repartition(num_partitions, df.columns[0])
