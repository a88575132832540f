"""Streaming jobs that ingest and publish payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardwarden.operators.keys import INSERTED, INVALID, classify_inserts
from cardwarden.operators.messages import OK, validate_messages, encode_payment
from cardwarden.operators.uploads import uploaded_payments
from cardwarden.plans.uploads import build_payment_appends
from cardwarden.runtime import materialize
from cardwarden.schema import PAYMENT_SCHEMA, SCORING_TABLE
from cardwarden.sources.topic import Sink, arrival_order
from cardwarden.sources.warehouse import Transaction, Warehouse
from cardwarden.streaming.sinks import start_stream, trigger

MESSAGE_REJECTS = "message_rejects"
INGEST_LEDGER = "ingest_ledger"

_REJECT_SCHEMA = "msg_offset bigint, sent_at timestamp, reason string, bad_column string, trans_num string, payload binary"
_LEDGER_SCHEMA = (
    "first_offset bigint, last_offset bigint, n_inserted bigint, n_refused bigint"
)


def publish_payments(
    payments: DataFrame,
    sink: Sink,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery | None:
    """Write one unkeyed message per payment. Batch input is written immediately; a stream needs a ``checkpoint``."""
    messages = payments.select(encode_payment().alias("value"))
    if not messages.isStreaming:
        messages.write.format(sink.format).options(**sink.options).mode("append").save()
        return None
    if checkpoint is None:
        raise ValueError("Publishing a stream needs a checkpoint folder to resume from")
    writer = messages.writeStream.format(sink.format).options(
        **sink.options, checkpointLocation=checkpoint
    )
    return writer.trigger(**trigger(interval)).start()


def ingest_payment_stream(
    warehouse: Warehouse,
    messages: DataFrame,
    table: str = SCORING_TABLE,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert each new, valid payment into the scoring table as pending, and quarantine all other messages.

    The table's keys are the only deduplication state, so late messages are accepted and keys never expire.
    They are scanned against the batch's keys without being shuffled. For each payment, the first valid message
    in ``arrival_order`` is kept, provided that batches follow that order. Batch counts go to ``ingest_ledger``.
    """
    with warehouse.transaction() as setup_txn:
        setup_txn.ensure_table(table, PAYMENT_SCHEMA)
        setup_txn.ensure_table(MESSAGE_REJECTS, StructType.fromDDL(_REJECT_SCHEMA))
        setup_txn.ensure_table(INGEST_LEDGER, StructType.fromDDL(_LEDGER_SCHEMA))

    def ingest_batch(txn: Transaction, batch: DataFrame) -> None:
        classified = classify_inserts(
            materialize(batch), arrival_order(messages), txn.read(table)
        )
        accepted, rejected = split_rejects(classified)
        counts = classified.agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(col("outcome") == INSERTED).alias("n_inserted"),
            count_if(col("outcome") != INSERTED).alias("n_refused"),
        )
        txn.append_all(
            {table: accepted, MESSAGE_REJECTS: rejected, INGEST_LEDGER: counts},
            exclusive=table,
        )

    return start_stream(
        warehouse,
        f"ingest_{table}",
        validate_messages(messages),
        ingest_batch,
        interval,
    )


def split_rejects(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accepted and rejected messages. Rejects get a ``reason``: their status, ``invalid`` or ``duplicate``."""
    has_record = col("status") == OK
    outcome = col("outcome")
    rejected = classified.filter(outcome != INSERTED).withColumns(
        {
            "reason": when(~has_record, col("status"))
            .when(outcome == INVALID, INVALID)
            .otherwise("duplicate"),
            "bad_column": when(has_record, col("bad_column")),
        }
    )
    return classified.filter(outcome == INSERTED), rejected


def load_upload_stream(
    warehouse: Warehouse, uploads: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Load each incoming payment file atomically and exactly once, along with its rejects and ledger entries."""
    records = uploaded_payments(uploads)
    with warehouse.transaction() as setup_txn:
        for name, df in build_payment_appends(records, table).items():
            setup_txn.ensure_table(name, df.schema)

    def load_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append_all(build_payment_appends(materialize(batch), table))

    return start_stream(warehouse, f"load_{table}", records, load_batch, interval)
