"""Exactly-once delivery of streams into warehouse tables.

Every job in this package accepts a trigger ``interval`` such as ``"1 minute"`` and then runs until stopped.
Without one, it processes all available data and terminates. On restart, it resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from cardwarden.operators.keys import first_per_key
from cardwarden.sources.warehouse import Transaction, Warehouse

_REVISION = "revision"


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies ``process_batch`` once per micro-batch, even if Spark replays the batch.

    The batch ID is committed in the same transaction as the batch's writes.
    """
    checkpoint = f"{warehouse.root}/streams/{name}"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = warehouse.files.read_json(f"{checkpoint}/metadata")["id"]
        with warehouse.transaction() as txn:
            if txn.claim_batch(stream_id, batch_id):
                process_batch(txn, batch)
            else:
                # A stateful query saves its state only when the batch is computed.
                batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger(interval)).foreachBatch(on_batch).start()


def trigger(interval: str | None) -> dict:
    """Return the ``DataStreamWriter.trigger`` keyword arguments for ``interval``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that supports upserts by key.

    An upsert appends a new revision and a read selects the latest per key, so the cost of a micro-batch scales
    with the changed rows rather than the table size. ``compact`` drops the superseded revisions.
    """

    name: str
    keys: Sequence[str]

    def create(self, warehouse: Warehouse, schema: StructType) -> None:
        warehouse.ensure_table(
            self.name, StructType([*schema, StructField(_REVISION, LongType())])
        )

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        """Upsert ``df``, which must not contain duplicate keys."""
        txn.append(
            self.name,
            df.withColumn(_REVISION, lit(txn.appends(self.name))),
            exclusive=True,
        )

    def follow(
        self, warehouse: Warehouse, aggregate: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Keep the table in sync with a streaming aggregation grouped by the table's keys."""
        self.create(warehouse, aggregate.schema)
        return start_stream(
            warehouse, self.name, aggregate, self.upsert, interval, "update"
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(warehouse.read(self.name)).drop(_REVISION)

    def compact(self, warehouse: Warehouse) -> None:
        with warehouse.transaction() as txn:
            txn.update(self.name, self._latest)

    def _latest(self, revisions: DataFrame) -> DataFrame:
        return first_per_key(revisions, self.keys, -col(_REVISION))
