"""Pack documents into training sequences with bounded-space online best-fit bin packing (Csirik and Johnson, 2001)."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardwarden.llm.texts import find_run_bounds, text_or_empty
from cardwarden.runtime import register_pickle_by_value

DOCUMENTS_PER_SHARD = 1 << 14
TEXT_BYTES_PER_SHARD = 16 << 20

_BATCH_ROWS = 512


class OpenBins:
    """Tracks up to ``limit`` open sequences. Bit n of the free-space bitset is set if one has n tokens free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._sequences: dict[int, list[int]] = defaultdict(list)
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk of ``length`` tokens to the best-fitting sequence and return the sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must hold 1 to {self._capacity} tokens, not {length}"
            )
        if candidate_bits := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            sequence_id = self._take(free_space)
        else:
            free_space = self._capacity
            sequence_id = self._started
            self._started += 1
        if remaining := free_space - length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._free_spaces))
            self._sequences[remaining].append(sequence_id)
            self._free_spaces |= 1 << remaining
            self._open += 1
        return sequence_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        if len(self._sequences[free_space]) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return self._sequences[free_space].pop()


def estimate_shard_count(documents: DataFrame) -> int:
    """Estimate a shard count that keeps the waste from each shard's final, partially filled sequences negligible.

    The number of chunks grows with both document count and text size, so either can increase the shard count.
    """
    num_documents, text_bytes = documents.agg(
        count("*"), F.sum(octet_length(text_or_empty()))
    ).first()
    return (
        max(
            num_documents // DOCUMENTS_PER_SHARD,
            (text_bytes or 0) // TEXT_BYTES_PER_SHARD,
        )
        + 1
    )


def pack_chunks(
    chunks: DataFrame, max_tokens: int, lanes: int, open_bins: int = 1_024
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to chunks with ``doc_id``, ``piece`` and ``length`` columns.

    Chunks are hash-partitioned into ``lanes`` shards. Each shard is streamed through up to ``open_bins`` sequences;
    when another is needed, the fullest is closed. Shards are also sorted by the hash, so retries are deterministic.

    Null ids and duplicate rows are packed normally, and empty input gives empty output. Existing ``sequence_id``
    and ``offset`` columns are overwritten; all other columns are preserved.
    """
    chunks = chunks.drop("sequence_id", "offset")
    chunk_hash = xxhash64("row.doc_id", "row.piece", "row.length")
    sharded_df = chunks.select(struct("*").alias("row")).withColumn(
        "lane", pmod(chunk_hash, lanes).cast("int")
    )
    num_partitions = min(
        lanes, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_df = sharded_df.repartitionById(num_partitions, "lane").sortWithinPartitions(
        "lane", chunk_hash, "row.doc_id", "row.piece"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = bins = None
        # Use small batches to limit the size of the buffers that return token ids to the JVM.
        for batch in (
            source[i : i + _BATCH_ROWS]
            for source in batches
            for i in range(0, len(source), _BATCH_ROWS)
        ):
            for start, end in find_run_bounds(batch["lane"].to_numpy()):
                if batch["lane"][start].as_py() != shard_id:
                    shard_id, bins = batch["lane"][start].as_py(), OpenBins(
                        max_tokens, open_bins
                    )
                rows = batch["row"][start:end]
                local_ids, offsets = np.array(
                    [bins.place(length) for length in rows.field("length").to_pylist()]
                ).T
                yield pa.record_batch(
                    {
                        "row": rows,
                        "sequence_id": local_ids * lanes + shard_id,
                        "offset": offsets,
                    }
                )

    schema = (
        StructType([sharded_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_df.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus chunk ``doc_ids`` and ``offsets`` to mask attention."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


register_pickle_by_value(__name__)
