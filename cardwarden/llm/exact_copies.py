"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

The index has two Parquet tables. ``directory`` maps the leading bits of a text's hash, its *slot*, to a
bucket; it doubles until no bucket exceeds capacity, splitting only the oversized ones. ``pages`` stores the
bucket entries. Each partition (``owner``) handles a range of buckets and resolves hash collisions by chaining
and comparing bytes, so a collision never merges distinct documents. A skewed hash whose duplicates alone exceed
a bucket's capacity is salted across overflow pages in other partitions, and only the rows retained in each
page are merged afterwards.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    first,
    least,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    rank,
    replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cardwarden.llm.texts import LOOKUP_BYTES, text_or_empty
from cardwarden.operators.joins import is_small, join_sized_lookup
from cardwarden.runtime import new_scratch_path, stored

WHITE_SPACE = " \t\n\v\f\r"

_ENTRY_BYTES = 64
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKET_BYTES = 64 * 1024
_MIN_ENTRIES_TO_SPLIT = 16
_CHAIN_ENTRY_KEY = ["owner", "hash", "link"]


@dataclass(frozen=True)
class DedupIndex:
    """Deduplication index stored in ``folder``. Texts are duplicates if they match after removing ASCII whitespace.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest ``doc_id`` (nulls last).
    Exactly one of any identical rows is kept. Null text is treated as empty. Empty input produces an empty index.
    """

    spark: SparkSession
    folder: str

    def groups(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        merged = self._merged_overflow().select(
            *_CHAIN_ENTRY_KEY, "keep_id", "group_size", "wins"
        )
        overflow = (
            self._pages()
            .filter("overflows")
            .drop("keep_id", "group_size")
            .join(merged, _CHAIN_ENTRY_KEY)
        )
        overflow = overflow.withColumn("kept", col("kept") & col("wins"))
        return (
            self._pages()
            .filter("NOT overflows")
            .select(columns)
            .unionByName(overflow.select(columns))
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents with all their original columns."""
        deduplicated = self._pages().filter("kept AND NOT overflows").select("document")
        return deduplicated.unionByName(
            self._merged_overflow().filter("wins").select("document")
        ).select("document.*")

    def directory(self) -> DataFrame:
        """Return each ``slot`` with its ``bucket`` and the bucket's ``local_depth``. A bucket's ID is its first slot."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def _pages(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/pages")

    def _merged_overflow(self) -> DataFrame:
        dedup_window = Window.partitionBy("hash", "key").orderBy(
            *_dedup_order(), "owner"
        )
        group_window = dedup_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        candidates = (
            self._pages().filter("kept AND overflows").withColumn("key", _dedup_key())
        )
        return candidates.withColumns(
            {
                "wins": row_number().over(dedup_window) == 1,
                "keep_id": first("doc_id").over(group_window),
                "group_size": F.sum("group_size").over(group_window),
            }
        )


def build_dedup_index(
    documents: DataFrame,
    index_path: str | None = None,
    *,
    bucket_bytes: int | None = None,
    hash_bits: int = 63,
) -> DedupIndex:
    """Index all documents at a new ``index_path`` (default: a shared scratch path), shuffling the texts once.

    Each shuffle partition owns a range of buckets. The default ``bucket_bytes`` gives a few buckets per partition,
    so the directory scales with cluster size rather than corpus size. Neither setting affects the results.
    Additional columns are preserved unchanged, regardless of their names.
    """
    spark = documents.sparkSession
    index_path = index_path or new_scratch_path(spark, "copy-index")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = documents.select("doc_id", struct("*").alias("document"))
    entries = entries.withColumn(
        "hash", shiftrightunsigned(xxhash64(_dedup_key()), 64 - hash_bits)
    )

    entry_bytes = octet_length(_text()).cast("long") + _ENTRY_BYTES
    sizes_by_hash = stored(
        entries.groupBy("hash").agg(
            F.max(entry_bytes).alias("entry_bytes"), F.sum(entry_bytes).alias("bytes")
        )
    )
    if bucket_bytes is None:
        total_bytes = sizes_by_hash.agg(F.sum("bytes")).first()[0] or 0
        bucket_bytes = max(
            total_bytes // (_BUCKETS_PER_PARTITION * num_partitions), _MIN_BUCKET_BYTES
        )
    directory, depth = _grow_directory(sizes_by_hash, bucket_bytes, hash_bits)
    directory = stored(directory, f"{index_path}/directory").drop("local_depth")
    skewed_hashes = sizes_by_hash.select(
        "hash", ceil(col("bytes") / bucket_bytes).alias("pages")
    ).filter("pages > 1")

    entries = entries.withColumn("slot", shiftright("hash", hash_bits - depth))
    entries = join_sized_lookup(
        entries, directory, is_small(directory, LOOKUP_BYTES), ["slot"], "doc_id"
    )
    entries = join_sized_lookup(
        entries,
        skewed_hashes,
        is_small(skewed_hashes, LOOKUP_BYTES),
        ["hash"],
        "doc_id",
    )
    salt = coalesce(pmod(xxhash64("doc_id"), "pages"), lit(0))
    partition_id = (
        shiftright(col("bucket") * num_partitions, depth) + salt
    ) % num_partitions
    partitioned = entries.withColumn("owner", partition_id.cast("int")).repartitionById(
        num_partitions, "owner"
    )
    _chain_hash_collisions(partitioned).write.parquet(f"{index_path}/pages")
    return DedupIndex(spark, index_path)


def _grow_directory(
    sizes_by_hash: DataFrame, bucket_bytes: int, hash_bits: int
) -> tuple[DataFrame, int]:
    """Build the directory and return it with its global depth.

    Doubling starts from the greatest depth at which the average bucket exceeds capacity.
    """
    # Cap entry sizes so that a few huge texts can't keep doubling the directory until their hash prefixes differ.
    capped_bytes = F.sum(
        least("entry_bytes", lit(max(bucket_bytes // _MIN_ENTRIES_TO_SPLIT, 1)))
    )
    full_buckets = (sizes_by_hash.agg(capped_bytes).first()[0] or 0) // bucket_bytes
    depth = min(max(full_buckets.bit_length() - 1, 0), hash_bits)
    directory = sizes_by_hash.sparkSession.range(1 << depth).selectExpr(
        "id AS slot", "id AS bucket", f"{depth} AS local_depth"
    )
    while depth < hash_bits:
        slot_sizes = sizes_by_hash.groupBy(
            shiftright("hash", hash_bits - depth).alias("slot")
        ).agg(capped_bytes.alias("load"))
        oversized_slots = stored(slot_sizes.filter(col("load") > bucket_bytes))
        if oversized_slots.isEmpty():
            break
        directory = (
            directory.join(oversized_slots, "slot", "left")
            .selectExpr(
                "*", "int(load IS NOT NULL) AS splits", "explode(array(0, 1)) AS bit"
            )
            .selectExpr(
                "2 * slot + bit AS slot",
                "2 * bucket + bit * splits AS bucket",
                "local_depth + splits AS local_depth",
            )
        )
        depth += 1
    return directory, depth


def _chain_hash_collisions(entries: DataFrame) -> DataFrame:
    """Assign a ``link`` number to each distinct text per hash. Only each link's top-ranked row keeps its document."""
    hash_window = Window.partitionBy("owner", "hash").orderBy("key")
    group_window = hash_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = entries.withColumn("key", _dedup_key())
    ranked = ranked.withColumn(
        "place", row_number().over(hash_window.orderBy("key", *_dedup_order()))
    )
    return ranked.select(
        "bucket",
        "owner",
        "hash",
        dense_rank().over(hash_window).alias("link"),
        col("pages").isNotNull().alias("overflows"),
        "doc_id",
        min_by("doc_id", "place").over(group_window).alias("keep_id"),
        count("*").over(group_window).alias("group_size"),
        (col("place") == rank().over(hash_window)).alias("kept"),
        sha2("key", 256).alias("text_sha256"),
        "document",
    ).withColumn("document", when(col("kept"), col("document")))


def _text() -> Column:
    return text_or_empty("document.text")


def _dedup_key() -> Column:
    return reduce(lambda text, char: replace(text, lit(char)), WHITE_SPACE, _text())


def _dedup_order() -> list[Column]:
    return [length(_text()).desc(), col("doc_id").asc_nulls_last(), xxhash64(_text())]
