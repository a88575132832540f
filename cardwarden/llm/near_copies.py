"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    row_number,
    struct,
)
from xxhash import xxh64_intdigest

from cardwarden.llm.components import label_components
from cardwarden.llm.texts import LOOKUP_BYTES, ROW_KEY, row_key, text_or_empty
from cardwarden.llm.vantage_tree import find_spanning_edges
from cardwarden.operators.joins import fits_broadcast, is_small, join_sized_lookup
from cardwarden.runtime import register_pickle_by_value, stored

HASH_SEED = 42
SHARD_SIZE = 1 << 16

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes, counting duplicates.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if at most ``max_distance`` bits differ; the search is exact for any ``shard_size``.
    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows share a group. ``component_id``
    is null only if every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    members_df = _with_representatives(
        documents, shingle_words, max_distance, shard_size
    )
    return members_df.select(
        "doc_id",
        "fingerprint",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Keep exactly one full row per ``group_near_duplicates`` group, choosing the smallest id (nulls last)."""
    members_df = _with_representatives(
        documents, shingle_words, max_distance, shard_size
    ).filter("leader IS NOT NULL")
    is_representative = (col("row_id") == col("leader.row_id")) & (
        col("row_check") == col("leader.row_check")
    )
    flags_df = members_df.groupBy(ROW_KEY).agg(
        F.max(is_representative).alias("leads"), count("*").alias("rows")
    )
    flags_df = stored(flags_df.filter("NOT leads OR rows > 1").drop("rows"))

    keyed_df = documents.select(*row_key(), struct("*").alias("document"))
    keyed_df = keyed_df.join(
        broadcast(flags_df) if is_small(flags_df, LOOKUP_BYTES) else flags_df,
        ROW_KEY,
        "left",
    )
    deduped_df = keyed_df.filter("leads IS NULL")
    if not flags_df.filter("leads").isEmpty():
        # At least one representative has exact duplicates with the same row key, so keep one row per key.
        row_num = row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
        deduped_df = deduped_df.unionByName(
            keyed_df.filter("leads")
            .withColumn("place", row_num)
            .filter("place = 1")
            .drop("place")
        )
    return deduped_df.select("document.*")


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``leader`` (its representative's id and key, null for singletons)."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints_df = stored(
        documents.select(col("doc_id").cast("long"), *row_key(), fingerprint)
    )
    first_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    ).alias("first")
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(first_row, count("*").alias("rows"))
    )

    components = label_components(
        find_spanning_edges(distinct_df, max_distance, shard_size), shard_size
    )
    grouped_df = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped_df = grouped_df.filter("rows > 1 OR component IS NOT NULL")
    grouped_df = stored(
        grouped_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    # One size check covers both joins: neither lookup has more rows or bytes than grouped_df.
    can_broadcast = fits_broadcast(grouped_df, grouped_df.count())
    representatives = grouped_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    representatives = join_sized_lookup(
        grouped_df, representatives, can_broadcast, ["component"], "fingerprint"
    ).select("fingerprint", "leader")
    return join_sized_lookup(
        fingerprints_df, representatives, can_broadcast, ["fingerprint"], "row_id"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for i in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start : start + _SHINGLES_PER_BATCH]
                    for start in range(i, i + width)
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


register_pickle_by_value(__name__)
