"""Exact substring deduplication: use suffix sorting to remove every passage that occurs more than once in a corpus.

A *window* is the first ``min_bytes`` of a suffix. Its *anchor* is its minimizer: the minimum hash of its n-grams,
where n is a fifth of the window length. Equal windows have equal anchors, so anchors partition the suffixes into
groups that can be sorted independently. Adjacent windows usually share an anchor and are shuffled as one *chunk*.

1. Count anchors. Skip groups with a single chunk in which the anchor occurs once, as they have no duplicates.
2. Partition the remaining groups into shards. Each task sorts a shard's suffixes one bucket at a time and emits
   the windows that equal a neighbor in sort order. Hashes are only used for partitioning; matching compares bytes.
3. Salt groups that are too large for a shard into parts. Each part emits its distinct windows, which are
   repartitioned by content hash and sorted in a second pass.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardwarden.llm.suffix_array import SuffixSorter
from cardwarden.llm.texts import (
    ROW_KEY,
    find_run_bounds,
    lengths_to_offsets,
    concat_ranges,
    row_key,
    text_or_empty,
)
from cardwarden.operators.joins import is_small, join_sized_lookup
from cardwarden.runtime import register_pickle_by_value, stored

_SCAN_BLOCK_SIZE = 1 << 16
_PARTS_PER_SHARD = 4
_MAX_SHARDS = 2**31 - 1
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 63, size=32, dtype=np.uint64) * 2 + 1
)

_SPAN_SCHEMA = "row_id long, row_check int, start long, end long"
_RUN_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, anchor_recurs boolean"
_CHUNK_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, parts long, text binary"
_SORTED_SCHEMA = f"{_SPAN_SCHEMA}, route long, text binary, windows array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    shard_bytes: int = 4 << 20,
    bucket_size: int = 1 << 17,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere, in any document.

    All occurrences are removed, including overlapping ones, and matches never cross documents. Returns one row per
    input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 byte offsets (end exclusive) and the
    ``kept`` bytes, which may contain a partial character if a span boundary splits one.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Ids may be null or duplicated;
    duplicate rows match each other. Other columns are ignored, and empty input produces empty output.
    ``shard_bytes`` limits the text a task holds and ``bucket_size`` the suffixes it sorts; neither affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = documents.select(
        *row_key(),
        col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
    )
    runs = stored(
        texts.drop("doc_id").mapInArrow(partial(_find_runs, min_bytes), _RUN_SCHEMA)
    )
    groups = stored(_groups_to_sort(runs, max(shard_bytes // _PARTS_PER_SHARD, 1)))
    second_pass_bytes = when(
        col("parts") > 1, col("bytes") * least("parts", lit(min_bytes))
    )
    sizes = groups.agg(F.sum("bytes"), F.sum(second_pass_bytes)).first()
    first_pass_shards, second_pass_shards = (
        min(math.ceil((size or 0) / shard_bytes), _MAX_SHARDS) for size in sizes
    )

    groups = groups.drop("bytes")
    salt = xxhash64(*ROW_KEY, "start")
    candidates = join_sized_lookup(
        runs.drop("anchor_recurs"), groups, is_small(groups), ["anchor"], salt, "inner"
    )
    candidates = candidates.groupBy(ROW_KEY).agg(
        collect_set(struct("start", "end", "anchor", "parts")).alias("runs")
    )
    shard = pmod(xxhash64("anchor", pmod(salt, "parts")), first_pass_shards or 1)
    shards = _group_shards_round_robin(
        texts.join(candidates, ROW_KEY).mapInArrow(_extract_chunks, _CHUNK_SCHEMA),
        shard,
    )
    spans = shards.applyInArrow(
        lambda chunks: _sort_chunks(chunks, min_bytes, bucket_size), _SORTED_SCHEMA
    )
    if second_pass_shards:
        # Pass completed spans through under negative shard ids so that the first sort has only one consumer.
        shard = when(col("text").isNull(), -1 - col("route"))
        shards = _group_shards_round_robin(
            spans, shard.otherwise(pmod(xxhash64("route"), second_pass_shards))
        )
        spans = shards.applyInArrow(
            lambda chunks: _sort_routed_windows(chunks, min_bytes, bucket_size),
            _SPAN_SCHEMA,
        )
    spans = spans.groupBy(ROW_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    return (
        texts.join(spans, ROW_KEY, "left")
        .drop(*ROW_KEY)
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _group_shards_round_robin(df: DataFrame, shard: Column) -> GroupedData:
    """Group by shard, assigning shards to partitions round-robin, which has less skew than hashing so few keys."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("shard", shard.cast("int"))
        .repartitionById(num_partitions, "shard")
        .groupBy("shard")
    )


def _groups_to_sort(runs: DataFrame, part_bytes: int) -> DataFrame:
    occurrences = F.sum(1 + col("anchor_recurs").cast("int"))
    return (
        runs.groupBy("anchor")
        .agg(
            F.sum(col("end") - col("start")).alias("bytes"),
            occurrences.alias("occurrences"),
        )
        .filter("occurrences > 1")
        .select("anchor", "bytes", ceil(col("bytes") / part_bytes).alias("parts"))
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one element to ``width``."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def _find_anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and the indices of the windows that start with their anchor n-gram."""
    ngram_size = max(min_bytes // 5, 1)
    hashes = (data.astype(np.uint64) + 1) * _HASH_MULTIPLIERS[-1]
    for step, multiplier in zip(_doubling_steps(ngram_size), _HASH_MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    min_hashes = hashes
    for step in _doubling_steps(min_bytes - ngram_size + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    return min_hashes, np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)


def _find_runs(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range of each run of windows that share an anchor, scanning the text in fixed-size blocks."""
    for batch in batches:
        text, offsets = _buffer_and_offsets(batch["text"])
        data = np.frombuffer(text, np.uint8)
        block_runs = []
        for pos in range(0, len(data) - min_bytes + 1, _SCAN_BLOCK_SIZE):
            anchors, anchor_starts = _find_anchors(
                data[pos : pos + _SCAN_BLOCK_SIZE + min_bytes - 1], min_bytes
            )
            doc_bounds = (
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [pos, pos + _SCAN_BLOCK_SIZE + min_bytes]
                        )
                    )
                ]
                - pos
            )
            changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            splits = np.unique(
                np.r_[
                    0, len(anchors), changes, doc_bounds, doc_bounds - min_bytes + 1
                ].clip(0, len(anchors))
            )
            first, last = splits[:-1], splits[1:] - 1
            # If a run continues after its anchor n-gram leaves the window, the anchor must occur in it again.
            recurs = np.searchsorted(anchor_starts, last) > np.searchsorted(
                anchor_starts, first
            )
            block_runs.append(
                (
                    pos + first,
                    pos + last + min_bytes,
                    anchors[first].view(np.int64),
                    recurs,
                )
            )
        if block_runs:
            start, end, anchor, recurs = map(np.concatenate, zip(*block_runs))
            row = np.searchsorted(offsets, start, "right") - 1
            runs = _build_span_table(
                batch,
                row,
                start - offsets[row],
                end - offsets[row],
                anchor=anchor,
                anchor_recurs=recurs,
            )
            yield from runs.filter(end <= offsets[row + 1]).to_batches()


def _extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, offsets = _buffer_and_offsets(batch["text"])
        runs, parent_rows = (
            batch["runs"].flatten(),
            batch["runs"].value_parent_indices().to_numpy(),
        )
        for pos in range(0, len(runs), _SCAN_BLOCK_SIZE):
            start, end, anchor, parts = (
                field.to_numpy()
                for field in runs[pos : pos + _SCAN_BLOCK_SIZE].flatten()
            )
            row = parent_rows[pos : pos + _SCAN_BLOCK_SIZE]
            chunks = _slice_bytes(text, offsets[row] + start, offsets[row] + end)
            yield from _build_span_table(
                batch, row, start, end, anchor=anchor, parts=parts, text=chunks
            ).to_batches()


def _sort_chunks(chunks: pa.Table, min_bytes: int, bucket_size: int) -> pa.Table:
    """Return a shard's repeated spans (with null text), plus the salted groups' windows for the second pass."""
    # Deduplicate chunks before sorting, since the suffixes of identical chunks would tie at every position.
    dict_encoded = chunks["text"].combine_chunks().dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    _, first_rows, occurrences = np.unique(codes, return_index=True, return_counts=True)
    distinct = chunks.drop_columns("text").take(first_rows)
    text, offsets = _buffer_and_offsets(dict_encoded.dictionary)
    counts = np.diff(offsets) - min_bytes + 1
    is_repeated, is_redundant = _find_repeated_windows(
        text, concat_ranges(offsets[:-1], counts), min_bytes, bucket_size
    )

    spans = _covered_spans(distinct, offsets, is_repeated, min_bytes)
    spans = pa.concat_tables(
        [
            spans,
            chunks.select(spans.column_names)
            .filter(occurrences[codes] > 1)
            .cast(spans.schema),
        ]
    )
    spans = spans.append_column(
        "route", pa.repeat(chunks["shard"][0].as_py(), len(spans))
    )
    is_salted = distinct["parts"].to_numpy() > 1
    windows = concat_ranges(offsets[:-1][is_salted], counts[is_salted])
    routed_windows = _route_windows(
        distinct, text, offsets, windows[~is_redundant[windows]], min_bytes
    )
    return pa.concat_tables([routed_windows, spans], promote_options="default")


def _route_windows(
    chunks: pa.Table,
    text: memoryview,
    offsets: np.ndarray,
    windows: np.ndarray,
    min_bytes: int,
) -> pa.Table:
    """Assign each window a partition key by content hash. A chunk's windows with the same key share one text slice."""
    row = np.searchsorted(offsets, windows, "right") - 1
    hashes = np.fromiter(
        (zlib.crc32(text[pos : pos + min_bytes]) for pos in windows.tolist()),
        np.int64,
        len(windows),
    )
    part = hashes % chunks["parts"].to_numpy()[row]
    order = np.argsort(row << 32 | part, kind="stable")
    windows, part = windows[order], part[order]
    run_start, run_end = (
        np.array(find_run_bounds(row << 32 | part), np.int64).reshape(-1, 2).T
    )
    row = row[run_start]
    start = windows[run_start]
    end = windows[run_end - 1] + min_bytes
    shift = chunks["start"].to_numpy()[row] - offsets[row]
    rel_starts = pa.ListArray.from_arrays(
        lengths_to_offsets(run_end - run_start),
        windows - np.repeat(start, run_end - run_start),
    )
    route = chunks["anchor"].to_numpy()[row] ^ part[run_start]
    return _build_span_table(
        chunks,
        row,
        start + shift,
        end + shift,
        route=route,
        text=_slice_bytes(text, start, end),
        windows=rel_starts,
    )


def _sort_routed_windows(
    chunks: pa.Table, min_bytes: int, bucket_size: int
) -> pa.Table:
    if chunks["shard"][0].as_py() < 0:
        return chunks.select([*ROW_KEY, "start", "end"])
    text, offsets = _buffer_and_offsets(chunks["text"].combine_chunks())
    rel_starts = chunks["windows"].combine_chunks()
    windows = (
        offsets[rel_starts.value_parent_indices().to_numpy()]
        + rel_starts.flatten().to_numpy()
    )
    is_repeated, _ = _find_repeated_windows(text, windows, min_bytes, bucket_size)
    return _covered_spans(chunks, offsets, is_repeated, min_bytes)


def _find_repeated_windows(
    text: memoryview, windows: np.ndarray, min_bytes: int, bucket_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over ``text``: all occurrences of repeated windows, and all but the first in sort order."""
    sorter = SuffixSorter(bytes(text))
    previous = windows[:0]
    matches_next, matches_previous = np.zeros((2, len(text)), bool)
    for bucket in sorter.buckets(windows, bucket_size):
        suffixes = np.concatenate([previous, bucket])
        match_indices = sorter.agreeing(suffixes[:-1], suffixes[1:], min_bytes)
        matches_next[suffixes[match_indices]] = matches_previous[
            suffixes[match_indices + 1]
        ] = True
        previous = suffixes[-1:]
    return matches_next | matches_previous, matches_previous


def _covered_spans(
    chunks: pa.Table, offsets: np.ndarray, is_repeated: np.ndarray, min_bytes: int
) -> pa.Table:
    """Return the document byte range covered by each run of repeated windows."""
    continues = is_repeated & np.r_[False, is_repeated[:-1]]
    continues[offsets[:-1]] = False
    first = np.flatnonzero(is_repeated & ~continues)
    last = np.flatnonzero(is_repeated & ~np.r_[continues[1:], False])
    row = np.searchsorted(offsets, first, "right") - 1
    shift = chunks["start"].to_numpy()[row] - offsets[row]
    return _build_span_table(chunks, row, first + shift, last + min_bytes + shift)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted spans, and keep the bytes between them."""
    for batch in batches:
        text, offsets = _buffer_and_offsets(batch["text"])
        row = batch["spans"].value_parent_indices().to_numpy()
        start, end = (
            offsets[row] + field.to_numpy()
            for field in batch["spans"].flatten().flatten()
        )
        end = np.maximum.accumulate(end)
        is_new_span = np.r_[True, (start[1:] > end[:-1]) | (row[1:] != row[:-1])][
            : len(row)
        ]
        row, start, end = (
            row[is_new_span],
            start[is_new_span],
            end[np.roll(is_new_span, -1)],
        )
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [start - offsets[row], end - offsets[row]], ["start", "end"]
        )
        kept_bytes = b"".join(
            text[low:high]
            for low, high in zip([0, *end.tolist()], [*start.tolist(), len(text)])
        )
        kept_offsets = offsets - lengths_to_offsets(end - start)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": _slice_bytes(
                    memoryview(kept_bytes), kept_offsets[:-1], kept_offsets[1:]
                ),
            }
        )


def _buffer_and_offsets(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return a zero-copy view of the array's data buffer and the value offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def _slice_bytes(text: memoryview, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [bytes(text[start:end]) for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _build_span_table(
    source: pa.Table | pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    **extra_columns: object,
) -> pa.Table:
    return pa.table(
        {
            **{name: source[name].take(row) for name in ROW_KEY},
            "start": start,
            "end": end,
            **extra_columns,
        }
    )


register_pickle_by_value(__name__)
