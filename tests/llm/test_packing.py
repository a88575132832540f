import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardwarden.llm import queries, recipe, tokens
from cardwarden.llm.packing import (
    OpenBins,
    assemble_sequences,
    estimate_shard_count,
    pack_chunks,
)
from cardwarden.llm.tokens import Encoder, tokenize_and_chunk
from tests.llm.corpus import (
    documents,
    read_input_rows,
    sort_rows,
    edge_case_rows,
    random_text,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)


def pieces_of(rows, path, chunk_size):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def validate_and_get_fill_sizes(packed_chunks, sequence_length):
    fill_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_sorted_tuples(packed_chunks, "sequence_id", "offset", "length")
    ):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    assert max(fill_sizes.values()) <= sequence_length
    return list(fill_sizes.values())


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_placement_matches_brute_force_best_fit(limit):
    rng, bins, fill_sizes = random.Random(limit), OpenBins(100, limit), []
    for length in (rng.randint(1, 100) for _ in range(2_000)):
        offset = max(
            (fill_size for fill_size in fill_sizes if fill_size + length <= 100),
            default=0,
        )
        assert bins.place(length)[1] == offset
        if offset:
            fill_sizes.remove(offset)
        if offset + length < 100:
            fill_sizes = [*sorted(fill_sizes)[: limit - 1], offset + length]


def test_cached_word_encoding_matches_full_text_encoding(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 30_000)
    rng = random.Random(0)
    uncached = Encoder(tokenizer_path)
    cached = Encoder(tokenizer_path, by_word=True)
    parts = [*" \t\n\v\x1c\x85\xa0 'sΣİ1.é́\0🐎", "Word", "<|endoftext|>", " ", " "]
    for _ in range(6):
        texts = pa.array(
            ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(200)]
        )[3:]
        assert all(map(np.array_equal, cached.encode(texts), uncached.encode(texts)))
    texts_with_separator = pa.array(["one~two ~ three"])
    assert all(
        map(
            np.array_equal,
            cached.encode(texts_with_separator),
            uncached.encode(texts_with_separator),
        )
    )


def test_chunks_packs_and_assembles_edge_case_rows(spark, tokenizer_path):
    rows = [
        *edge_case_rows(),
        (1, "a " * 63),
        (2, "a " * 64),
        *((seed, random_text(seed, seed % 9)) for seed in range(3, 99)),
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), Encoder(tokenizer_path, by_word=True), 64, 1
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'x' AS lane", "'x' AS row", "'x' AS offset"),
        64,
        lanes=3,
        open_bins=4,
    )
    table = packed_df.toArrow()
    assert to_sorted_tuples(table, *chunks_df.columns) == sort_rows(
        pieces_of(rows, tokenizer_path, 64)
    )
    validate_and_get_fill_sizes(table, 64)
    sequences = dict(
        to_sorted_tuples(
            assemble_sequences(spark.createDataFrame(table)), "sequence_id", "ids"
        )
    )
    for sequence_id, offset, ids in to_sorted_tuples(
        table, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_distributes_few_long_documents_across_tasks(spark):
    docs_df = spark.range(40).selectExpr(
        "id AS doc_id", "repeat('information ', 80000 + int(id) * 100) AS text"
    )
    packed_df = pack_chunks(
        recipe.tokenize_documents(docs_df).drop("ids"),
        4_096,
        estimate_shard_count(docs_df),
    )
    table = packed_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    tokens_per_task = np.bincount(table["task"].to_numpy(), table["length"].to_numpy())
    assert tokens_per_task.max() < tokens_per_task.sum() / 2
    assert (
        len(validate_and_get_fill_sizes(table, 4_096))
        <= 1.02 * tokens_per_task.sum() / 4_096
    )


def test_estimates_shard_count_for_empty_input_and_null_text(spark):
    assert estimate_shard_count(documents(spark, [])) == 1
    assert (
        estimate_shard_count(spark.range(40_000).selectExpr("string(NULL) AS text"))
        == 3
    )


def test_empty_input(spark):
    assert (
        pack_chunks(
            recipe.tokenize_documents(documents(spark, [])), 4_096, lanes=1
        ).collect()
        == []
    )


def test_sample_dataset_matches_reference_and_packs_efficiently(
    spark, data_dir, tokenizer_path
):
    table = queries.packed_pieces(spark, data_dir).toArrow()
    expected = pieces_of(
        read_input_rows(data_dir, "documents", "doc_id", "text"), tokenizer_path, 4_096
    )
    assert to_sorted_tuples(table, *table.column_names[:5]) == sort_rows(
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected
    )
    fill_sizes = validate_and_get_fill_sizes(table, 4_096)
    assert len(fill_sizes) <= 1.02 * sum(fill_sizes) / 4_096
