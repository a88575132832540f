import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from cardwarden.llm import queries
from cardwarden.llm.repeated_passages import remove_repeated_passages
from cardwarden.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    documents,
    read_input_rows,
    sort_rows,
    edge_case_rows,
    random_text,
    to_sorted_tuples,
)


def brute_force_repeated_passages(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + min_length])
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[hash(text[i : i + min_length])] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    result = remove_repeated_passages(documents(spark, rows), min_length, **options)
    assert to_sorted_tuples(result, "doc_id", "n_bytes", "spans", "kept") == sort_rows(
        brute_force_repeated_passages(rows, min_length)
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None)
@for_all(
    strategies.lists(
        strategies.sampled_from([b"a", b"\0", b"\xff", b"ab" * 70, b"\0" * 150]),
        max_size=8,
    )
)
def test_concatenated_buckets_equal_suffix_array(parts):
    text = b"".join(parts)
    buckets = list(SuffixSorter(text).buckets(np.arange(len(text)), 100))
    assert max(map(len, buckets)) <= 100
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_handles_edge_cases_and_min_length_boundary(spark):
    at_threshold = random_text(1, 60)[:200]
    below_threshold = random_text(2, 60)[:199]
    split_passage = random_text(3, 60)[:240]
    rows = [
        *edge_case_rows(),
        *[
            (1, f"<{at_threshold}>"),
            (2, f"[{at_threshold}]"),
            (3, f"<{below_threshold}>"),
            (4, f"[{below_threshold}]"),
        ],
        *[(5, split_passage), (6, split_passage[:120]), (7, split_passage[120:])],
        *[(8, "z" * 200), (9, "y" * 201), (10, "é" * 150 + "è"), (11, "x" * 300_000)],
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("length", [1, 13, 200])
def test_salting_preserves_all_matches(spark, as_on_large_tables, length):
    rng = random.Random(0)
    shared_passage = random_text("common", 30)
    contexts = [random_text(seed, 12) for seed in range(150)]
    rows = [
        (doc_id, rng.choice(contexts) + shared_passage + rng.choice(contexts))
        for doc_id in range(200)
    ]
    rows += [(doc_id, random_text("copied", 90)) for doc_id in range(200, 300)]
    assert_matches_brute_force(
        spark, rows, length, shard_bytes=8_000, bucket_size=1_000
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_sample_dataset_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_repeated_passages(
            read_input_rows(data_dir, "documents", "doc_id", "text"), 200
        )
    ]
    result = queries.repeated_passages(spark, data_dir)
    assert to_sorted_tuples(result, *result.columns) == sort_rows(expected)
