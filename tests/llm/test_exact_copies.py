import hashlib
import re
from collections import Counter, defaultdict

import pytest

from cardwarden.llm import queries
from cardwarden.llm.exact_copies import build_dedup_index
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    run_sql,
    uses_python_udf,
    to_sorted_tuples,
)
from tests.support import assert_same_rows

ROWS = [
    *edge_case_rows(),
    *[
        (1, "a b"),
        (2, "a\v\f\r b"),
        (3, "a\t\n  b"),
        (4, "a\N{NO-BREAK SPACE}b"),
        (5, "A b"),
        (None, " a\t\n b"),
    ],
    *((doc_id, random_text(doc_id % 200, 5)) for doc_id in range(1_000, 1_400)),
    *(
        (doc_id, "one third of all rows" + " " * (doc_id % 7))
        for doc_id in range(2_000, 2_200)
    ),
]


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    return groups


@pytest.mark.parametrize(
    "options", [{}, {"bucket_bytes": 2_000}, {"bucket_bytes": 20_000, "hash_bits": 2}]
)
def test_dedup_is_unaffected_by_bucket_splits_overflow_pages_and_hash_collisions(
    spark, as_on_large_tables, options
):
    docs_df = documents(spark, ROWS)
    expected_groups = brute_force_duplicate_groups(ROWS)
    index = build_dedup_index(docs_df, **options)
    assert not uses_python_udf(index.groups())
    assert to_sorted_tuples(index.groups(), *index.groups().columns) == sort_rows(
        (
            doc_id,
            members[0][0],
            len(members),
            rank == 0,
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for key, members in expected_groups.items()
        for rank, (doc_id, _) in enumerate(members)
    )
    assert index.kept_documents().columns == docs_df.columns
    deduplicated_rows = to_sorted_tuples(
        index.kept_documents(), "doc_id", "text", "hash"
    )
    assert deduplicated_rows == sort_rows(
        (*members[0], "extra") for members in expected_groups.values()
    )


def test_splits_only_oversized_buckets_and_distributes_hot_key(spark, tmp_path):
    index = build_dedup_index(
        documents(spark, ROWS), str(tmp_path / "index"), bucket_bytes=1_500
    )
    directory = index.directory().collect()
    global_depth = max(entry.local_depth for entry in directory)
    assert sorted(entry.slot for entry in directory) == list(range(2**global_depth))
    assert len({entry.local_depth for entry in directory}) > 1
    assert all(
        entry.bucket
        == entry.slot - entry.slot % 2 ** (global_depth - entry.local_depth)
        for entry in directory
    )
    hot_key_df = spark.read.parquet(f"{index.folder}/pages").filter("doc_id >= 2000")
    assert max(Counter(to_sorted_tuples(hot_key_df, "owner")).values()) < 70


def test_empty_input(spark):
    index = build_dedup_index(documents(spark, []))
    assert index.groups().collect() == index.kept_documents().collect() == []


def test_sample_dataset_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.EXACT_COPY_GROUPS_SQL, data_dir, "documents")
    assert_same_rows(queries.exact_copy_groups(spark, data_dir), expected)
