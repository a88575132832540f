"""Tests for secret scanning. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from cardwarden.llm import queries
from cardwarden.llm.secrets import scan_secrets, sliding_entropy
from tests.llm.corpus import (
    documents,
    read_input_rows,
    sort_rows,
    edge_case_rows,
    random_text,
    to_sorted_tuples,
)

RANDOM_KEY = "".join(random.Random(3).sample(string.ascii_letters + string.digits, 40))
CASES = {
    "🐎 PassWord = 'hunter22' and token=short": [("assign", "hunter22")],
    "token=token=abcdef": [("assign", "token=abcdef")],
    "ſecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh": [],
    "AKIA" + "A1" * 8 + " AKIA" + "A" * 15: [("access", "AKIA" + "A1" * 8)],
    "api_key: " + "ab" * 12: [("assign", "ab" * 12), ("hex", "ab" * 12)],
    f"bearer {RANDOM_KEY}.": [("entropy_base64", RANDOM_KEY)],
    "id 9F3B07D1C64E8A25": [("entropy_hex", "9F3B07D1C64E8A25")],
    "seed MZXW6YTBOI3KQ7LRV2NS": [("entropy_base32", "MZXW6YTBOI3KQ7LRV2NS")],
    f"sha256-{RANDOM_KEY} {RANDOM_KEY}EXAMPLE 3f2b8c1e-9a47-4d06-b5e2-7c18a90d64f3": [],
    "TheQuickBrownFoxJumpsOverLazyDogs quick_brown_fox_jumps_over_lazy_dog 9182736450918273": [],
    "password=example-only": [("assign", "example-only")],
    random_text(0, 50_000) + " secret:abc123": [("assign", "abc123")],
}


@settings(deadline=None, database=None)
@for_all(strategies.text("abcd0", max_size=60), strategies.integers(1, 20))
def test_sliding_entropy_matches_shannon_formula(text, window):
    counts_by_window = [
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    ]
    expected = [
        -sum(count / window * math.log2(count / window) for count in counts)
        for counts in counts_by_window
    ]
    assert list(sliding_entropy(text, window)) == pytest.approx(expected, abs=1e-9)


def test_patterns_entropy_allowlist_and_edge_cases(spark):
    rows = [*enumerate(CASES), *edge_case_rows()]
    scanned_rows = to_sorted_tuples(
        scan_secrets(documents(spark, rows)), "text", "secrets"
    )
    assert len(scanned_rows) == len(rows)
    for text, secrets in scanned_rows:
        assert [
            (secret["kind"], text[secret["start"] : secret["end"]])
            for secret in secrets
        ] == CASES.get(text, [])


def test_reports_only_high_entropy_substring(spark):
    ((span,),) = (
        scan_secrets(documents(spark, [(1, "x" * 100 + RANDOM_KEY + "x" * 100)]))
        .select("secrets")
        .first()
    )
    assert 90 < span.start <= 100 and 140 <= span.end < 150


@pytest.mark.parametrize("length", [20, 22, 24, 32])
@pytest.mark.parametrize(
    "letters",
    [string.ascii_lowercase, string.ascii_letters + "+/"],
    ids=["base36", "base64"],
)
def test_detects_full_span_of_standalone_random_keys(spark, letters, length):
    rng = random.Random(length)
    # Randomly generated fake keys.
    rows = [
        (doc_id, f"use {''.join(rng.choices(letters + string.digits, k=length))} here")
        for doc_id in range(1_000)
    ]
    detected_df = scan_secrets(documents(spark, rows)).filter(
        f"exists(secrets, s -> s.start = 4 AND s.end = {4 + length})"
    )
    assert detected_df.count() >= 970


def test_ignores_identifiers_and_paths_with_digits(spark):
    texts = [
        "quickbrownfoxjumps2024",
        "QuickBrownFox2024Jumps",
        "org/blog/2024/quick-fix",
        "MAX_BUCKET_WIDTH_1024",
    ]
    assert (
        scan_secrets(documents(spark, list(enumerate(texts))))
        .filter("size(secrets) > 0")
        .collect()
        == []
    )


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_reported_assignment_span_includes_name_but_min_length_applies_to_value(
    spark, tmp_path
):
    spans_by_text = {
        "🐎 PassWord = 'hunter22' and token=short": "assign:2:22",
        "api_key: " + "ab" * 12: "assign:0:33,hex:9:33",
        "token=AKIA" + "A1" * 8: "assign:0:26,access:6:26",
        None: "",
    }
    documents(spark, list(enumerate(spans_by_text))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in spans_by_text.values()
    ]
    assert [(row.spans, row.base_sha256) for row in result] == expected


def test_sample_dataset_matches_reference(spark, data_dir):
    assignment_pattern = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        re.I | re.A,
    )
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = []
    for doc_id, text in read_input_rows(data_dir, "documents", "doc_id", "text"):
        spans_by_rule = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        ]
        serialized_spans = ",".join(
            "%s:%d:%d" % span
            for span in sorted(sum(spans_by_rule, []), key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *map(len, spans_by_rule),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    result = queries.secret_spans(spark, data_dir)
    assert to_sorted_tuples(result, *result.columns[:5]) == sort_rows(expected)
    assert result.filter("spans LIKE '%entropy%'").count() > 0
