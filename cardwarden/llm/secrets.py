"""Detect credentials in text using known regex patterns and entropy thresholds."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cardwarden.llm.texts import text_or_empty
from cardwarden.runtime import register_pickle_by_value


class PatternRule(NamedTuple):
    """Flags each leftmost non-overlapping match whose capture ``group`` has at least ``min_length`` characters.

    The finding spans that group. With ``whole_match`` it spans the full match, e.g. including the variable name.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span(0 if self.whole_match else self.group)


class EntropyRule(NamedTuple):
    """Flags each sliding ``window`` in a run of ``characters`` with at least ``min_bits`` of entropy per character.

    Runs that fully match a pattern in ``allowed`` are skipped. A ``fallback`` rule reports a span only if no
    finding from an earlier rule fully contains it.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    allowed: tuple[str, ...] = ()
    fallback: bool = False

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text):
            if any(re.fullmatch(pattern, match[0]) for pattern in self.allowed):
                continue
            merged: list[list[int]] = []
            for start, entropy in enumerate(
                sliding_entropy(match[0], self.window), match.start()
            ):
                if entropy >= self.min_bits - 1e-9:
                    if not merged or merged[-1][1] < start:
                        merged.append([start, start])
                    merged[-1][1] = start + self.window
            yield from map(tuple, merged)


# High-entropy false positives: numbers, words and identifiers built from them, UUIDs, integrity
# hashes, alphabets and documentation placeholders.
ALLOW_LIST = (
    r"[0-9_/+=-]+",
    r"[a-z_/+=-]+|[A-Z_/+=-]+|(?:[A-Z]?[a-z]{2,}+[_/+=-]*+)++",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"sha(?:1|256|384|512)-.*",
    r"(?i).*(?:abcdefghij|0123456789|example|placeholder|changeme).*",
)
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERN_RULES = (
    PatternRule("assign", _ASSIGNMENT, 6, group=2),
    PatternRule("access", r"AKIA[A-Z0-9]+", 20),
    PatternRule("hex", r"[0-9a-f]{24,}", 24),
)
# In a 20-character window, identifiers and paths that contain digits can have as much entropy as a key.
_NUMBERED_WORD = r"[a-z]+[0-9]+"
_ONE_CASE_OR_NUMBERED_NAME = r"[^A-Z]+|[^a-z]+|(?:[A-Za-z][a-z]{2,}+|[0-9_/+-]++)++"
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9a-fA-F", 16, 3.0, ALLOW_LIST),
    EntropyRule("entropy_base32", "A-Z2-7", 20, 3.6, ALLOW_LIST),
    EntropyRule("entropy_base64", "A-Za-z0-9+/_-", 24, 4.0, ALLOW_LIST),
    # The mean entropy of 20 random characters is 3.84 bits for base36 and 4.04 for base64. Each threshold is three
    # standard deviations below the mean.
    EntropyRule(
        "entropy_base36",
        "a-z0-9",
        20,
        3.3,
        (*ALLOW_LIST, _NUMBERED_WORD),
        fallback=True,
    ),
    EntropyRule(
        "entropy_base64",
        "A-Za-z0-9+/_-",
        20,
        3.6,
        (*ALLOW_LIST, _ONE_CASE_OR_NUMBERED_NAME),
        fallback=True,
    ),
)

_FINDINGS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[PatternRule | EntropyRule] = PATTERN_RULES + ENTROPY_RULES,
) -> DataFrame:
    """Add ``secrets``: the kind, start and end (code points, end exclusive) of each finding in the full ``text``.

    Findings are ordered by start, then by rule, and may overlap across rules. Null or empty text has no findings.
    An existing ``secrets`` column is replaced; other columns and duplicate rows pass through without a shuffle.
    Rule patterns must be compatible with both Python's ``re`` and RE2, which is used to prefilter the texts.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secrets(texts: pa.Array) -> pa.Array:
        findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for rule in rules:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            ).to_pylist():
                spans = rule.spans(texts[row].as_py())
                if isinstance(rule, EntropyRule) and rule.fallback:
                    spans = _drop_contained_spans(
                        spans, [finding[1:] for finding in findings[row]]
                    )
                findings[row] += [(rule.kind, *span) for span in spans]
        return pa.array(
            [
                sorted(row_findings, key=lambda finding: finding[1])
                for row_findings in findings
            ],
            _FINDINGS,
        )

    return documents.withColumn(
        "secrets", find_secrets(make_valid_utf8(text_or_empty()))
    )


def sliding_entropy(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each window, in bits. Each step updates two counts, regardless of window size."""
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for position, char_in in enumerate(text):
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if position >= window_size - 1:
            yield math.log2(window_size) - total / window_size
            char_out = text[position - window_size + 1]
            counts[char_out] -= 1
            total += terms[counts[char_out]] - terms[counts[char_out] + 1]


def _drop_contained_spans(
    spans: Iterator[tuple[int, int]], existing: Sequence[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield the ``spans`` not contained in any ``existing`` span. ``spans`` must be in ascending order."""
    pending = sorted(existing, reverse=True)
    max_end = 0
    for start, end in spans:
        while pending and pending[-1][0] <= start:
            max_end = max(max_end, pending.pop()[1])
        if end > max_end:
            yield start, end


register_pickle_by_value(__name__)
