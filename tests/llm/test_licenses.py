import random
import re
from itertools import groupby, pairwise

import pytest

from cardwarden.llm import queries
from cardwarden.llm.license_templates import TEMPLATES, FULL_LICENSE_TEXTS
from cardwarden.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    read_input_rows,
    sort_rows,
    edge_case_rows,
    random_text,
    uses_python_udf,
    to_sorted_tuples,
)


def reference_bigrams(text):
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def bigrams(text):
    return set(reference_bigrams(text))


TEMPLATE_BIGRAMS = [(name, bigrams(template)) for name, template in TEMPLATES]
NAMED_TEMPLATES = [(name, template) for name, template in TEMPLATES if name]
TEMPLATE_BIGRAM_COUNTS = [len(reference_bigrams(template)) for _, template in TEMPLATES]


def match_licenses_in_windows(text, min_dice):
    text_bigrams = reference_bigrams(text)
    candidates = []
    best_matches = []
    for (name, template), window_size in zip(TEMPLATE_BIGRAMS, TEMPLATE_BIGRAM_COUNTS):
        positions = [
            pos for pos, bigram in enumerate(text_bigrams) if bigram in template
        ]
        for start in positions:
            window = set(text_bigrams[: start + window_size][-window_size:])
            if (
                name
                and (dice := 2 * len(window & template) / (len(window) + len(template)))
                >= min_dice
            ):
                candidates.append(
                    (
                        start,
                        (-dice, -window_size, name),
                        max(pos for pos in positions if pos < start + window_size),
                    )
                )
    for start, rank, end in sorted(candidates):
        if not best_matches or start > best_matches[-1][1]:
            best_matches.append((rank, end))
        elif rank < best_matches[-1][0]:
            best_matches[-1] = (rank, end)
    return [(neg_dice, name) for (neg_dice, _, name), _ in best_matches]


def match_licenses_without_pruning(text, min_dice):
    lines = text.split("\n")
    sentences = [
        sentence
        for part in (text, *lines)
        for sentence in re.split(r"(?<=[.!?])\s+", part)
    ]
    blocks = groupby(
        lines,
        lambda line: line.lstrip(" \t").startswith(("#", "//", "/*", "*", "--", ";")),
    )
    comments = ["\n".join(block) for is_comment, block in blocks if is_comment]
    best_by_license = {}
    for passage in map(
        bigrams, {text, *comments, *re.split(r"\n\s*\n", text), *lines, *sentences}
    ):
        neg_dice, name = min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in TEMPLATE_BIGRAMS
        )
        if name and -neg_dice >= min_dice:
            best_by_license[name] = min(best_by_license.get(name, 0), neg_dice)
    for neg_dice, name in match_licenses_in_windows(text, min_dice):
        best_by_license[name] = min(best_by_license.get(name, 0), neg_dice)
    return [
        {"license": name, "dice": -neg_dice}
        for neg_dice, name in sorted(zip(best_by_license.values(), best_by_license))
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.75, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(1)

    def make_corrupted_license():
        """Return a random license template with some words uppercased, dropped or inserted."""
        words = rng.choice(TEMPLATES)[1].split()
        return " ".join(
            rng.choices([word, word.upper(), "", f"{word} other"], [20, 3, 1, 1])[0]
            for word in words
        )

    separators = ["\n", ". ", "\n\n", " "]
    rows = [
        (
            i,
            rng.choice(separators).join(
                [make_corrupted_license(), random_text(i, 9), make_corrupted_license()]
            ),
        )
        for i in range(200)
    ]
    rows += edge_case_rows()
    result = scan_licenses(documents(spark, rows), min_dice=min_dice)
    assert not uses_python_udf(result)
    expected = [
        (doc_id, match_licenses_without_pruning(text or "", min_dice))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(result, "doc_id", "licenses") == sort_rows(expected)
    assert sum(bool(matches) for _, matches in expected) > 50


def test_distinguishes_similar_notices_at_end_of_long_text(spark):
    notices = [
        "Licensed under CC BY 4.0",
        "LICENCED UNDER CC-BY-NC 4.0!",
        "Released under the hood",
    ]
    rows = [
        (doc_id, f"{random_text(0, 30_000)}. {notice}")
        for doc_id, notice in enumerate(notices)
    ]
    result = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "licenses.license"
    )
    assert to_sorted_tuples(result, "doc_id", "license") == [
        (0, ["CC-BY-4.0"]),
        (1, ["CC-BY-NC-4.0"]),
        (2, []),
    ]


def test_detects_notices_inside_longer_sentences(spark):
    # These notices are synthetic test data.
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        "Copyright 2020 Acme Inc, all rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "Our code is released under the MIT License licensed under CC BY 4.0 are its pictures": [
            "CC-BY-4.0",
            "MIT",
        ],
        "The driving school is licensed under the rules of the city, and all rights of way apply.": [],
        **{
            " ".join([random_text(1, 300), *text.split(), random_text(2, 300)]).replace(
                ". ", " "
            ): [name]
            for name, text in NAMED_TEMPLATES
        },
    }
    result = scan_licenses(documents(spark, list(enumerate(cases))))
    expected = [
        (text, [{"license": name, "dice": 1.0} for name in names])
        for text, names in cases.items()
    ]
    assert to_sorted_tuples(result, "text", "licenses") == sort_rows(expected)


def test_detects_licenses_in_source_files(spark):
    def make_source_file(header, prefix):
        """Build a synthetic source file whose header is commented out with ``prefix``."""
        lines = ["Copyright 2020 A. Nobody", "", *header.split("\n")]
        return "".join(f"{prefix} {line}\r\n" for line in lines) + random_text(
            prefix, 2_000
        )

    cases = [
        *(
            (make_source_file(text, prefix), [name])
            for name, text in FULL_LICENSE_TEXTS.items()
            for prefix in ("#", " *", "//")
        ),
        *((text, [name]) for name, text in FULL_LICENSE_TEXTS.items()),
        (make_source_file("SPDX-License-Identifier: LGPL-2.1", "--"), ["LGPL-2.1"]),
        (make_source_file("SPDX-License-Identifier: EPL-2.0", "--"), []),
        (make_source_file("Licensed under CC BY-NC-SA 4.0", ";"), ["CC-BY-NC-SA-4.0"]),
        (
            make_source_file("note\n" * 50_000 + "Released under the MIT License", "#"),
            ["MIT"],
        ),
    ]
    result = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert [
        row[0] for row in result.orderBy("doc_id").select("licenses.license").collect()
    ] == [names for _, names in cases]


def test_detects_notice_with_only_short_words(spark):
    result = scan_licenses(
        documents(spark, [(1, "CC BY-NC-ND 4.0"), (2, "sa nd cc nc")])
    )
    assert to_sorted_tuples(
        result.selectExpr("doc_id", "licenses.license"), "license"
    ) == [(["CC-BY-NC-ND-4.0"],), ([],)]


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_sample_dataset_matches_reference(spark, data_dir):
    rows = read_input_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            ",".join(
                match["license"] for match in match_licenses_without_pruning(text, 0.75)
            ),
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        queries.stated_licenses(spark, data_dir), "doc_id", "licenses"
    ) == sort_rows(expected)
    assert len({names for _, names in expected}) > 5
