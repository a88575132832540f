"""Licence detection using the Dice coefficient of word bigrams, implemented with native column expressions."""

import math
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    arrays_overlap,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cardwarden.llm.license_templates import TEMPLATES
from cardwarden.llm.texts import let, string_array, text_or_empty

# Delimiters for paragraphs, lines, sentences, and sentences within lines.
_SEGMENT_DELIMITERS = (r"\n\s*\n", r"\n", r"(?<=[.!?])\s+", r"\n|(?<=[.!?])\s+")
# Consecutive lines that start with a comment marker, such as a source file header.
_COMMENT_BLOCK = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;)[^\n]*+\n?)++"
_ROUNDING_TOLERANCE = 1e-9
_MIN_KEYWORD_LENGTH = 4


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.75,
) -> DataFrame:
    """Add a ``licenses`` array with each ``license`` detected in ``text`` and its best ``dice`` score, highest first.

    The full text and each of its comment blocks, paragraphs, lines and sentences are normalised (lowercased,
    alphanumeric tokens only, "licence" mapped to "license") and compared with the (name, text) pairs in ``templates``.
    A segment matches its most similar template if the score is at least ``min_dice``. Ties go to the name that
    sorts first. A template with an empty name is boilerplate shared by several licences and is never reported.

    To detect notices embedded in longer sentences, each named template is also compared with sliding windows of
    the same length. A window starts at one of the template's bigrams, or is shifted left if it would overrun the text.
    When two window matches overlap, only the better one is kept, so a notice doesn't also match similar licences.

    Null or empty texts have no matches. An existing ``licenses`` column is overwritten; other columns and duplicate
    rows are preserved. No shuffle is required.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    # Two sets with a size ratio below this can't reach min_dice, even if one is a subset of the other.
    min_ratio = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
    bigram_sets = [
        (name, _template_bigrams(template_text)) for name, template_text in templates
    ]
    template_array = array(
        *(
            struct(
                lit(name).alias("license"),
                string_array(sorted(map(" ".join, bigrams))).alias("bigrams"),
                lit(len(_tokenize_template(template_text)) - 1).alias("span"),
                lit(math.ceil(len(bigrams) * min_ratio)).alias("least_shared"),
            )
            for (name, bigrams), (_, template_text) in zip(bigram_sets, templates)
        )
    )

    keywords = set().union(
        *(_select_prefilter_keywords(bigrams, min_ratio) for _, bigrams in bigram_sets)
    )
    # Any short word is common in some language, so short keywords only count as part of a template bigram.
    short_keywords = {
        keyword for keyword in keywords if len(keyword) < _MIN_KEYWORD_LENGTH
    }
    bigram_regex = "|".join(
        sorted(
            {
                " ".join(pair)
                for _, bigrams in bigram_sets
                for pair in bigrams
                if short_keywords & set(pair)
            }
        )
    )

    def has_keyword(words: Column) -> Column:
        has_long, has_short = (
            arrays_overlap(words, string_array(sorted(subset)))
            for subset in (keywords - short_keywords, short_keywords)
        )
        return has_long | (has_short & array_join(words, " ").rlike(bigram_regex))

    def find_best_match(bigrams: Column) -> Column:
        def has_comparable_size(template: Column) -> Column:
            return size(bigrams).between(
                size(template.bigrams) * min_ratio, size(template.bigrams) / min_ratio
            )

        def score_template(template: Column) -> Column:
            dice = _dice_coefficient(bigrams, template.bigrams)
            return struct(
                (-dice).alias("order"),
                template.license.alias("license"),
                dice.alias("dice"),
            )

        return array_min(
            transform(F.filter(template_array, has_comparable_size), score_template)
        )

    def deduplicate_by_license(matches: Column) -> Column:
        def get_first_match(name: Column) -> Column:
            return get(
                matches, array_position(matches.license, name).cast("int") - 1
            ).dropFields("order")

        return transform(array_distinct(matches.license), get_first_match)

    text = text_or_empty()
    comments = regexp_extract_all(text, lit(_COMMENT_BLOCK), 0)
    segments = array_distinct(
        concat(
            array(text),
            comments,
            *(split(text, pattern) for pattern in _SEGMENT_DELIMITERS),
        )
    )
    candidates = F.filter(transform(segments, _words), has_keyword)
    matches = transform(transform(candidates, _distinct_bigrams), find_best_match)
    matches = F.filter(
        matches, lambda match: (match.dice >= min_dice) & (match.license != "")
    )

    def detect_licenses(words: Column) -> Column:
        windows = let(
            _ordered_bigrams(words),
            lambda bigrams: _window_matches(
                bigrams, template_array, templates, min_dice
            ),
        )
        licenses = let(
            sort_array(concat(matches, _resolve_overlaps(windows))),
            deduplicate_by_license,
        )
        return when(has_keyword(words), licenses).otherwise(array())

    return documents.withColumn("licenses", let(_words(text), detect_licenses))


def _window_matches(
    bigrams: Column,
    template_array: Column,
    templates: Sequence[tuple[str, str]],
    min_dice: float,
) -> Column:
    """Return each window of ``bigrams`` that matches a template, with its ``first`` and ``last`` matching positions."""
    vocabulary = sorted(
        {
            " ".join(pair)
            for _, template_text in templates
            for pair in _template_bigrams(template_text)
        }
    )

    def match_template(template: Column, known_bigrams: Column) -> Column:
        def score_window(first: Column, window: Column, start: Column) -> Column:
            dice = _dice_coefficient(array_distinct(window), template.bigrams)
            last = start + array_max(_matching_positions(window, template.bigrams))
            rank = struct(
                (-dice).alias("order"),
                (-template.span).alias("longer"),
                template.license.alias("license"),
            )
            return when(
                dice >= min_dice,
                struct(first.alias("first"), rank.alias("rank"), last.alias("last")),
            )

        def match_at(first: Column) -> Column:
            start = greatest(least(first, size(bigrams) - template.span), lit(0))
            return let(
                F.slice(bigrams, start + 1, template.span),
                lambda window: score_window(first, window, start),
            )

        def scan_windows(shared: Column) -> Column:
            return when(
                size(shared) >= template.least_shared,
                transform(_matching_positions(bigrams, shared), match_at),
            )

        return let(array_intersect(template.bigrams, known_bigrams), scan_windows)

    def match_all_templates(known_bigrams: Column) -> Column:
        candidates = F.filter(
            template_array,
            lambda template: (template.license != "")
            & (size(known_bigrams) >= template.least_shared),
        )
        return flatten(
            array_compact(
                transform(
                    candidates, lambda template: match_template(template, known_bigrams)
                )
            )
        )

    return array_compact(
        let(array_intersect(bigrams, string_array(vocabulary)), match_all_templates)
    )


def _resolve_overlaps(windows: Column) -> Column:
    """Scan windows from left to right, keep the better of each overlapping pair, and return the distinct matches."""

    def flush(acc: Column) -> Column:
        return array_union(acc.kept, array(acc.best.rank))

    def merge(acc: Column, window: Column) -> Column:
        overlaps = window.first <= acc.best.last
        accepted = when(overlaps, acc.kept).otherwise(flush(acc))
        best = when(overlaps & (acc.best.rank <= window.rank), acc.best).otherwise(
            window
        )
        return struct(accepted.alias("kept"), best.alias("best"))

    def to_match(rank: Column) -> Column:
        return struct(
            rank.order.alias("order"),
            rank.license.alias("license"),
            (-rank.order).alias("dice"),
        )

    rank_type = "struct<order: double, longer: int, license: string>"
    null_window = lit(None).cast(f"struct<first: int, rank: {rank_type}, last: int>")
    initial_acc = struct(
        array().cast(f"array<{rank_type}>").alias("kept"), null_window.alias("best")
    )
    return transform(
        array_compact(aggregate(sort_array(windows), initial_acc, merge, flush)),
        to_match,
    )


def _matching_positions(bigrams: Column, targets: Column) -> Column:
    return array_compact(
        transform(bigrams, lambda bigram, i: when(array_contains(targets, bigram), i))
    )


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * size(array_intersect(left, right)) / (size(left) + size(right))


def _words(text: Column) -> Column:
    normalised = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _ordered_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda word, i: concat_ws(" ", words[i], word))


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_ordered_bigrams(words))


def _tokenize_template(template_text: str) -> list[str]:
    return re.findall(r"[^\W_]+", template_text.lower().replace("licence", "license"))


def _template_bigrams(template_text: str) -> set[tuple[str, str]]:
    bigrams = set(pairwise(_tokenize_template(template_text)))
    if not bigrams:
        raise ValueError(f"A licence template needs two words: {template_text!r}")
    return bigrams


def _select_prefilter_keywords(
    bigrams: set[tuple[str, str]], min_ratio: float
) -> set[str]:
    """Select a template's longest words until too few bigrams remain for a text to match without one of them."""
    min_shared = math.ceil(len(bigrams) * min_ratio)
    keywords = set()
    while len(bigrams) >= min_shared:
        keyword = max(
            (word for bigram in bigrams for word in bigram),
            key=lambda word: (len(word), word),
        )
        keywords.add(keyword)
        bigrams = {bigram for bigram in bigrams if keyword not in bigram}
    return keywords
