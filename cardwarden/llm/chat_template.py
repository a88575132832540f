r"""Format canonical turns as training text with a loss mask and parse them back, using only DataFrame operations.

Each turn is serialized as ``### role: text</turn>`` plus a newline. Backslashes and delimiters inside roles and
texts are replaced with two-character escape sequences, so content cannot open or close a turn and always
round-trips exactly.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from cardwarden.llm.texts import let

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, (":", r"\c"))

_SPANS_PER_CHUNK = 256


def format_turns(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Format each turn separately, without a shuffle. Use this for conversations too long to fit in one value.

    Returns ``conv_id``, ``turn``, ``role``, ``text``, the turn's formatted ``segment`` and, for ``target_role``,
    the ``loss`` span of its escaped text within the segment. Null roles and texts become empty strings.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    header = concat(lit(TURN_START), _replace_all(role, ROLE_ESCAPES), lit(ROLE_END))
    segment = concat(header, _replace_all(text, TEXT_ESCAPES), lit(TURN_END))
    loss_span = _span(F.length(header), F.length("segment") - len(TURN_END))
    formatted = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        segment.alias("segment"),
    )
    return formatted.withColumn("loss", when(role == target_role, loss_span))


def format_chats(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Return one row per conversation with its ``conv_id``, ``formatted`` text and ``loss_mask``.

    The mask lists the text spans of ``target_role`` as end-exclusive code point offsets. Turns are ordered by
    ``turn`` with nulls last, then by role and text; duplicate rows are preserved. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    length = F.length("segment")
    start = (
        F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - length
    )
    loss_span = when(
        col("loss").isNotNull(),
        _span(expr("start + loss.start"), expr("start + loss.end")),
    )
    segments = sort_array(collect_list(struct("start", "segment")))["segment"]
    return (
        format_turns(turns, target_role)
        .withColumn("start", start)
        .groupBy("conv_id")
        .agg(
            array_join(segments, "").alias("formatted"),
            sort_array(collect_list(loss_span)).alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(parts: Column) -> Column:
        role = substr(parts[0], lit(len(TURN_START) + 1))
        return struct(_unescape(role).alias("role"), _unescape(parts[1]).alias("text"))

    segments = array_remove(split(formatted, TURN_END), "")
    return transform(
        transform(segments, lambda segment: split(segment, ROLE_END, 2)), parse_turn
    )


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Concatenate the text spans in ``loss_mask`` without a separator and unescape the result."""

    # Locating a code point scans the string from its start, so slice the spans from short chunks.
    def extract_chunk_spans(spans: Column) -> Column:
        offset = get(spans, 0).start
        chunk = _slice_text(formatted, offset, try_element_at(spans, lit(-1)).end)
        return let(
            chunk,
            lambda text: transform(
                spans,
                lambda span: _slice_text(text, span.start - offset, span.end - offset),
            ),
        )

    chunk_starts = sequence(lit(1), size(loss_mask) + 1, lit(_SPANS_PER_CHUNK))
    span_chunks = transform(
        chunk_starts, lambda start: F.slice(loss_mask, start, _SPANS_PER_CHUNK)
    )
    return _unescape(
        array_join(flatten(transform(span_chunks, extract_chunk_spans)), "")
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return substring(text, start + 1, end - start)


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def _unescape(text: Column) -> Column:
    return _replace_all(
        text, [(escaped, raw) for raw, escaped in reversed(ROLE_ESCAPES)]
    )
