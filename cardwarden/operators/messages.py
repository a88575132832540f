"""Encode and decode topic messages: one payment per self-describing JSON envelope, usually double-encoded.

    "{\\"columns\\": [\\"cc_num\\", \\"amt\\", ...], \\"data\\": [[4000123, 12.5, ...]]}"

All transformations are projections, so they support both batch and streaming DataFrames.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    expr,
    from_json,
    get,
    isnull,
    lit,
    replace,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from cardwarden.functions.strict_json import (
    TOKEN_MARKER,
    is_fully_parsed,
    parse_array_items,
    mark_tokens,
    starts_with_char,
    parse_document,
    unmark_value,
)
from cardwarden.operators.columns import compute_once, fill_defaults
from cardwarden.operators.conform import conform_payments
from cardwarden.schema import DEFAULT_TEXT_LIMIT, LABEL, MESSAGE_FIELDS

OK = "ok"

_NAMES = f"{TOKEN_MARKER}columns"
_RECORDS = f"{TOKEN_MARKER}data"
_TYPED_ENVELOPE_SCHEMA = (
    f"struct<`{_NAMES}`: array<string>, `{_RECORDS}`: array<array<string>>>"
)
_FALLBACK_ENVELOPE_SCHEMA = f"struct<`{_NAMES}`: string, `{_RECORDS}`: string>"
_LINE_BREAKS_ALLOWED_IN_JSON = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def encode_payment() -> Column:
    """Serialize the current payment row as a single-line message."""
    values = [
        col(name).cast("int") if name == LABEL else col(name) for name in MESSAGE_FIELDS
    ]
    names = json.dumps(list(MESSAGE_FIELDS.values()), separators=(",", ":"))
    record = to_json(array(*(value.cast("variant") for value in values)))
    message = to_json(
        concat(lit(f'{{"columns":{names},"data":['), record, lit("]}")).cast("variant")
    )
    for line_break in _LINE_BREAKS_ALLOWED_IN_JSON:
        message = replace(
            message, lit(line_break), lit(json.dumps(line_break).strip('"'))
        )
    return message


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding ``status``, ``layers``, ``n_records`` and the arrays ``names`` and ``values``.

    ``status`` is ``undecodable`` (not UTF-8 JSON), ``not_object``, ``no_record`` (no names or no first
    record) or ``ok``; all jobs share this classification. The arrays hold strings in the format produced by
    ``mark_tokens``, and ``values`` is the first record.
    """
    document = col("document")
    typed_envelope = col("_usual")
    df = compute_once(_unwrap_payload(messages), {"document": mark_tokens(document)})
    df = compute_once(df, {"_usual": parse_document(document, _TYPED_ENVELOPE_SCHEMA)})
    # Nearly every envelope matches the typed schema. The rest fall back to parsing one nesting level at a time.
    matches_schema = is_fully_parsed(typed_envelope, document) & starts_with_char(
        document, "{"
    )
    df = compute_once(
        df,
        {
            "_any": when(~matches_schema, parse_document(document, "string")),
            "_is_usual": matches_schema,
        },
    )
    matches_schema = col("_is_usual")
    content = col("_any.value")
    members = when(
        content.startswith("{"), from_json(content, _FALLBACK_ENVELOPE_SCHEMA)
    )
    typed_records = typed_envelope["value"][_RECORDS]
    records = parse_array_items(members[_RECORDS])
    df = compute_once(
        df,
        {
            "names": when(matches_schema, typed_envelope["value"][_NAMES]).otherwise(
                parse_array_items(members[_NAMES])
            ),
            "values": when(matches_schema, get(typed_records, 0)).otherwise(
                parse_array_items(get(records, 0))
            ),
            "n_records": when(matches_schema, array_size(typed_records)).otherwise(
                array_size(records)
            ),
        },
    )
    status = (
        when(~matches_schema & ~is_fully_parsed(col("_any"), document), "undecodable")
        .when(~starts_with_char(document, "{"), "not_object")
        .when((array_size("names") > 0) & (array_size("values") > 0), OK)
        .otherwise("no_record")
    )
    return compute_once(df, {"status": status}).drop(
        "document", "_usual", "_any", "_is_usual"
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace each ``payload`` with its ``status`` and, for valid envelopes, the layer and element counts."""
    sizes = {
        "layers": col("layers"),
        "n_names": array_size("names"),
        "n_records": col("n_records"),
        "n_values": array_size("values"),
    }
    return parse_envelopes(messages).select(
        *(name for name in messages.columns if name != "payload"),
        "status",
        *(when(col("status") == OK, size).alias(name) for name, size in sizes.items()),
    )


def extract_envelope_fields(messages: DataFrame) -> DataFrame:
    """Add ``status`` and the fields of each envelope's first record, as strings under the table's column names.

    Names are matched to values by position, truncated to the shorter list. Duplicate names use the last value.
    """
    fields = f"array({', '.join(repr(TOKEN_MARKER + field) for field in MESSAGE_FIELDS.values())})"
    index_from_end = (
        "int(array_position(reverse(slice(names, 1, array_size(`values`))), field))"
    )
    ordered_values = expr(
        f"""if(names = {fields}, `values`, transform({fields},
        field -> try_element_at(slice(`values`, 1, array_size(names)), -nullif({index_from_end}, 0))))"""
    )
    # Replace nested values with a string that exceeds every length limit and is not a valid number, date or boolean.
    strings = transform(
        ordered_values,
        lambda value: unmark_value(value, nested=lit("#" * (DEFAULT_TEXT_LIMIT + 1))),
    )
    return compute_once(parse_envelopes(messages), {"texts": strings}).selectExpr(
        *messages.columns,
        "status",
        *(
            f"get(texts, {index}) AS `{name}`"
            for index, name in enumerate(MESSAGE_FIELDS)
        ),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``status``, the typed payment columns and ``bad_column`` to every message.

    A message without a record has no key, so ``bad_column`` reports the key. Missing labels default to false.
    """
    return fill_defaults(
        conform_payments(extract_envelope_fields(messages)), {LABEL: False}
    )


def envelope_to_payments(messages: DataFrame) -> DataFrame:
    """Return the typed payment and ``bad_column`` for each message that contains a record."""
    return (
        validate_messages(messages)
        .filter(col("status") == OK)
        .drop("payload", "status")
    )


def extract_valid_payments(messages: DataFrame) -> DataFrame:
    """Return the payments that pass schema validation, without deduplicating redeliveries."""
    return (
        envelope_to_payments(messages).filter(isnull("bad_column")).drop("bad_column")
    )


def _unwrap_payload(messages: DataFrame) -> DataFrame:
    """Add ``layers`` (the encoding depth) and ``document`` (the payload text, decoded if it is a JSON string)."""
    text, outer = col("_text"), col("_outer")
    df = compute_once(
        messages, {"_text": try_validate_utf8(col("payload").cast("string"))}
    )
    df = compute_once(
        df,
        {"_outer": when(starts_with_char(text, '"'), parse_document(text, "string"))},
    )
    return df.select(
        *messages.columns,
        when(outer.isNull(), 1).otherwise(2).alias("layers"),
        when(outer.isNull(), text)
        .when(is_fully_parsed(outer, text), outer["value"])
        .alias("document"),
    )
