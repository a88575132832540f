"""Standards-compliant JSON parsing that preserves numeric precision, built on ``from_json``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    lit,
    regexp_replace,
    rtrim,
    substr,
    when,
    xxhash64,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

TOKEN_MARKER = ":"

_STRING = r'"((?>[^"\\]*)(?:\\.[^"\\]*)*+)"'
_NUMBER = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+(?:[,\]}]|\z))"
)
# \G anchors at the end of the previous match, so nothing after a malformed token is replaced.
_NEXT_TOKEN = rf'\G([^"0-9-]*+)(?:{_STRING}|{_NUMBER})'


def parse_document(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``. Validate the result with ``is_fully_parsed``, then read its ``value`` field.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text is wrapped in
    an object ending with the text's hash as a sentinel, which the parser reaches only if the text is a single value.
    """
    wrapped = concat(
        lit('{"value":'), text, lit(',"end":'), xxhash64(text).cast("string"), lit("}")
    )
    return from_json(
        wrapped, f"value {data_type}, end bigint, corrupt string", _OPTIONS
    )


def is_fully_parsed(parsed: Column, text: Column) -> Column:
    """Check whether ``parse_document`` consumed all of ``text`` without an error."""
    return (
        parsed["end"].isNotNull()
        & parsed["corrupt"].isNull()
        & (parsed["end"] == xxhash64(text))
    )


def starts_with_char(text: Column, character: str) -> Column:
    """Check whether JSON text starts with ``character``, ignoring leading whitespace."""
    return btrim(text, lit(" \t\r\n")).startswith(character)


def mark_tokens(text: Column) -> Column:
    """Prefix each JSON string with ``TOKEN_MARKER`` and convert each number to a string suffixed with it.

    Any value can then be read as a string without losing its original type, and numbers of any length are
    preserved verbatim. Valid JSON stays valid and invalid JSON stays invalid.
    """
    return regexp_replace(text, _NEXT_TOKEN, f'$1"$3{TOKEN_MARKER}$2"')


def parse_array_items(marked: Column) -> Column:
    """Parse a marked value as an array of strings, returning null if it is not an array."""
    return when(marked.startswith("["), from_json(marked, "array<string>"))


def unmark_value(marked: Column, nested: Column) -> Column:
    """Return a marked string, number or boolean as plain text, or ``nested`` for an array or object."""
    return (
        when(marked.startswith(TOKEN_MARKER), substr(marked, lit(2)))
        .when(marked.startswith("[") | marked.startswith("{"), nested)
        .otherwise(rtrim(marked, lit(TOKEN_MARKER)))
    )
