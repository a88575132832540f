"""Normalize chat data from different layouts into canonical turns, using only DataFrame operations.

A layout is identified by its fingerprint: the hash of its sorted, nested field paths, where ``[]`` marks
an array. The fingerprint selects a declarative mapping, so adding a layout only requires a new ``Layout`` entry.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    from_json,
    inline,
    inline_outer,
    lit,
    map_from_arrays,
    sha2,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from cardwarden.llm.texts import let, string_array


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for a single turn, or for one turn per element of the array at ``each``.

    The text is read from the path ``text``, with ``addition`` appended if present. The role is either fixed or
    read from ``role_at`` and mapped through ``aliases``. An ``optional`` turn is dropped if it has no text.
    """

    text: str
    role: str | None = None
    role_at: str | None = None
    each: str | None = None
    addition: str | None = None
    optional: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)

    def full(self, *paths: str | None) -> set[str]:
        return {
            f"{self.each}[].{path}" if self.each else path for path in paths if path
        }


@dataclass(frozen=True)
class Layout:
    """Ordered turn mappings for a record. If ``position`` is set, each record is one turn, indexed by that field."""

    name: str
    turns: tuple[TurnSpec, ...]
    position: str | None = None

    @property
    def paths(self) -> set[str]:
        """The field paths that a record must have."""
        required_paths = [
            spec.full(spec.text, spec.role_at)
            for spec in self.turns
            if not spec.optional
        ]
        return set().union(*required_paths, filter(None, [self.position]))

    @property
    def readable_paths(self) -> set[str]:
        return self.paths.union(
            *(spec.full(spec.text, spec.addition) for spec in self.turns)
        )


_SYSTEM_TURN = TurnSpec("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    Layout("turn_rows", (TurnSpec("text", role_at="role"),), position="turn"),
    Layout(
        "message_parts",
        (
            _SYSTEM_TURN,
            TurnSpec(
                "content[].text", role_at="role", each="messages", aliases=_ROLE_ALIASES
            ),
        ),
    ),
    Layout(
        "messages",
        (
            _SYSTEM_TURN,
            TurnSpec("content", role_at="role", each="messages", aliases=_ROLE_ALIASES),
        ),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            TurnSpec(
                "value", role_at="from", each="conversations", aliases=_ROLE_ALIASES
            ),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec("instruction", "user", addition="input"),
            TurnSpec("output", "assistant"),
        ),
    ),
    Layout(
        "prompt_completion",
        (_SYSTEM_TURN, TurnSpec("prompt", "user"), TurnSpec("completion", "assistant")),
    ),
    Layout(
        "prompt_response",
        (_SYSTEM_TURN, TurnSpec("prompt", "user"), TurnSpec("response", "assistant")),
    ),
)


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path to every leaf field of a schema, such as ``messages[].role``."""
    if isinstance(data_type, StructType):
        for child in data_type:
            yield from field_paths(
                child.dataType, f"{prefix}.{child.name}" if prefix else child.name
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def detect_layout(schema: StructType, layouts: Sequence[Layout] = LAYOUTS) -> Layout:
    """Return the layout matching the schema's fingerprint, ignoring paths that no layout requires.

    If the schema mixes fields from several layouts, fall back to the first whose required paths are all present.
    """
    paths = set(field_paths(schema)) & _layout_paths(layouts)
    layouts_by_fingerprint = {
        fingerprint(layout.paths): layout for layout in reversed(layouts)
    }
    for candidate in (paths, *(paths & layout.paths for layout in layouts)):
        if layout := layouts_by_fingerprint.get(fingerprint(candidate)):
            return layout
    raise ValueError(f"No chat layout has the fields {sorted(field_paths(schema))}")


def normalize_turns(chats: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Convert chats in any of the ``layouts`` to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The input must have a ``conv_id`` column. Null roles and texts become empty strings, a null message array
    yields no turns, and duplicate rows are preserved. Columns that the layout doesn't use are ignored.
    """
    layout = detect_layout(chats.schema, layouts)
    turns = _extract_turns(layout, col("record"), set(field_paths(chats.schema)))
    return chats.select("conv_id", struct("*").alias("record")).select(
        "conv_id", inline(turns)
    )


def normalize_json_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Normalize a ``json`` column like ``normalize_turns``, detecting each row's layout and adding it as ``layout``.

    No records are dropped: one without turns yields a row with null turn fields. Its ``layout`` is also null
    if no layout matches.
    """
    required_paths = sorted(_layout_paths(layouts))

    def find_present_paths(record: Column) -> Column:
        values = (
            try_variant_get(record, "$." + path.replace("[]", "[0]"), "variant")
            for path in required_paths
        )
        return array_compact(
            array(
                *(
                    when(value.isNotNull(), path)
                    for value, path in zip(values, required_paths)
                )
            )
        )

    def detect_layout_name(paths: Column) -> Column:
        names_by_fingerprint = {
            fingerprint(layout.paths): layout.name for layout in reversed(layouts)
        }
        name_map = map_from_arrays(
            string_array(list(names_by_fingerprint)),
            string_array(list(names_by_fingerprint.values())),
        )
        candidates = (
            paths,
            *(
                array_intersect(paths, string_array(list(layout.paths)))
                for layout in layouts
            ),
        )
        return coalesce(
            *(
                name_map[sha2(array_join(candidate, "\n"), 256)]
                for candidate in candidates
            )
        )

    def parse_with_layout(layout: Layout) -> Column:
        record = from_json("json", _schema_from_paths(layout.readable_paths))
        return let(
            record, lambda parsed: _extract_turns(layout, parsed, layout.readable_paths)
        )

    layout_name = let(
        let(try_parse_json("json"), find_present_paths), detect_layout_name
    )
    turns = coalesce(
        *(
            when(col("layout") == layout.name, parse_with_layout(layout))
            for layout in layouts
        )
    )
    return records.select("conv_id", "json", layout_name.alias("layout")).select(
        "conv_id", inline_outer(turns), "layout"
    )


def _layout_paths(layouts: Sequence[Layout]) -> set[str]:
    return set().union(*(layout.paths for layout in layouts))


def _extract_turns(layout: Layout, record: Column, available_paths: set[str]) -> Column:
    """Extract a record's turns as an array of (turn, role, text) structs."""

    def build_turns(spec: TurnSpec) -> Column:
        def to_turn_struct(source: Column) -> Column:
            role = (
                lit(spec.role)
                if spec.role_at is None
                else _text_at(source, spec.role_at)
            )
            if spec.aliases:
                aliases = map_from_arrays(
                    lit(list(spec.aliases)), lit(list(spec.aliases.values()))
                )
                role = coalesce(aliases[role], role)
            text = _text_at(source, spec.text)
            if spec.full(spec.addition) & available_paths:
                extra_text = _text_at(source, spec.addition)
                text = concat_ws("\n\n", text, when(extra_text != "", extra_text))
            return struct(role.alias("role"), text.alias("text"))

        turns = (
            transform(_value_at(record, spec.each), to_turn_struct)
            if spec.each
            else array(to_turn_struct(record))
        )
        return F.filter(turns, lambda turn: turn.text != "") if spec.optional else turns

    def add_turn_index(turn: Column, index: Column) -> Column:
        index = _value_at(record, layout.position) if layout.position else index
        return struct(
            index.try_cast("long").alias("turn"),
            turn.role.alias("role"),
            turn.text.alias("text"),
        )

    turn_arrays = [
        build_turns(spec)
        for spec in layout.turns
        if spec.full(spec.text) <= available_paths
    ]
    return transform(flatten(array_compact(array(*turn_arrays))), add_turn_index)


def _value_at(source: Column, path: str) -> Column:
    for name in filter(None, path.split(".")):
        source = source[name]
    return source


def _text_at(source: Column, path: str) -> Column:
    """Return the text at ``path``, joining values with newlines if the path traverses arrays. Never null."""
    prefix, array_marker, subpath = path.partition("[]")
    value = _value_at(source, prefix)
    texts = (
        transform(value, lambda element: _text_at(element, subpath))
        if array_marker
        else value.cast("string")
    )
    return concat_ws("\n", texts)


def _schema_from_paths(paths: Iterable[str]) -> DataType:
    """Build a schema with string leaf fields from ``paths``. This is the inverse of ``field_paths``."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in sorted(filter(None, paths)):
        name, _, rest = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(rest)
    schema = StructType()
    for name, rest in subpaths_by_field.items():
        schema.add(
            name.removesuffix("[]"),
            (
                ArrayType(_schema_from_paths(rest))
                if name.endswith("[]")
                else _schema_from_paths(rest)
            ),
        )
    return schema if subpaths_by_field else StringType()
