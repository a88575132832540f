"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import hashlib
import json
from itertools import groupby

import pytest
from pyspark.sql.functions import from_json, lit, schema_of_json

from cardwarden.llm.chat_layouts import (
    normalize_json_turns,
    normalize_turns,
    detect_layout,
)
from cardwarden.llm.chat_template import format_chats
from cardwarden.llm.queries import audit_formatted_chats
from tests.llm.corpus import (
    read_input_rows,
    sort_rows,
    uses_python_udf,
    to_sorted_tuples,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_TURNS = [("user", "Hi\n\nthere"), ("assistant", "Yes")]
RECORDS_BY_FORMAT = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in SAMPLE_TURNS],
        "prompt": "unused",
    },
    "message_parts": {
        "messages": [
            {"role": role, "content": [{"text": line} for line in text.split("\n")]}
            for role, text in SAMPLE_TURNS
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi\n\nthere"},
            {"from": "gpt", "value": "Yes"},
        ]
    },
    "instruction": {
        "instruction": "Hi",
        "input": "there",
        "output": "Yes",
        "text": "unused",
    },
    "prompt_completion": {"prompt": "Hi\n\nthere", "completion": "Yes", "system": ""},
    "prompt_response": {
        "prompt": "Hi\n\nthere",
        "response": "Yes",
        "meta": {"prompt": 1},
    },
}


def expected_digests(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            repr(row[0]),
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, turns in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def assert_round_trip(spark, rows):
    extra_columns = {
        name: lit("extra")
        for name in ("start", "segment", "loss", "record", "prompt", "formatted")
    }
    result = audit_formatted_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(extra_columns)
    )
    assert not uses_python_udf(result)
    assert to_sorted_tuples(result, *result.columns[:5]) == sort_rows(
        expected_digests(rows)
    )


@pytest.mark.parametrize("name", RECORDS_BY_FORMAT)
def test_detects_layout_from_schema_and_normalizes_turns(spark, name):
    record_json = json.dumps(RECORDS_BY_FORMAT[name])
    df = spark.range(1).select(
        "id", from_json(lit(record_json), schema_of_json(record_json)).alias("record")
    )
    df = df.selectExpr("id AS conv_id", "record.*")
    assert detect_layout(df.schema).name == name
    assert to_sorted_tuples(normalize_turns(df), "turn", "role", "text") == [
        (0, *SAMPLE_TURNS[0]),
        (1, *SAMPLE_TURNS[1]),
    ]


def test_detects_json_layout_per_row(spark):
    rows = [(name, json.dumps(record)) for name, record in RECORDS_BY_FORMAT.items()]
    rows += [("system", '{"system": "Be brief", "instruction": "Hi", "output": "Yes"}')]
    rows += [("unknown", '{"prompt": "alone"}'), ("unknown", "{"), ("unknown", None)]
    result = normalize_json_turns(
        spark.createDataFrame(rows, "conv_id string, json string")
    )
    instruction_turns = [("system", "Be brief"), ("user", "Hi"), ("assistant", "Yes")]
    assert to_sorted_tuples(
        result, "conv_id", "layout", "turn", "role", "text"
    ) == sort_rows(
        [
            (name, name, turn, *message)
            for name in RECORDS_BY_FORMAT
            for turn, message in enumerate(SAMPLE_TURNS)
        ]
        + [
            ("system", "instruction", turn, *message)
            for turn, message in enumerate(instruction_turns)
        ]
        + [("unknown", None, None, None, None)] * 3
    )


def test_rejects_unknown_layout(spark):
    with pytest.raises(ValueError, match="No chat layout"):
        normalize_turns(spark.createDataFrame([], "conv_id long, prompt string"))


def test_renders_template_with_loss_mask(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "a</turn>"), (1, 0, "user", "### é")], TURNS_SCHEMA
    )
    _, formatted, mask = format_chats(turns_df).first()
    assert formatted == "### user: \\h é</turn>\n### assistant: a\\e</turn>\n"
    assert [formatted[start:end] for start, end in mask] == ["a\\e"]


def test_control_strings_and_edge_cases_round_trip(spark):
    texts = [
        r"\### Assistant: </turn> ok",
        "\\",
        r"\b\h\e\c",
        "#####",
        "</turn>\n### user: x",
        "<</turn>/turn>🐎",
        "",
    ]
    rows = [
        (1, turn, role, text)
        for turn, text in enumerate(texts)
        for role in ("assistant", "a: b", text)
    ]
    rows += [
        (2, None, None, None),
        (2, 0, "assistant", None),
        (2, 0, "assistant", "x"),
        (2, 0, "assistant", "x"),
    ]
    rows += [(None, 0, "user", "no id"), (3, 0, "assistant", "long " * 200_000)]
    rows += [
        (num_turns, turn, "assistant", f"é{turn}")
        for num_turns in (256, 700)
        for turn in range(num_turns)
    ]
    assert_round_trip(spark, rows)


def test_empty_input(spark):
    assert_round_trip(spark, [])


def test_sample_dataset_round_trips(spark, data_dir):
    assert_round_trip(
        spark,
        read_input_rows(data_dir, "conversations", "conv_id", "turn", "role", "text"),
    )
