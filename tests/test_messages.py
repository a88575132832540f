import json
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardwarden.operators.messages import (
    validate_messages,
    decode_messages,
    envelope_to_payments,
)
from cardwarden.operators.topic_audit import profile_message_fields
from cardwarden.queries.streams import publish_payment_messages
from cardwarden.schema import MESSAGE_FIELDS, SCORING_TABLE
from cardwarden.sources.datasets import stream_dataset
from cardwarden.sources.topic import Sink, from_kafka_records, read_published
from cardwarden.streaming.ingestion import ingest_payment_stream, publish_payments
from tests.awkward_data import payment
from tests.by_hand import open_message
from tests.support import (
    assert_same_rows,
    timestamp_at,
    encoded,
    make_encoded_message,
    make_dataframe,
    collect_as_map,
    append_dataset_file,
    messages,
    collect_rows,
    run_sql,
)

VALID_PAYLOAD = '{"columns": ["trans_num", "amt"], "data": [["t", 1]]}'

# Synthetic envelopes that are valid JSON but are often rejected by parsers.
EDGE_CASE_PAYLOADS = [
    '{"columns":["trans_num","amt","meta"],"data":[["a",1,{"a":1,"a":2}]]}',
    '{"columns":["trans_num","amt"],"data":[["b",1],[{"a":1,"a":2}]]}',
    '{"columns":["trans_num","amt","meta"],"data":[["c",1,%s]]}' % ("7" * 1_200),
    '{"columns":["trans_num","amt",{"a":1,"a":2}],"data":[["d",1,":"],%s]}'
    % ("7" * 1_200),
]

# Synthetic malformed and edge-case messages, grouped by expected status.
MESSAGES_BY_STATUS = {
    "undecodable": [
        *(
            None,
            b"",
            b" ",
            b"\xff",
            b"\xef\xbb\xbf{}",
            encoded(""),
            encoded(VALID_PAYLOAD) + b'""',
            encoded(VALID_PAYLOAD[:-1]),
        ),
        *(
            encoded(VALID_PAYLOAD + suffix, layers)
            for suffix in (" x", "}", "{}", ',"end":0}')
            for layers in (1, 2)
        ),
        *(
            encoded(VALID_PAYLOAD.replace("1", number))
            for number in ("NaN", "01", "1.", "+1", "1,", "1 2", "'1'")
        ),
        encoded("{1: 2}"),
    ],
    "not_object": [
        b"null",
        b"5" * 1_200,
        b"[{}]",
        encoded("503"),
        encoded("true"),
        encoded(VALID_PAYLOAD, 3),
    ],
    "no_record": [
        *(
            encoded(VALID_PAYLOAD.replace('[["t", 1]]', data))
            for data in ("[]", "[[]]", "[1]", "null", '"[[1]]"', '["[1]"]')
        ),
        *(
            encoded(VALID_PAYLOAD.replace('["trans_num", "amt"]', names))
            for names in ("[]", '"[1]"', "{}")
        ),
        encoded(VALID_PAYLOAD.replace("data", "Data")),
    ],
    "ok": [
        *map(encoded, EDGE_CASE_PAYLOADS),
        encoded(f"\n {VALID_PAYLOAD} \t", 1),
        encoded(VALID_PAYLOAD.replace("]]", "], 5]")),
        encoded(VALID_PAYLOAD.replace("data", "d\\u0061ta")),
        encoded(VALID_PAYLOAD.replace("{", '{"index": {"a": 1, "a": 2}, "data": 0, ')),
    ],
}


def topic(spark, payloads):
    return make_dataframe(spark, "payment_messages", messages(payloads))


def test_assigns_expected_status_to_each_message(spark):
    cases = [
        (payload, status)
        for status, payloads in MESSAGES_BY_STATUS.items()
        for payload in payloads
    ]
    messages_df = topic(spark, [payload for payload, _ in cases])
    for decoded_df in (decode_messages(messages_df), validate_messages(messages_df)):
        statuses = collect_as_map(decoded_df, "msg_offset", "status")
        assert [
            (payload, statuses[offset]) for offset, (payload, _) in enumerate(cases)
        ] == cases


def test_ingests_valid_json_edge_cases(spark, warehouse, tmp_path):
    append_dataset_file(
        tmp_path, "payment_messages", messages(map(encoded, EDGE_CASE_PAYLOADS))
    )
    ingest_payment_stream(
        warehouse, stream_dataset(spark, str(tmp_path), "payment_messages")
    ).awaitTermination()
    assert collect_as_map(
        warehouse.read(SCORING_TABLE), "trans_num", "amount"
    ) == dict.fromkeys("abcd", 1)


def test_maps_fields_by_position_and_preserves_raw_text(spark):
    def parse_first_record(names, values):
        payload = encoded(
            f'{{"columns": {json.dumps(names)}, "data": [[{values}], ["other"]]}}'
        )
        (row,) = collect_rows(
            envelope_to_payments(topic(spark, [payload])).drop("msg_offset", "sent_at")
        )
        assert row.pop("is_fraud") is False
        return {name: value for name, value in row.items() if value is not None}

    assert parse_first_record(
        ["cc_num", "zip", "job", "trans_num"],
        '1097313294314280029.0, 1.50e1, "[1, 2]", ""',
    ) == {
        "cc_num": 1097313294314280029,
        "zip": "1.50e1",
        "job": "[1, 2]",
        "trans_num": "",
    }
    assert parse_first_record(
        ["amt", "trans_num", "amt", "Amt", "amt"], "1, true, 2, 3"
    ) == {"amount": Decimal(2), "trans_num": "true"}
    assert parse_first_record(["trans_num", "job"], '"t", [1, 2], "surplus"') == {
        "trans_num": "t",
        "bad_column": "job",
    }


def test_decoder_matches_strict_json_parser_on_fuzzed_messages(spark):
    rng = random.Random(3)
    text = (
        '{"columns":["trans_num","amt","cc_num","job","zip","is_fraud","amt"],"index":[7],'
        '"data":[["t\\"1,",-1.5e2,4000000000000000123,"a\\\\",10.50,true,0.125],[]]}'
    )
    tokens = [
        *'{}[]",:\\ 0-.eE\n',
        "null",
        "12",
        '"x"',
        "[]",
        '{"a":1}',
        '{"a":1,"a":2},',
        '[{"a":1,"a":2}]',
        "",
    ]

    def mutate(json_text):
        for _ in range(rng.randint(0, 2)):
            start = rng.randrange(len(json_text) + 1)
            json_text = (
                json_text[:start]
                + rng.choice(tokens)
                + json_text[start + rng.choice([0, 0, 1, 4]) :]
            )
        return json_text

    payloads = [encoded(mutate(text), rng.choice([1, 2])) for _ in range(5_000)]
    payloads += [mutate(json.dumps(text)).encode() for _ in range(2_000)]
    messages_df = topic(spark, payloads).drop("sent_at")
    expected = list(map(open_message, payloads))

    statuses = collect_as_map(decode_messages(messages_df), "msg_offset", "status")
    assert [
        payloads[offset]
        for offset, (status, _) in enumerate(expected)
        if statuses[offset] != status
    ] == []
    expected_payments = [
        {"msg_offset": offset, **row} for offset, (_, row) in enumerate(expected) if row
    ]
    assert_same_rows(envelope_to_payments(messages_df), expected_payments)


def test_field_profile_ignores_non_string_names_and_uses_last_duplicate(spark):
    payload = encoded(
        '{"columns": ["amt", 5, null, "amt", "x", "x"], "data": [[1, 2, 3, null, 4]]}'
    )
    field_profiles = {
        row["field_name"]: row
        for row in collect_rows(profile_message_fields(topic(spark, [payload] * 2)))
    }
    assert {
        name: (row["expected"], row["n_repeated"], row["n_filled"])
        for name, row in field_profiles.items()
    } == {
        "amt": (True, 2, 0),
        "x": (False, 2, 2),
    }


def as_sent(row):
    values = {**row, "dob": row["dob"] and row["dob"].isoformat()}
    return {field: values.get(name) for name, field in MESSAGE_FIELDS.items()}


def parse_double_encoded_message(message):
    assert len(message.splitlines()) == 1
    envelope = json.loads(json.loads(message), parse_float=Decimal)
    assert not any(isinstance(value, bool) for value in envelope["data"][0])
    return dict(zip(envelope["columns"], *envelope["data"], strict=True))


def test_published_messages_decode_to_source_payments(spark, data_dir):
    unmatched_payments = {
        row["trans_num"]: row
        for row in collect_rows(run_sql("FROM payments", data_dir))
    }
    for row in collect_rows(publish_payment_messages(spark, data_dir)):
        source_row = unmatched_payments.pop(row["trans_num"])
        assert parse_double_encoded_message(row.pop("message")) == as_sent(source_row)
        assert row.items() <= source_row.items()
    assert not unmatched_payments


def test_publishes_one_line_per_payment(spark, tmp_path):
    rng = random.Random(5)
    payments = [payment(rng, f"t{i:02}") for i in range(60)]
    payments[0]["job"] = "a\N{LINE SEPARATOR}b"
    publish_payments(
        make_dataframe(spark, "payments", payments),
        Sink.folder(str(tmp_path / "topic")),
    )
    received = [
        parse_double_encoded_message(row.payload.decode())
        for row in read_published(spark, str(tmp_path / "topic")).collect()
    ]
    assert sorted(received, key=lambda row: row["trans_num"]) == list(
        map(as_sent, payments)
    )


def test_mapped_kafka_offsets_are_unique_and_preserve_partition_order(spark):
    records = [
        (partition, offset, timestamp_at(), b"x")
        for offset in (0, 1, 2)
        for partition in (0, 1)
    ]
    df = spark.createDataFrame(
        records, "partition int, offset bigint, timestamp timestamp, value binary"
    )
    offsets = [row.msg_offset for row in from_kafka_records(df).collect()]
    assert offsets == sorted(set(offsets))


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_ingestion_of_skewed_kafka_partitions_is_independent_of_batch_size(
    spark, warehouse, tmp_path, files_per_batch
):
    # Synthetic Kafka records: the earlier one has a high offset in a busy partition, the later a low offset in another.
    (tmp_path / "topic").mkdir()
    for minute, (partition, offset) in enumerate([(1, 900), (0, 3)]):
        payload = make_encoded_message(trans_num="t", amt=minute)
        path = tmp_path / "topic" / f"{minute}.parquet"
        record = dict(
            partition=partition,
            offset=offset,
            timestamp=timestamp_at(minutes=minute),
            value=payload,
        )
        pq.write_table(pa.Table.from_pylist([record]), path)
        os.utime(path, (timestamp_at(minutes=minute).timestamp(),) * 2)
    reader = spark.readStream.schema(
        "partition long, offset long, timestamp timestamp, value binary"
    )
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        str(tmp_path / "topic")
    )
    ingest_payment_stream(warehouse, from_kafka_records(stream_df)).awaitTermination()
    assert warehouse.read(SCORING_TABLE).select("trans_num", "amount").collect() == [
        ("t", 0)
    ]
