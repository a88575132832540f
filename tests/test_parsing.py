import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cardwarden.functions.parsing import to_fraud_flag
from cardwarden.functions.times import format_run_time, period_index, utc_day, utc_hour
from cardwarden.operators.conform import conform_payments
from cardwarden.schema import DELIVERED_COLUMNS
from tests.by_hand import parse_payment
from tests.support import assert_same_rows, collect_rows, session_settings

# Synthetic edge cases: (column, raw text, expected value).
CASES = [
    ("amount", "12.345", Decimal("12.35")),
    ("amount", "-12.345", Decimal("-12.35")),
    ("amount", " 1.25e2 ", Decimal("125")),
    ("amount", "0." + "0" * 2 + "4" + "9" * 60, Decimal("0")),
    ("amount", "99999999.994", Decimal("99999999.99")),
    ("amount", "1e-999999999", Decimal("0")),
    ("amount", "0e999", Decimal("0")),
    *(
        ("amount", text, None)
        for text in (
            "99999999.995",
            "1e2147483647",
            "12,50",
            "NaN",
            "Infinity",
            "1d",
            "",
        )
    ),
    *(
        ("amount", text, None)
        for text in (
            "1\n",
            "\t1",
            "\N{ARABIC-INDIC DIGIT ONE}",
            "0x10",
            "1_0",
            "--1",
            ".",
        )
    ),
    ("cc_num", "1097313294314280029.0", 1097313294314280029),
    ("cc_num", "9.223372036854775807E18", 2**63 - 1),
    ("cc_num", "9223372036854775807.5", None),
    ("cc_num", "-9223372036854775808", -(2**63)),
    ("city_pop", "0" * 50 + "2.5", 3),
    ("city_pop", "2147483648", None),
    ("dob", " 1980-02-29 ", date(1980, 2, 29)),
    *(
        ("dob", text, None)
        for text in ("1981-02-29", "1980-2-3", "1980-02-03 00:00", "1980", "0000-01-01")
    ),
    ("gender", "\N{GRINNING FACE}", "\N{GRINNING FACE}"),
    ("gender", "F ", None),
    ("zip", "01040", "01040"),
    ("job", "", ""),
    ("job", "x" * 255, "x" * 255),
    ("job", "x" * 256, None),
]


def conform_records(spark, records):
    schema = ", ".join(["id int", *(f"`{name}` string" for name in DELIVERED_COLUMNS)])
    raw_df = spark.createDataFrame(
        [{"id": row_id, **record} for row_id, record in enumerate(records)], schema
    )
    return collect_rows(conform_payments(raw_df).orderBy("id"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_valid_values_and_reports_invalid_columns(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = conform_records(
            spark, [{"trans_num": "t", column: text} for column, text, _ in CASES]
        )
    for row, (column, text, expected) in zip(rows, CASES):
        assert (row[column], row["bad_column"]) == (
            expected,
            column if expected is None else None,
        ), text


def test_reports_first_invalid_column_and_ignores_invalid_label(spark):
    rows = conform_records(
        spark,
        [
            {"amount": "x"},
            {"trans_num": "t", "cc_num": "x", "amount": "x"},
            {"trans_num": "", "is_fraud": "x"},
        ],
    )
    assert [row["bad_column"] for row in rows] == ["trans_num", "cc_num", None]


def test_numeric_parsing_matches_exact_arithmetic_on_fuzzed_input(spark):
    rng = random.Random(1)
    columns = ("cc_num", "amount", "lat", "city_pop", "is_fraud")
    tokens = [
        "0",
        "5",
        "49",
        "999999",
        "214748364",
        "922337203685477580",
        ".",
        ".",
        "e",
        "E-",
        "-",
        "+",
        " ",
    ]
    texts = [
        "".join(rng.choices(tokens, k=rng.randint(1, 5)))[:20] for _ in range(3_000)
    ]
    records = [{"trans_num": "t", **dict.fromkeys(columns, text)} for text in texts]
    expected = [
        {"id": row_id, **parse_payment(record)} for row_id, record in enumerate(records)
    ]
    assert_same_rows(conform_records(spark, records), expected)


def test_parses_fraud_flag_from_boolean_and_numeric_strings(spark):
    expected_flags = {
        "TRUE": True,
        " False ": False,
        "0.0": False,
        "-0e5": False,
        "1e-400": True,
        "yes": None,
        "t": None,
    }
    df = spark.createDataFrame(
        [(text,) for text in [*expected_flags, None]], "text string"
    )
    rows = df.select(
        "text", to_fraud_flag("text"), to_fraud_flag("text", missing=False)
    ).collect()
    assert rows == [
        (text, expected_flags.get(text), bool(expected_flags.get(text)))
        for text in [*expected_flags, None]
    ]


def test_timestamps_are_truncated_in_utc(spark):
    # 02:30 on this date falls in the daylight saving gap of the session time zone.
    timestamps = list(
        map(
            datetime.fromisoformat,
            ["2024-03-10T02:30:59.999999Z", "1969-12-31T23:59:59.000001Z"],
        )
    )
    truncated_df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "t timestamp"
    ).select(
        format_run_time("t").alias("text"),
        utc_hour("t").alias("hour"),
        utc_day("t").alias("day"),
    )
    assert collect_rows(truncated_df) == [
        {
            "text": f"{t:%Y-%m-%d %H:%M:%S}",
            "hour": t.replace(minute=0, second=0, microsecond=0),
            "day": t.date(),
        }
        for t in timestamps
    ]


def test_period_index_is_exact_across_bigint_range(spark):
    seconds = [0, -1, 86_399, -86_400, 2**63 - 1, -(2**63)]
    periods_df = spark.createDataFrame(
        [(value,) for value in seconds], "s bigint"
    ).select(period_index(col("s"), 86_400))
    assert [row[0] for row in periods_df.collect()] == [
        value // 86_400 for value in seconds
    ]
