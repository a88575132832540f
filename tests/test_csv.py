import csv
import io
import random
import re
from datetime import date, timezone
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from cardwarden.operators.uploads import infer_column_types
from cardwarden.queries import profiling, streams
from cardwarden.schema import DELIVERED_COLUMNS, PAYMENT_COLUMNS
from cardwarden.sources.archives import (
    read_archive_files,
    scan_zipped_csv,
    find_unreadable_archives,
)
from cardwarden.sources.csv_blocks import (
    RAW_COLUMNS,
    split_into_blocks,
    parse_records_by_header,
)
from cardwarden.sources.csv_files import (
    export_csv,
    read_csv_blocks,
    read_csv_export,
    scan_csv,
)
from tests import by_hand
from tests.support import (
    make_archive_rows,
    assert_same_rows,
    make_dataframe,
    collect_as_map,
    collect_rows,
    run_sql,
    session_settings,
    make_upload_rows,
    zipped,
)

BOM = "\N{BYTE ORDER MARK}"


def scan_csv_records(spark, *contents, columns=("a", "b")):
    records_df = scan_zipped_csv(
        make_dataframe(spark, "payment_archives", make_archive_rows(*contents)), columns
    )
    return [
        tuple(row) for row in records_df.orderBy("archive_id", "record_no").collect()
    ]


def expected_records(id_fields, text, columns):
    return [
        {
            **id_fields,
            "record_no": record_no,
            "surplus": record is None,
            **{
                name: (record or {}).get("" if name == "row_index" else name)
                for name in columns
            },
        }
        for record_no, record in enumerate(by_hand.parse_csv_records(text), 1)
    ]


def generate_random_csv(rng, num_records):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(rng.choices(["a", "b", "A", ""], k=3))
    for _ in range(num_records):
        lengths = rng.choices(range(9), k=rng.randrange(5))
        writer.writerow(
            "".join(rng.choices('x0 ,"\\\n\r\N{GRINNING FACE}', k=length))
            for length in lengths
        )
    return rng.choice(["", BOM, "\n"]) + buffer.getvalue()


def test_reads_records_by_header_name_and_preserves_values(spark):
    text = f'{BOM}b,x,a,b\r\n" 01 ",1,"say ""hi"",\nbye\\",2\r\n\r\nNA\n"",,5"\n1,2,3,4,5\nb,x,a,b'
    assert scan_csv_records(spark, zipped(text)) == [
        (0, 1, False, 'say "hi",\nbye\\', " 01 "),
        (0, 2, False, None, "NA"),
        (0, 3, False, '5"', None),
        (0, 4, True, None, None),
        (0, 5, False, "a", "b"),
    ]


def test_skips_and_reports_unreadable_archives(spark):
    valid_zip = zipped("a,b\n" + "".join(f"{i},x\n" for i in range(3)))
    # Synthetic invalid archives: truncated, not a ZIP, two files, no files, not UTF-8, and a flipped bit.
    corrupted_zip = valid_zip[:40] + bytes([valid_zip[40] ^ 1]) + valid_zip[41:]
    contents = [
        valid_zip[:-30],
        b"text",
        zipped("a\n1", "a\n2"),
        zipped(),
        zipped(b"a\n1\n\xff"),
        corrupted_zip,
        valid_zip,
        zipped(""),
    ]
    assert {row[0] for row in scan_csv_records(spark, *contents)} == {6}
    assert collect_as_map(
        find_unreadable_archives(
            make_dataframe(spark, "payment_archives", make_archive_rows(*contents))
        ),
        "archive_id",
        "fault",
    ) == {
        0: "damaged_archive",
        1: "damaged_archive",
        2: "not_one_file",
        3: "not_one_file",
        4: "not_utf8",
        5: "damaged_archive",
    }


def test_archive_corruption_does_not_fail_scan_or_alter_values(spark):
    valid_zip = zipped("a,b\n1,2\n")
    # Simulate corruption by overwriting each byte in turn.
    corrupted_zips = [
        valid_zip[:offset] + bytes([byte]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for byte in (0, 14, 255)
    ]
    assert {row[1:] for row in scan_csv_records(spark, *corrupted_zips)} == {
        (1, False, "1", "2")
    }


def test_unclosed_quote_does_not_affect_other_archives(spark):
    assert scan_csv_records(spark, zipped('a,b\n"1,2\n3,4'), zipped("a,b\n5,6"))[
        -1
    ] == (1, 1, False, "5", "6")


def test_parser_matches_csv_module_on_random_files(spark):
    rng = random.Random(2)
    # The last file spans many blocks and is decompressed in several chunks.
    texts = [generate_random_csv(rng, rng.randrange(8)) for _ in range(200)] + [
        generate_random_csv(rng, 200_000)
    ]
    expected = [
        row
        for file_id, text in enumerate(texts)
        for row in expected_records({"id": file_id}, text, "ab")
    ]

    archive_records_df = scan_zipped_csv(
        make_dataframe(
            spark, "payment_archives", make_archive_rows(*map(zipped, texts))
        ),
        ["a", "b"],
    )
    blocks_df = split_into_blocks(
        make_dataframe(spark, "csv_uploads", make_upload_rows(*texts)).select(
            "upload_id", "csv_text"
        )
    )
    upload_records_df = parse_records_by_header(blocks_df, {"a": "a", "b": "b"}).drop(
        *RAW_COLUMNS
    )
    assert upload_records_df.where("record_no IS NULL").count() == sum(
        not by_hand.parse_csv_records(text) for text in texts
    )
    for records_df in (
        archive_records_df,
        upload_records_df.where("record_no IS NOT NULL"),
    ):
        assert (
            collect_rows(
                records_df.withColumnRenamed(records_df.columns[0], "id").orderBy(
                    "id", "record_no"
                )
            )
            == expected
        )


def test_large_archive_is_parsed_across_multiple_partitions(spark, as_on_large_tables):
    archive_df = make_dataframe(
        spark, "payment_archives", make_archive_rows(zipped("a\n" + "1\n" * 200_000))
    )
    partition_counts = (
        scan_zipped_csv(archive_df, ["a"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(count for _, count in partition_counts) < 200_000 / 4


@pytest.mark.parametrize("inline_bytes", [0, 1_000], ids=["streamed", "inline"])
def test_reads_archives_from_files(spark, tmp_path, inline_bytes):
    (tmp_path / "part one.zip").write_bytes(zipped("a\n1"))
    (tmp_path / "two.zip").write_bytes(
        b"made-up text that is long enough but no archive"
    )
    archives_df = read_archive_files(spark, str(tmp_path), inline_bytes)
    (row,) = scan_zipped_csv(archives_df, ["a"]).collect()
    assert row.archive_id.endswith("one.zip") and row.a == "1"
    assert [row.fault for row in find_unreadable_archives(archives_df).collect()] == [
        "damaged_archive"
    ]
    assert archives_df.where("zip_bytes IS NULL").count() == (0 if inline_bytes else 2)


def test_scan_csv_supports_inferred_and_explicit_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,zip,note\n1,01040,"a ""b"",\nc"\nNA,2,\n')
    inferred_df = scan_csv(spark, str(tmp_path), null_token="NA")
    assert inferred_df.collect() == [(1, "01040", 'a "b",\nc'), (None, "2", None)]
    assert (
        scan_csv(spark, str(tmp_path), "n string, zip string, note string").first().zip
        == "01040"
    )


def test_scan_csv_resolves_columns_by_header_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "zip,amount,city_pop,day\n01040,1.5,777,2024-02-29\n"
    )
    (tmp_path / "b.csv").write_text("city_pop,amount,zip\n888,2,03040\n")
    df = scan_csv(spark, str(tmp_path)).select("zip", "amount", "city_pop", "day")
    assert sorted(df.collect()) == [
        ("01040", 1.5, 777, date(2024, 2, 29)),
        ("03040", 2.0, 888, None),
    ]


def test_scan_csv_reads_unnamed_index_and_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b",amt\r\n0,1.5\r\n")
    assert scan_csv(spark, str(tmp_path)).collect() == [(0, 1.5)]
    with pytest.raises(Exception, match="a.csv lacks n"):
        scan_csv(spark, str(tmp_path), "amt double, n double").collect()
    with pytest.raises(Exception, match="Record 1 of .* doesn't fit column amt"):
        scan_csv(spark, str(tmp_path), "amt int").collect()


def test_file_splitting_handles_quotes_across_block_boundaries(spark, tmp_path):
    rng = random.Random(4)
    texts = [generate_random_csv(rng, count) for count in (0, 3, 6_000, 6_000)]
    texts += ['a\n"' + "x\n" * 9_000 + '"\n' + "1\n\n" * 900]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}").write_bytes(text.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        blocks_df = read_csv_blocks(spark, str(tmp_path))
    assert blocks_df.where("endswith(path, '2')").count() > 3
    records_df = parse_records_by_header(blocks_df, {"a": "a", "b": "b"}).where(
        "record_no IS NOT NULL"
    )
    expected = [
        row
        for file_id, text in enumerate(texts)
        for row in expected_records({"id": file_id}, text, "ab")
    ]
    assert_same_rows(
        records_df.selectExpr(
            "bigint(right(path, 1)) AS id", "record_no", "surplus", "a", "b"
        ),
        expected,
    )


def test_csv_export_round_trip_preserves_values(spark, tmp_path):
    values = [
        "",
        None,
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        '\\"',
        "\\",
        "#a",
        "\0",
        BOM,
        "NA",
        "x" * 100_000,
    ]
    df = spark.createDataFrame(
        [(value, n, value) for n, value in enumerate(values)],
        "a string, n int, b string",
    )
    export_csv(df, str(tmp_path / "export"))
    assert_same_rows(read_csv_export(spark, str(tmp_path / "export"), df.schema), df)


@pytest.mark.parametrize(
    "values, expected",
    [
        (["", '""'], "empty"),
        ([" -5 ", "+7", "0", "9223372036854775807"], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1", "0.5", "1e3"], "double"),
        (["TRUE", "false "], "boolean"),
        *(([value, "1"], "string") for value in ("01040", "NaN", "NA", "true", " ")),
    ],
)
def test_infers_first_type_compatible_with_all_values(spark, values, expected):
    text = (
        "n,v\n" + "".join(f"1,{value}\n" for value in values) + "2\n3,surplus,field\n"
    )
    column_profile = (
        infer_column_types(
            make_dataframe(spark, "csv_uploads", make_upload_rows(text, ""))
        )
        .where("column_no = 2")
        .collect()
    )
    non_null_count = 0 if expected == "empty" else len(values)
    assert column_profile == [
        (0, 2, "v", expected, non_null_count, len(values) + 1 - non_null_count)
    ]


class TestOnTheDatasets:
    @pytest.fixture
    def delivered(self, data_dir):
        return collect_rows(run_sql("FROM payment_archives", data_dir))

    @pytest.fixture
    def uploaded(self, data_dir):
        """Return each upload with its parsed records, using None for rejected records."""
        uploads = collect_rows(run_sql("FROM csv_uploads", data_dir))
        for upload in uploads:
            upload["execution_date"] = (
                f"{upload['execution_date'].astimezone(timezone.utc):%Y-%m-%d %H:%M:%S}"
            )
            parsed_records = [
                by_hand.parse_payment(r or {}, PAYMENT_COLUMNS)
                for r in by_hand.parse_csv_records(upload["csv_text"])
            ]
            upload["records"] = [
                None if record.pop("bad_column") else record
                for record in parsed_records
            ]
        return uploads

    def test_profile(self, spark, data_dir, delivered):
        payments = [
            payment
            for *_, payment in by_hand.expected_archive_payments(delivered)
            if payment
        ]
        expected = []
        for name in DELIVERED_COLUMNS:
            values = [
                payment[name] for payment in payments if payment[name] is not None
            ]
            statistics = [None] * 7
            if isinstance(values[0], (int, Decimal)):
                numeric_values = np.array(values, float)
                quantiles = np.quantile(numeric_values, [0, 0.25, 0.5, 0.75, 1])
                statistics = map(
                    float,
                    [numeric_values.mean(), numeric_values.std(ddof=1), *quantiles],
                )
            expected.append(
                {
                    "column_name": name,
                    "n_rows": len(payments),
                    "n_missing": len(payments) - len(values),
                    "n_distinct": len(set(values)),
                    **dict(
                        zip(
                            [
                                "mean_value",
                                "std_value",
                                "min_value",
                                "q25",
                                "q50",
                                "q75",
                                "max_value",
                            ],
                            statistics,
                        )
                    ),
                }
            )
        assert_same_rows(profiling.profile_payment_archives(spark, data_dir), expected)

    def test_streaming_load_reports_metrics_per_upload(self, spark, data_dir, uploaded):
        expected = [
            {
                **{
                    name: upload[name]
                    for name in ("upload_id", "object_key", "execution_date")
                },
                "rows_inserted": sum(map(bool, upload["records"])),
                "rows_refused": upload["records"].count(None),
                "inserted_amount": sum(
                    (r["amount"] or 0 for r in upload["records"] if r), Decimal("0.00")
                ),
            }
            for upload in uploaded
        ]
        assert_same_rows(streams.stream_load_csv_uploads(spark, data_dir), expected)
