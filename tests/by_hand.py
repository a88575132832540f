"""Pure Python reference implementations of the parsing rules, built on the standard library's parsers."""

import csv
import io
import json
import re
import zipfile
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from cardwarden.schema import (
    CSV_NAMES,
    DELIVERED_COLUMNS,
    MESSAGE_FIELDS,
    PAYMENT_SCHEMA,
    TEXT_LIMITS,
)

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
# (rounding step, minimum, maximum) for each numeric type.
RANGES = {
    "int": (1, -(2**31), 2**31 - 1),
    "bigint": (1, -(2**63), 2**63 - 1),
    "decimal(10,2)": ("0.01", Decimal("-99999999.99"), Decimal("99999999.99")),
    "decimal(9,6)": ("0.000001", Decimal("-999.999999"), Decimal("999.999999")),
}


def parse_value(name, text):
    dtype = PAYMENT_SCHEMA[name].dataType.simpleString()
    if not isinstance(text, str):
        return None
    if dtype == "string":
        return text if len(text) <= TEXT_LIMITS.get(name, 255) else None
    text = text.strip(" ")
    if dtype == "date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
                else None
            )
        except ValueError:
            return None
    number = (
        Context(prec=200, traps=[]).create_decimal(text)
        if NUMBER.fullmatch(text)
        else None
    )
    if dtype == "boolean":
        return (
            {"true": True, "false": False}.get(text.lower())
            if number is None
            else float(NUMBER.match(text)[1]) != 0
        )
    if number is None or number.copy_abs() > 10**20:
        return None
    step, min_value, max_value = RANGES[dtype]
    rounded = number.quantize(Decimal(step), ROUND_HALF_UP, Context(prec=50))
    return (
        (int(rounded) if step == 1 else rounded + 0)
        if min_value <= rounded <= max_value
        else None
    )


def parse_payment(raw_values, columns=DELIVERED_COLUMNS):
    row = {name: parse_value(name, raw_values.get(name)) for name in columns}
    invalid_columns = [
        name
        for name in columns
        if row[name] is None
        and (name == "trans_num" or raw_values.get(name) is not None)
        and "fraud" not in name
    ]
    return {**row, "bad_column": invalid_columns[0] if invalid_columns else None}


def open_message(payload):
    """Decode a payload into its status and typed payment. The payment is None unless the status is ``ok``."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_json(text):
        return json.loads(
            text,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=reject_constant,
        )

    def as_text(value):
        return (
            value.decode()
            if isinstance(value, bytes)
            else json.dumps(value) if isinstance(value, bool) else value
        )

    try:
        value = parse_json((payload or b"").decode())
        value = parse_json(value) if isinstance(value, str) else value
    except ValueError:
        return "undecodable", None
    if not isinstance(value, dict):
        return "not_object", None
    match value.get("columns"), value.get("data"):
        case [_, *_] as names, [[_, *_] as values, *_]:
            fields = {
                name: as_text(item)
                for name, item in zip(names, values)
                if isinstance(name, str)
            }
            payment = parse_payment(
                {column: fields.get(field) for column, field in MESSAGE_FIELDS.items()}
            )
            return "ok", {**payment, "is_fraud": bool(payment["is_fraud"])}
    return "no_record", None


def parse_csv_rows(text):
    return [
        fields
        for fields in csv.reader(
            io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), "")
        )
        if fields
    ]


def parse_csv_records(text):
    """Parse each record into a dict keyed by header name, or None if it has more fields than the header."""
    header, *records = parse_csv_rows(text) or [[]]
    return [
        (
            None
            if len(fields) > len(header)
            else {
                name: value or None for name, value in list(zip(header, fields))[::-1]
            }
        )
        for fields in records
    ]


def read_archive_text(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            (name,) = archive.namelist()
            return archive.read(name).decode()
    except (zipfile.BadZipFile, ValueError):
        return None


def expected_archive_payments(archives):
    """Yield the archive ID, initial load outcome and typed payment for each record, in delivery order."""
    loaded_keys = set()
    for archive in sorted(archives, key=lambda row: row["archive_id"]):
        for record in parse_csv_records(read_archive_text(archive["zip_bytes"]) or ""):
            if record is None:
                yield archive["archive_id"], "surplus", None
                continue
            payment = parse_payment(
                {
                    name: record.get(CSV_NAMES.get(name, name))
                    for name in DELIVERED_COLUMNS
                }
            )
            if payment.pop("bad_column"):
                yield archive["archive_id"], "invalid", payment
            else:
                yield archive["archive_id"], (
                    "repeated" if payment["trans_num"] in loaded_keys else "loaded"
                ), payment
                loaded_keys.add(payment["trans_num"])
