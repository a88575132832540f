"""Small synthetic datasets with many ties, nulls, duplicates and hot keys."""

import random
from datetime import date
from decimal import Decimal

from cardwarden.queries.reports import EXAMPLE_TRANSACTION
from cardwarden.queries.scratch import PINNED_RUN_ID
from cardwarden.schema import (
    CSV_NAMES,
    DELIVERED_COLUMNS,
    MESSAGE_FIELDS,
    TEXT_FEATURES,
)
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    encoded,
    make_encoded_message,
    append_dataset_file,
)

# The last two sort differently by code point than by UTF-16 code unit.
TEXTS = [
    "a",
    "a",
    "a",
    "A",
    " a",
    "",
    "None",
    "NA",
    'x,"y"\\',
    "two\r\nlines",
    None,
    "Ａ",
    "\U0001f600",
]
CARDS = [4000000000000000001] * 3 + [
    4000000000000000002,
    4000000000000000003,
    12,
    13,
    14,
    0,
    None,
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "-5.25", "1.50", "1.50", "20", "999.99", "1000", "99999999.99")
] + [None]
MODELS = [PINNED_RUN_ID, "b", "B", "c"]


def write_edge_case_datasets(output_dir, seed=7):
    rng = random.Random(seed)
    keys = [EXAMPLE_TRANSACTION, "", "K1", "k1", "k1 ", *(f"t{i}" for i in range(175))]
    history = [payment(rng, key) for key in keys[:110]]
    live = [payment(rng, key) for key in keys[:5] + keys[90:160]]
    datasets = {
        "payments": [{**row, "fraud_predict": None} for row in history],
        "payment_predictions": live,
        "staged_payments": [
            _make_staged_row(rng, i, rng.choice(keys[100:130] + ["hot"] * 15))
            for i in range(90)
        ],
        "payment_messages": [
            _make_message(rng, 3 * i, live, keys[150:] + ["hot"] * 15)
            for i in range(140)
        ],
        "scored_payments": _make_scores(rng, keys[80:] + ["t100"] * 40),
        "forest_nodes": _make_forests(rng),
        "run_log": [_make_log_entry(rng) for _ in range(70)] * 2,
    }
    for name, rows in datasets.items():
        append_dataset_file(output_dir, name, rows[: len(rows) // 2])
        append_dataset_file(output_dir, name, rows[len(rows) // 2 :])


def payment(rng, key):
    now = int(BASE_TIMESTAMP.timestamp())
    return {
        **{
            name: rng.choice(TEXTS) for name in (*TEXT_FEATURES, "first_name", "street")
        },
        "trans_num": key,
        "cc_num": rng.choice(CARDS),
        "gender": rng.choice(["F", "M", "", None]),
        "amount": rng.choice(AMOUNTS),
        "zip": rng.choice(["01040", None]),
        "lat": Decimal("0.100000"),
        "long": rng.choice([Decimal("-71.5"), Decimal("2.25"), None]),
        "merch_long": Decimal(rng.randrange(-170_000_000, 170_000_000)).scaleb(-6),
        "city_pop": rng.choice([1, 2, 3, 4, None]),
        "dob": rng.choice([date(1980, 2, 29), None]),
        "is_fraud": rng.choice([True, False, False, None]),
        "fraud_predict": rng.choice([True, False, None]),
        "cur_time": rng.choice(
            [
                now,
                now + 30,
                now + 3_600,
                now - 7_200,
                now - 700_000,
                now * 1_000,
                0,
                -1,
                None,
            ]
        ),
    }


def _make_staged_row(rng, index, key):
    values = payment(rng, key)
    row = {
        CSV_NAMES.get(name, name): str(values[name])
        for name in DELIVERED_COLUMNS
        if values.get(name) is not None
    }
    overrides = [
        {"amt": "12,50"},
        {"amt": " 12.345 "},
        {"trans_num": None},
        {"gender": "XX"},
        {"is_fraud": "unknown"},
    ]
    return {
        "row_id": -index,
        "source_file": rng.choice(["a", "A"]),
        **row,
        **rng.choice(overrides + [{}] * 10),
    }


def _make_message(rng, offset, existing_payments, new_keys):
    values = (
        rng.choice(existing_payments)
        if rng.random() < 0.4
        else payment(rng, rng.choice(new_keys))
    )
    fields = {field: values.get(name) for name, field in MESSAGE_FIELDS.items()}
    fields = {
        field: str(value) if isinstance(value, (Decimal, date)) else value
        for field, value in fields.items()
    }
    fields.update(
        rng.choice(
            [{"amt": [1]}, {"dob": "1981-02-29"}, {"Amt": 1}, {"trans_num": None}]
            + [{}] * 12
        )
    )
    malformed_payloads = [
        None,
        b"",
        b"\xff",
        b"[1]",
        encoded("{}"),
        make_encoded_message(3, **fields),
    ]
    payload = rng.choice(
        malformed_payloads + [make_encoded_message(rng.choice([1, 2]), **fields)] * 30
    )
    return {
        "msg_offset": offset,
        "sent_at": timestamp_at(hours=rng.choice([0, 0, 0.5, 1, 24, -1e-4])),
        "payload": payload,
    }


def _make_scores(rng, keys):
    rows = [
        {
            "score_id": score_id,
            "model_run_id": rng.choice(MODELS),
            "scored_at": timestamp_at(hours=rng.choice([0, 1, 24, 25])),
            "trans_num": rng.choice(keys),
            "cc_num": rng.choice(CARDS),
            "amount": rng.choice(AMOUNTS),
            "is_fraud": rng.choice([True, False, None]),
            "predict": rng.random() < 0.4,
            "probability": rng.choice(
                [0.0, 0.25, 0.5, 0.5, 0.75, 1.0, 1.5, rng.random(), float("nan"), None]
            ),
        }
        for score_id in range(200)
    ]
    rows = [
        (
            {**row, "is_fraud": False, "predict": False}
            if row["model_run_id"] == "c"
            else row
        )
        for row in rows
    ]
    rows += rows[:20] + [rows[50]] * 100
    rng.shuffle(rows)
    return rows


def _make_forests(rng):
    """Generate incomplete trees: some are missing a root or child node, and some split on a nonexistent column."""
    return [
        {
            "model_run_id": model,
            "tree_no": tree_no,
            "node_no": node_no,
            "feature": rng.choice(["amount", "amount", "zip", None, *TEXT_FEATURES]),
            "threshold": rng.choice([1.5, 20.0, 500.0, None]),
            "match_value": rng.choice(TEXTS),
            "n_rows": 1_000 // node_no,
            "fraud_share": rng.choice([0.0, 0.25, 0.5, 0.75, 1.0]),
        }
        for model in MODELS[:3]
        for tree_no in range(5)
        for node_no in range(2 if model == "B" else 1, 16)
        if rng.random() < 0.85
    ]


def _make_log_entry(rng):
    return {
        "model_run_id": rng.choice([*MODELS, "d", "e", "f", "g"]),
        "logged_at": timestamp_at(days=-rng.randrange(1, 3)),
        "entry_kind": rng.choice(["metric", "metric", "param"]),
        "entry_name": rng.choice(["accuracy", "f1_score", "model"]),
        "param_value": rng.choice(TEXTS),
        "metric_value": rng.choice([0.5, 0.5, 0.75, float("nan"), float("inf"), None]),
    }
