"""Shared DuckDB SQL fragments. Public relation constants are parenthesised for use as subqueries."""

from cardwarden.queries.scratch import PINNED_RUN_ID
from cardwarden.schema import (
    CSV_NAMES,
    DEFAULT_TEXT_LIMIT,
    DELIVERED_COLUMNS,
    MESSAGE_FIELDS,
    PAYMENT_COLUMNS,
    PAYMENT_SCHEMA,
    TEXT_FEATURES,
    TEXT_LIMITS,
)

_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

PAYMENT_COLUMNS_SQL = ", ".join(PAYMENT_COLUMNS)
DELIVERED_COLUMNS_SQL = ", ".join(DELIVERED_COLUMNS)
TEXT_FEATURES_SQL = ", ".join(TEXT_FEATURES)


def sum_amount_sql(condition: str = "true") -> str:
    return f"coalesce(sum(amount) FILTER ({condition}), 0)::DECIMAL(20,2)"


def alert(count_expr: str) -> str:
    return f"""CASE WHEN {count_expr} > 0 THEN ':rotating_light: FRAUD DETECT ! ' || {count_expr} || ' suspects transactions.'
                    ELSE ':tada: NO FRAUD DETECTED.' END"""


def confusion_counts_sql(prediction: str) -> str:
    return f"""count(*) FILTER (is_fraud AND {prediction}) AS tp, count(*) FILTER (NOT is_fraud AND {prediction}) AS fp,
               count(*) FILTER (is_fraud AND NOT {prediction}) AS fn,
               count(*) FILTER (NOT is_fraud AND NOT {prediction}) AS tn"""


def unpivot_sql(table: str, columns: tuple[str, ...], data_type: str) -> str:
    """Build SQL that unpivots ``columns`` into ``name`` and ``value`` rows, keeping the original columns."""
    selects = (
        f"SELECT *, '{name}' AS name, {name}::{data_type} AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def _cast_column_sql(name: str) -> str:
    data_type = PAYMENT_SCHEMA[name].dataType.simpleString()
    trimmed = f"trim(raw_{name}, ' ')"
    if data_type == "string":
        return f"CASE WHEN length(raw_{name}) <= {TEXT_LIMITS.get(name, DEFAULT_TEXT_LIMIT)} THEN raw_{name} END"
    if data_type == "date":
        return f"CASE WHEN {trimmed} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN try_cast({trimmed} AS DATE) END"
    if data_type == "boolean":
        return f"""CASE WHEN lower({trimmed}) IN ('true', 'false') THEN lower({trimmed}) = 'true'
                        WHEN {trimmed} SIMILAR TO {_NUMBER_PATTERN} THEN try_cast({trimmed} AS DOUBLE) != 0 END"""
    decimal_type = data_type if data_type.startswith("decimal") else "DECIMAL(38,0)"
    return f"CASE WHEN {trimmed} SIMILAR TO {_NUMBER_PATTERN} THEN try_cast(try_cast({trimmed} AS {decimal_type}) AS {data_type}) END"


def _conform_sql(raw_query: str, passthrough_cols: str) -> str:
    """Build SQL that casts ``raw_<name>`` string columns to the payment schema and adds ``bad_column``."""
    cast_exprs = ", ".join(
        f"{_cast_column_sql(name)} AS {name}" for name in DELIVERED_COLUMNS
    )
    validation_cases = " ".join(
        f"WHEN raw_{name} IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for name in DELIVERED_COLUMNS
        if name != "is_fraud"
    )
    return f"""(
        SELECT {passthrough_cols}, {DELIVERED_COLUMNS_SQL}, CASE WHEN trans_num IS NULL THEN 'trans_num' {validation_cases} END AS bad_column
        FROM (SELECT *, {cast_exprs} FROM ({raw_query})))"""


_STAGED_RAW_EXPRS = ", ".join(
    f'"{CSV_NAMES.get(name, name)}" AS raw_{name}' for name in DELIVERED_COLUMNS
)
CONFORMED_STAGED = _conform_sql(
    f"SELECT row_id, {_STAGED_RAW_EXPRS} FROM staged_payments", "row_id"
)

DECODED_MESSAGES = """(
    WITH texts AS (SELECT *, try(decode(payload)) AS text FROM payment_messages),
    outer_layer AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS sent FROM texts),
    contents AS (
        SELECT *, CASE WHEN json_type(sent) = 'VARCHAR' THEN 2 ELSE 1 END AS layers,
               CASE WHEN json_type(sent) = 'VARCHAR' THEN sent ->> '$' ELSE text END AS content
        FROM outer_layer),
    documents AS (SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document FROM contents)
    SELECT *, CASE WHEN document IS NULL THEN 'undecodable'
                   WHEN json_type(document) != 'OBJECT' THEN 'not_object'
                   WHEN json_array_length(document, '$.columns') > 0
                        AND json_array_length(document, '$.data[0]') > 0 THEN 'ok'
                   ELSE 'no_record' END AS status
    FROM documents)"""

_MESSAGE_RAW_EXPRS = ", ".join(
    f"list_filter(pairs, lambda pair: pair.name = '{field}')[-1].text AS raw_{name}"
    for name, field in MESSAGE_FIELDS.items()
)
# DuckDB parses JSON numbers as doubles, so quote them first to preserve precision.
_RAW_MESSAGE_PAYMENTS = rf"""
    WITH tokens AS (
        SELECT *, regexp_extract_all(content, '"([^"\\]|\\.)*"|[-0-9][-+.0-9eE]*|[^"0-9-]+') AS tokens
        FROM {DECODED_MESSAGES} WHERE status = 'ok'),
    quoted AS (
        SELECT *, array_to_string([if(regexp_matches(t, '^[-0-9]'), '"' || t || '"', t) FOR t IN tokens], '') AS exact
        FROM tokens),
    lists AS (
        SELECT *, json_extract_string(exact, '$.columns[*]') AS names, json_extract(exact, '$.data[0][*]') AS items
        FROM quoted),
    paired AS (
        SELECT *, [
            {{name: names[i], text: if(json_type(items[i]) IN ('ARRAY', 'OBJECT'), repeat('?', 999), items[i] ->> '$')}}
            FOR i IN generate_series(1, least(len(names), len(items)))] AS pairs
        FROM lists)
    SELECT msg_offset, sent_at, {_MESSAGE_RAW_EXPRS} FROM paired"""

MESSAGE_PAYMENTS = f"""(
    SELECT * REPLACE (coalesce(is_fraud, false) AS is_fraud)
    FROM {_conform_sql(_RAW_MESSAGE_PAYMENTS, "msg_offset, sent_at")})"""
VALID_MESSAGES = f"(SELECT * FROM {MESSAGE_PAYMENTS} WHERE bad_column IS NULL)"
FIRST_MESSAGES = f"""(
    SELECT * FROM {VALID_MESSAGES} QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY msg_offset) = 1)"""

TRAINABLE = "(SELECT * FROM payments WHERE is_fraud IS NOT NULL AND amount IS NOT NULL)"
SCORES = "(SELECT DISTINCT * FROM scored_payments)"


def latest_scores_sql(key: str) -> str:
    return f"(SELECT * FROM {SCORES} QUALIFY score_id = max(score_id) OVER (PARTITION BY {key}))"


def decision_paths_sql(
    payments: str, model_filter: str = f"model_run_id = '{PINNED_RUN_ID}'"
) -> str:
    """Build SQL for the nodes each payment with an amount visits, with the parent's feature and fraud share delta."""
    category_match = " OR ".join(
        f"(n.feature = '{name}' AND p.{name} = n.match_value)" for name in TEXT_FEATURES
    )
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (SELECT * FROM {payments} WHERE amount IS NOT NULL),
        visits AS (
            SELECT trans_num, n.*, NULL::VARCHAR AS tested, 0::DOUBLE AS credit
            FROM inputs, forest_nodes n WHERE node_no = 1 AND {model_filter}
            UNION ALL
            SELECT n.trans_num, child.*, n.feature, child.fraud_share - n.fraud_share
            FROM visits n JOIN inputs p USING (trans_num) JOIN forest_nodes child
              ON child.model_run_id = n.model_run_id AND child.tree_no = n.tree_no
             AND child.node_no = 2 * n.node_no
                                 + if((n.feature = 'amount' AND p.amount::DOUBLE > n.threshold) OR {category_match}, 1, 0)
            WHERE n.feature IS NOT NULL)
        FROM visits)"""


def forest_scores_sql(
    payments: str, model_filter: str = f"model_run_id = '{PINNED_RUN_ID}'"
) -> str:
    """Build SQL for the saved forests' fraud probabilities and predictions on payments with a non-null amount."""
    return f"""(
        SELECT trans_num, model_run_id, avg(share) AS probability, round(avg(share), 9) > 0.5 AS predict
        FROM (SELECT trans_num, model_run_id, tree_no, arg_max(fraud_share, node_no) AS share
              FROM {decision_paths_sql(payments, model_filter)} GROUP BY ALL)
        GROUP BY ALL)"""
