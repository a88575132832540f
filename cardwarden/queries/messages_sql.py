"""DuckDB reference SQL for the queries on the payment topic dump."""

from cardwarden.queries.shared_sql import (
    DELIVERED_COLUMNS_SQL,
    FIRST_MESSAGES,
    MESSAGE_PAYMENTS,
    DECODED_MESSAGES,
    VALID_MESSAGES,
)
from cardwarden.schema import DELIVERED_COLUMNS, MESSAGE_FIELDS

DECODE_MESSAGES = f"""
    SELECT msg_offset, status, if(status = 'ok', layers, NULL) AS layers,
           if(status = 'ok', json_array_length(document, '$.columns'), NULL)::INT AS n_names,
           if(status = 'ok', json_array_length(document, '$.data'), NULL)::INT AS n_records,
           if(status = 'ok', json_array_length(document, '$.data[0]'), NULL)::INT AS n_values
    FROM {DECODED_MESSAGES}"""

ENVELOPE_TO_PAYMENTS = f"SELECT * EXCLUDE (sent_at) FROM {MESSAGE_PAYMENTS}"

MESSAGE_FIELD_CENSUS = f"""
    WITH lists AS (
        SELECT msg_offset, json_extract(document, '$.columns[*]') AS names,
               json_extract(document, '$.data[0][*]') AS items
        FROM {DECODED_MESSAGES} WHERE status = 'ok'),
    listings AS (SELECT *, unnest(generate_series(1, len(names))) AS i FROM lists),
    per_message AS (
        SELECT msg_offset, names[i] ->> '$' AS field_name, count(*) AS listed,
               arg_max(json_type(items[i]) != 'NULL', i) FILTER (i <= len(items)) AS filled
        FROM listings WHERE json_type(names[i]) = 'VARCHAR' GROUP BY ALL)
    SELECT field_name, field_name IN {tuple(MESSAGE_FIELDS.values())} AS expected, count(*) AS n_messages,
           count(*) FILTER (listed > 1) AS n_repeated, count(*) FILTER (filled) AS n_filled,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM per_message GROUP BY field_name"""

CONFLICTING_REDELIVERIES = f"""
    SELECT trans_num, count(*) AS n_messages, count(DISTINCT ({DELIVERED_COLUMNS_SQL})) AS n_versions,
           n_versions > 1 AS conflicting, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           first(amount ORDER BY msg_offset) AS first_amount, last(amount ORDER BY msg_offset) AS last_amount
    FROM {VALID_MESSAGES} GROUP BY trans_num HAVING count(*) > 1"""

_COLUMN_DIFF_EXPRS = ", ".join(
    f"if(m.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)"
    for name in DELIVERED_COLUMNS
)
RECONCILE_TOPIC_WITH_TABLE = f"""
    SELECT trans_num, msg_offset, sent_at,
           CASE WHEN absent THEN 'missing' WHEN differing = '' THEN 'equal' ELSE 'different' END AS status,
           if(status = 'different', differing, NULL) AS differing_columns
    FROM (SELECT m.*, t.trans_num IS NULL AS absent, concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS differing
          FROM {FIRST_MESSAGES} m LEFT JOIN payment_predictions t ON m.trans_num = t.trans_num)"""
