"""DuckDB reference SQL for the loading queries."""

from cardwarden.queries.shared_sql import CONFORMED_STAGED, TEXT_FEATURES_SQL
from cardwarden.schema import CSV_NAMES, DELIVERED_COLUMNS

CONFORM_PAYMENTS = f"SELECT * FROM {CONFORMED_STAGED}"

_RAW_AND_TYPED = " UNION ALL ".join(
    f"""SELECT source_file, row_id, '{name}' AS column_name, s."{CSV_NAMES.get(name, name)}" IS NULL AS missing,
               NOT missing AND c.{name} IS NULL AS broken
        FROM staged_payments s JOIN conformed c USING (row_id)"""
    for name in DELIVERED_COLUMNS
)
VALIDATION_FAILURES_BY_COLUMN = f"""
    WITH conformed AS {CONFORMED_STAGED}
    SELECT source_file, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
           count(*) FILTER (broken) AS n_broken, min(row_id) FILTER (broken) AS first_broken_row
    FROM ({_RAW_AND_TYPED}) GROUP BY ALL"""

INSERT_NEW_PAYMENTS = f"""
    WITH judged AS (
        SELECT *, CASE
            WHEN bad_column IS NOT NULL THEN 'invalid'
            WHEN trans_num IN (SELECT trans_num FROM payments) THEN 'stored'
            WHEN row_id > min(row_id) FILTER (bad_column IS NULL) OVER (PARTITION BY trans_num) THEN 'repeated'
            ELSE 'inserted' END AS outcome
        FROM {CONFORMED_STAGED}),
    target AS (
        SELECT trans_num, amount FROM payments
        UNION ALL SELECT trans_num, amount FROM judged WHERE outcome = 'inserted')
    SELECT row_id, trans_num, outcome, target.amount AS table_amount FROM judged LEFT JOIN target USING (trans_num)"""

MERGE_STREAM_INTO_HISTORY = """
    SELECT h.* REPLACE (coalesce(h.is_fraud, live.is_fraud) AS is_fraud),
           if(h.is_fraud IS NULL AND live.is_fraud IS NOT NULL, 'labelled', 'kept') AS merge_action
    FROM payments h LEFT JOIN payment_predictions live ON h.trans_num = live.trans_num
    UNION ALL
    SELECT * REPLACE (NULL AS fraud_predict), 'inserted'
    FROM payment_predictions ANTI JOIN payments USING (trans_num) WHERE is_fraud IS NOT NULL"""

EXPORT_PAYMENTS_CSV = "SELECT * FROM payment_predictions"

TRAINING_FRAME_FROM_DATABASE = f"""
    SELECT trans_num, is_fraud, amount::DOUBLE AS amount, {TEXT_FEATURES_SQL} FROM payments WHERE is_fraud IS NOT NULL"""
