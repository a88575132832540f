"""DuckDB reference SQL for the report queries."""

from cardwarden.queries.reports import EXAMPLE_TRANSACTION
from cardwarden.queries.shared_sql import unpivot_sql, latest_scores_sql, sum_amount_sql
from cardwarden.schema import (
    HISTORY_TABLE,
    PAYMENT_COLUMNS,
    SCORING_TABLE,
    TEXT_FEATURES,
)

_TABLES = (HISTORY_TABLE, SCORING_TABLE)

TABLE_STATUS_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) = 0 AS is_empty, count(is_fraud) AS n_labelled,
               count(amount) FILTER (is_fraud IS NOT NULL) AS n_trainable, count(*) FILTER (is_fraud) AS n_fraud,
               count(*) - count(fraud_predict) AS n_pending, count(amount) FILTER (fraud_predict IS NULL) AS n_scorable,
               count(*) FILTER (fraud_predict) AS n_flagged
        FROM {table}"""
    for table in _TABLES
)

NULL_AND_DISTINCT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
               count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_distinct
        FROM {table}""" for table in _TABLES for name in PAYMENT_COLUMNS
)

LOOKUP_TRANSACTION = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM {table} WHERE trans_num = '{EXAMPLE_TRANSACTION}'"
    for table in _TABLES
)

PREVIEW_PAYMENTS = """
    SELECT (row_number() OVER (ORDER BY trans_num))::INT AS row_no, *
    FROM payments WHERE is_fraud IS NOT NULL QUALIFY row_no <= 2"""

FLAGGED_PAYMENT_DETAILS = f"""
    SELECT t.trans_num, score_id, model_run_id, t.cc_num, t.merchant, t.category, t.amount, t.cur_time,
           count(h.trans_num) AS history_payments, count(*) FILTER (h.is_fraud) AS history_frauds,
           max(h.amount) AS history_max_amount
    FROM payment_predictions t JOIN {latest_scores_sql("trans_num")} s ON s.trans_num = t.trans_num AND predict
    LEFT JOIN payments h ON h.cc_num = t.cc_num
    GROUP BY ALL"""

DAILY_FRAUD_DASHBOARD = f"""
    SELECT floor(cur_time / 86400)::BIGINT AS epoch_day, category, count(*) AS n_payments,
           count(*) - count(fraud_predict) AS n_pending, count(*) FILTER (fraud_predict) AS n_flagged,
           count(*) FILTER (is_fraud) AS n_fraud, {sum_amount_sql()} AS total_amount,
           {sum_amount_sql("is_fraud AND fraud_predict")} AS caught_amount,
           {sum_amount_sql("is_fraud AND NOT fraud_predict")} AS missed_amount
    FROM payment_predictions GROUP BY ALL"""

TOP_FLAGGED_MERCHANTS = f"""
    WITH merchants AS (
        SELECT floor(cur_time / 86400)::BIGINT AS epoch_day, merchant, count(*) AS n_scored,
               count(*) FILTER (fraud_predict) AS n_flagged,
               count(DISTINCT cc_num) FILTER (fraud_predict) AS n_flagged_cards,
               {sum_amount_sql("fraud_predict")} AS flagged_amount
        FROM payment_predictions WHERE merchant IS NOT NULL AND cur_time IS NOT NULL AND fraud_predict IS NOT NULL
        GROUP BY ALL)
    SELECT epoch_day, (row_number() OVER by_flags)::INT AS merchant_rank, * EXCLUDE (epoch_day)
    FROM merchants WHERE n_flagged > 0
    WINDOW by_flags AS (PARTITION BY epoch_day ORDER BY n_flagged DESC, flagged_amount DESC, merchant)
    QUALIFY merchant_rank <= 10"""

GROUP_FLAGGED_INTO_CASES = """
    WITH RECURSIVE flagged AS (SELECT *, floor(cur_time / 3600) AS hour FROM payment_predictions WHERE fraud_predict),
    links AS (
        SELECT a.trans_num AS source, b.trans_num AS target FROM flagged a JOIN flagged b USING (cc_num)
        UNION SELECT a.trans_num, b.trans_num FROM flagged a JOIN flagged b USING (merchant, hour)),
    reach AS (
        SELECT trans_num, trans_num AS reached FROM flagged
        UNION SELECT trans_num, target FROM reach JOIN links ON source = reached)
    SELECT trans_num, case_id, count(*) OVER whole AS case_payments, count(DISTINCT cc_num) OVER whole AS case_cards,
           coalesce(sum(amount) OVER whole, 0)::DECIMAL(20,2) AS case_amount
    FROM flagged JOIN (SELECT trans_num, min(reached) AS case_id FROM reach GROUP BY ALL) USING (trans_num)
    WINDOW whole AS (PARTITION BY case_id)"""

FRAUD_RATE_BY_FEATURE_VALUE = f"""
    SELECT name AS source_column, value AS feature_value, count(*) AS n_payments, count(*) FILTER (is_fraud) AS n_fraud,
           {sum_amount_sql("is_fraud")} AS fraud_amount, avg(is_fraud::INT) AS fraud_rate,
           avg(is_fraud::INT) / (SELECT nullif(avg(is_fraud::INT), 0) FROM payments) AS lift
    FROM {unpivot_sql("payments", TEXT_FEATURES, "VARCHAR")} WHERE is_fraud IS NOT NULL AND value IS NOT NULL
    GROUP BY name, value"""
