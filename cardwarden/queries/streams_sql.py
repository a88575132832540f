"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from cardwarden.queries.shared_sql import (
    PAYMENT_COLUMNS_SQL,
    FIRST_MESSAGES,
    MESSAGE_PAYMENTS,
    DECODED_MESSAGES,
    SCORES,
    alert,
    confusion_counts_sql,
    forest_scores_sql,
    sum_amount_sql,
)

INGEST_PAYMENT_STREAM = f"""
    SELECT * FROM payment_predictions
    UNION ALL
    SELECT {PAYMENT_COLUMNS_SQL}
    FROM (SELECT *, NULL AS fraud_predict FROM {FIRST_MESSAGES}) ANTI JOIN payment_predictions USING (trans_num)"""

STREAM_QUARANTINE_REJECTS = f"""
    SELECT msg_offset, o.sent_at,
           CASE WHEN status != 'ok' THEN status WHEN bad_column IS NOT NULL THEN 'invalid'
                ELSE 'duplicate' END AS reason,
           bad_column, trans_num, octet_length(payload)::INT AS payload_bytes
    FROM {DECODED_MESSAGES} o LEFT JOIN {MESSAGE_PAYMENTS} USING (msg_offset)
    WHERE msg_offset NOT IN (SELECT msg_offset FROM {FIRST_MESSAGES} ANTI JOIN payment_predictions USING (trans_num))"""

_INGESTED_AND_SCORED = f"""(
    WITH ingested AS MATERIALIZED ({INGEST_PAYMENT_STREAM})
    SELECT ingested.*, predict
    FROM ingested
    LEFT JOIN {forest_scores_sql("(SELECT * FROM ingested WHERE fraud_predict IS NULL)")} USING (trans_num))"""

INGEST_SCORE_AND_ALERT = f"""
    WITH totals AS (
        SELECT count(*) AS table_rows, count(predict) AS n_scored, count(*) FILTER (predict) AS n_flagged,
               {sum_amount_sql("predict")} AS flagged_amount,
               count(*) FILTER (fraud_predict IS NULL AND predict IS NULL) AS n_pending
        FROM {_INGESTED_AND_SCORED}),
    messages AS (SELECT count(*) AS n_messages FROM payment_messages),
    stored AS (SELECT count(*) AS n_stored FROM payment_predictions)
    SELECT n_messages, table_rows - n_stored AS n_inserted, n_messages - n_inserted AS n_refused, totals.*,
           {alert("n_flagged")} AS message
    FROM totals, messages, stored"""

SCORE_WHILE_INGESTING = f"""
    SELECT * EXCLUDE (predict) REPLACE (coalesce(predict, fraud_predict) AS fraud_predict)
    FROM {_INGESTED_AND_SCORED}"""

STREAM_SCORE_PAYMENTS = f"""
    WITH arrivals AS MATERIALIZED {FIRST_MESSAGES}
    SELECT trans_num, msg_offset, cc_num, amount, probability, predict
    FROM arrivals LEFT JOIN {forest_scores_sql("arrivals")} USING (trans_num)"""

STREAM_UPSERT_LATEST_VERDICTS = f"""
    SELECT trans_num, score_id, model_run_id, scored_at, predict, count(*) OVER payment AS n_scores,
           count(DISTINCT predict) OVER payment = 2 AS changed
    FROM {SCORES} WINDOW payment AS (PARTITION BY trans_num) QUALIFY score_id = max(score_id) OVER payment"""

STREAM_TIME_TO_VERDICT = f"""
    SELECT m.trans_num, sent_at, score_id, predict, (epoch_us(scored_at) - epoch_us(sent_at)) // 1000000 AS wait_seconds
    FROM {FIRST_MESSAGES} m LEFT JOIN {SCORES} s
      ON s.trans_num = m.trans_num AND epoch_us(scored_at) - epoch_us(sent_at) BETWEEN 0 AND 86400000000
    QUALIFY row_number() OVER (PARTITION BY m.trans_num ORDER BY scored_at, score_id) = 1"""

STREAM_HOURLY_INGEST_HEALTH = f"""
    SELECT to_timestamp(floor(epoch(m.sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_messages,
           count(trans_num) AS n_valid, count(*) - count(trans_num) AS n_invalid,
           count(*) FILTER (cur_time < floor(epoch(m.sent_at)) - 3600) AS n_late, {sum_amount_sql()} AS valid_amount
    FROM payment_messages m LEFT JOIN {MESSAGE_PAYMENTS} p ON p.msg_offset = m.msg_offset AND bad_column IS NULL
    GROUP BY ALL"""

STREAM_DAILY_MODEL_QUALITY = f"""
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
    FROM (SELECT model_run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_day, {confusion_counts_sql("predict")}
          FROM {SCORES} WHERE is_fraud IS NOT NULL GROUP BY ALL)"""

STREAM_CARD_ALERT_STATE = f"""
    SELECT cc_num, count(*) AS n_scores, count(DISTINCT trans_num) FILTER (predict) AS n_flagged_payments,
           min(scored_at) FILTER (predict) AS first_flagged_at, max(scored_at) FILTER (predict) AS last_flagged_at,
           max(amount) FILTER (predict) AS max_flagged_amount, arg_max(predict, score_id) AS last_predict
    FROM {SCORES} WHERE cc_num IS NOT NULL GROUP BY cc_num HAVING bool_or(predict)"""
