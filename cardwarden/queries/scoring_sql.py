"""DuckDB reference SQL for the scoring queries."""

from cardwarden.queries.evaluation_sql import RUN_LEADERBOARD
from cardwarden.queries.scratch import PINNED_RUN_ID
from cardwarden.queries.shared_sql import (
    SCORES,
    TEXT_FEATURES_SQL,
    alert,
    forest_scores_sql,
    decision_paths_sql,
    latest_scores_sql,
)
from cardwarden.schema import MODEL_FEATURES

_BACKLOG = "(SELECT * FROM payment_predictions WHERE fraud_predict IS NULL)"
_BACKLOG_SCORES = forest_scores_sql(_BACKLOG)

PENDING_SCORING_FRAME = f"""
    SELECT trans_num, cc_num, amount::DOUBLE AS amount, {TEXT_FEATURES_SQL}, false AS fraud_predict, false AS is_fraud_from_api,
           amount IS NOT NULL AS scorable
    FROM payment_predictions t WHERE t.fraud_predict IS NULL"""

SCORE_PENDING_PAYMENTS = f"""
    SELECT t.* REPLACE (coalesce(predict, fraud_predict) AS fraud_predict), predict IS NOT NULL AS scored_now
    FROM payment_predictions t LEFT JOIN {_BACKLOG_SCORES} USING (trans_num)"""

SCORE_PENDING_BY_CARD = f"""
    WITH judged AS (SELECT * FROM payment_predictions LEFT JOIN {_BACKLOG_SCORES} USING (trans_num)),
    cards AS (
        SELECT cc_num, last(predict ORDER BY cur_time NULLS FIRST, trans_num) AS card_verdict
        FROM judged WHERE predict IS NOT NULL GROUP BY cc_num)
    SELECT trans_num, cc_num, cur_time, predict AS own_verdict, coalesce(card_verdict, fraud_predict) AS fraud_predict
    FROM judged LEFT JOIN cards USING (cc_num)"""

_BEST_RUN = f"coalesce((SELECT model_run_id FROM ({RUN_LEADERBOARD}) WHERE is_chosen), '{PINNED_RUN_ID}')"
SCORE_WITH_BEST_MODEL = "SELECT * FROM " + forest_scores_sql(
    _BACKLOG, f"model_run_id = {_BEST_RUN}"
)

EXPLAIN_FLAGGED_PAYMENTS = f"""
    SELECT trans_num, source_column,
           round(sum(if(tested = source_column, credit, 0)) / count(*) FILTER (node_no = 1), 9) AS contribution,
           avg(fraud_share) FILTER (node_no = 1) AS base_probability, probability
    FROM {decision_paths_sql(_BACKLOG)} JOIN {_BACKLOG_SCORES} USING (trans_num),
         unnest({list(MODEL_FEATURES)}) AS inputs(source_column)
    WHERE predict GROUP BY ALL"""

WRITE_BACK_BY_TRANSACTION = f"""
    SELECT t.* REPLACE (coalesce(predict, t.fraud_predict) AS fraud_predict), t.fraud_predict AS previous_predict
    FROM payment_predictions t LEFT JOIN {latest_scores_sql("trans_num")} USING (trans_num)"""

WRITE_BACK_BY_CARD = f"""
    SELECT t.trans_num, cc_num, t.fraud_predict AS previous_predict,
           coalesce(predict, t.fraud_predict) AS fraud_predict, score_id
    FROM payment_predictions t LEFT JOIN {latest_scores_sql("cc_num")} USING (cc_num)"""

AUDIT_CARD_WRITE_BACK = f"""
    SELECT cc_num, card_verdict, count(*) AS n_payments, count(*) FILTER (own = card_verdict) AS n_agreeing,
           count(*) FILTER (own AND NOT card_verdict) AS n_flags_lost,
           count(*) FILTER (card_verdict AND NOT own) AS n_flags_added, count(*) FILTER (own IS NULL) AS n_never_scored
    FROM (SELECT t.cc_num, c.predict AS card_verdict, coalesce(s.predict, fraud_predict) AS own
          FROM payment_predictions t JOIN {latest_scores_sql("cc_num")} c ON c.cc_num = t.cc_num
          LEFT JOIN {latest_scores_sql("trans_num")} s ON s.trans_num = t.trans_num)
    GROUP BY cc_num, card_verdict"""

FRAUD_ALERT_PER_RUN = f"""
    SELECT *, {alert("n_flagged")} AS message
    FROM (SELECT model_run_id, scored_at, count(*) AS n_scored, count(*) FILTER (predict) AS n_flagged
          FROM {SCORES} GROUP BY ALL)"""

PREDICT_WITH_SAVED_FORESTS = f"SELECT * FROM {forest_scores_sql('payments', 'true')}"
