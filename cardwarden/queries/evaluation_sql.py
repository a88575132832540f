"""DuckDB reference SQL for the evaluation queries."""

from cardwarden.queries.shared_sql import (
    SCORES,
    unpivot_sql,
    confusion_counts_sql,
    latest_scores_sql,
)

# Filter NaN explicitly: Parquet statistics ignore it, and DuckDB skips range checks that the statistics satisfy.
_VALID_LABELLED_SCORES = f"""(
    SELECT * FROM {SCORES} WHERE is_fraud IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability))"""
_F1 = "if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn))"

ACCURACY_AND_F1 = f"""
    SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, {_F1} AS f1_score
    FROM (SELECT 'all' AS segment_by, 'all' AS segment, {confusion_counts_sql("fraud_predict")} FROM payment_predictions
          UNION ALL
          SELECT name, value, {confusion_counts_sql("fraud_predict")}
          FROM {unpivot_sql("payment_predictions", ("category", "gender", "state"), "VARCHAR")}
          WHERE value IS NOT NULL AND is_fraud IS NOT NULL AND fraud_predict IS NOT NULL GROUP BY name, value)"""

CLASSIFICATION_REPORT = f"""
    WITH counts AS (
        SELECT model_run_id, name, count(*) FILTER (is_fraud = class) AS support,
               count(*) FILTER (predict = class) AS predicted,
               count(*) FILTER (is_fraud = class AND predict = class) AS hits
        FROM {SCORES}, (VALUES ('fraud', true), ('legitimate', false)) AS classes(name, class)
        WHERE is_fraud IS NOT NULL GROUP BY ALL),
    scores AS (
        SELECT *, if(hits = 0, 0, hits / predicted) AS p, if(hits = 0, 0, hits / support) AS r,
               if(hits = 0, 0, 2 * p * r / (p + r)) AS f
        FROM counts)
    SELECT model_run_id, name AS report_row, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
    UNION ALL
    SELECT model_run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores GROUP BY model_run_id
    UNION ALL
    SELECT model_run_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
           sum(support)::BIGINT
    FROM scores GROUP BY model_run_id
    UNION ALL
    SELECT model_run_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
    FROM scores GROUP BY model_run_id"""

_CONFUSION_BY_THRESHOLD = f"""(
    SELECT model_run_id, threshold, {confusion_counts_sql("probability >= threshold")}
    FROM {_VALID_LABELLED_SCORES} JOIN (SELECT DISTINCT model_run_id, probability AS threshold FROM {_VALID_LABELLED_SCORES}) USING (model_run_id)
    GROUP BY ALL)"""

ROC_PR_CURVE_POINTS = f"""
    SELECT model_run_id, row_number() OVER (PARTITION BY model_run_id ORDER BY threshold DESC) AS point_no, threshold,
           tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr, tp / (tp + fp) AS precision_score
    FROM {_CONFUSION_BY_THRESHOLD}"""

PROBABILITY_DIAGNOSTICS = f"""
    WITH frauds AS (
        SELECT f.score_id, avg((sign(f.probability - o.probability) + 1) / 2) FILTER (NOT o.is_fraud) AS beaten,
               avg(o.is_fraud::INT) FILTER (o.probability >= f.probability) AS fraud_share
        FROM {_VALID_LABELLED_SCORES} f JOIN {_VALID_LABELLED_SCORES} o USING (model_run_id) WHERE f.is_fraud GROUP BY ALL)
    SELECT model_run_id, count(*) AS n_rows, count(*) FILTER (is_fraud) AS n_fraud,
           avg(-ln(greatest(if(is_fraud, probability, 1 - probability), 1e-15))) AS log_loss,
           avg(beaten) AS roc_auc, avg(fraud_share) AS average_precision
    FROM {_VALID_LABELLED_SCORES} LEFT JOIN frauds USING (score_id) GROUP BY ALL"""

TRAINING_DIAGNOSTICS = f"""
    WITH counts AS (SELECT model_run_id, count(*) AS n, {confusion_counts_sql("predict")} FROM {_VALID_LABELLED_SCORES} GROUP BY ALL)
    SELECT model_run_id, tp, fp, fn, tn, (tp + tn) / n AS accuracy, {_F1} AS f1_score,
           (if(tp = 0, 0, tp / (tp + fp)) * (tp + fn) + if(tn = 0, 0, tn / (tn + fn)) * (tn + fp)) / n
               AS weighted_precision,
           accuracy AS weighted_recall,
           (f1_score * (tp + fn) + if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)) * (tn + fp)) / n AS weighted_f1,
           log_loss, roc_auc, average_precision
    FROM counts JOIN ({PROBABILITY_DIAGNOSTICS}) USING (model_run_id)"""

PROBABILITY_CALIBRATION = f"""
    SELECT model_run_id, least(floor(probability * 10), 9)::INT AS band, count(*) AS n_rows,
           avg(probability) AS mean_probability, count(*) FILTER (is_fraud) / count(*) AS fraud_rate
    FROM {_VALID_LABELLED_SCORES} GROUP BY ALL"""

BEST_F1_THRESHOLD = f"""
    WITH defaults AS (
        SELECT model_run_id, {_F1} AS default_f1
        FROM (SELECT model_run_id, {confusion_counts_sql("probability > 0.5")} FROM {_VALID_LABELLED_SCORES} GROUP BY ALL))
    SELECT model_run_id, threshold, tp, fp, fn, {_F1} AS f1_score, default_f1
    FROM {_CONFUSION_BY_THRESHOLD} JOIN defaults USING (model_run_id)
    QUALIFY row_number() OVER (PARTITION BY model_run_id ORDER BY f1_score DESC, threshold DESC) = 1"""

COMPARE_MODEL_VERDICTS = f"""
    WITH verdicts AS {latest_scores_sql("model_run_id, trans_num")}
    SELECT a.model_run_id AS model_a, b.model_run_id AS model_b, count(*) AS n_shared,
           count(*) FILTER (a.predict AND b.predict) AS n_both,
           count(*) FILTER (a.predict AND NOT b.predict) AS n_only_a,
           count(*) FILTER (b.predict AND NOT a.predict) AS n_only_b,
           count(*) FILTER (NOT a.predict AND NOT b.predict) AS n_neither,
           avg((a.predict = b.predict)::INT) AS agreement,
           count(*) FILTER (a.predict != b.predict AND a.predict = a.is_fraud) AS n_a_right,
           count(*) FILTER (a.predict != b.predict AND b.predict = b.is_fraud) AS n_b_right
    FROM verdicts a JOIN verdicts b ON a.trans_num = b.trans_num AND a.model_run_id < b.model_run_id GROUP BY ALL"""

LOG_RUN_METRICS = f"""
    WITH counts AS (
        SELECT model_run_id, max(scored_at) AS logged_at, {confusion_counts_sql("predict")}
        FROM {SCORES} WHERE is_fraud IS NOT NULL GROUP BY ALL),
    entries AS (
        SELECT *, 'accuracy' AS entry_name, (tp + tn) / (tp + fp + fn + tn) AS metric_value FROM counts
        UNION ALL SELECT *, 'f1_score', {_F1} FROM counts),
    earlier AS (
        SELECT model_run_id, entry_name, last(metric_value ORDER BY logged_at, metric_value) AS previous_value
        FROM run_log WHERE entry_kind = 'metric' AND isfinite(metric_value) GROUP BY ALL)
    SELECT model_run_id, entry_name, 'metric' AS entry_kind, logged_at, metric_value, previous_value
    FROM entries LEFT JOIN earlier USING (model_run_id, entry_name)"""

RUN_LEADERBOARD = """
    WITH entries AS (SELECT *, entry_kind = 'metric' AND isfinite(metric_value) AS usable FROM run_log),
    runs AS (
        SELECT model_run_id, min(logged_at) AS started_at,
               last(param_value ORDER BY logged_at, param_value)
                   FILTER (entry_kind = 'param' AND entry_name = 'model' AND param_value IS NOT NULL) AS model_kind,
               last(metric_value ORDER BY logged_at, metric_value)
                   FILTER (usable AND entry_name = 'accuracy') AS accuracy,
               last(metric_value ORDER BY logged_at, metric_value)
                   FILTER (usable AND entry_name = 'f1_score') AS f1_score
        FROM entries GROUP BY ALL),
    ranked AS (
        SELECT *, if(f1_score IS NULL, NULL, row_number() OVER by_quality)::INT AS run_rank,
               model_run_id IN (SELECT model_run_id FROM forest_nodes) AS is_saved
        FROM runs WINDOW by_quality AS (ORDER BY f1_score DESC NULLS LAST, accuracy DESC NULLS LAST, model_run_id))
    SELECT *, coalesce(run_rank = min(run_rank) FILTER (is_saved) OVER (), false) AS is_chosen FROM ranked"""

SAVED_FOREST_TOP_FEATURES = """
    WITH nodes AS (SELECT *, n_rows * fraud_share * (1 - fraud_share) AS impurity FROM forest_nodes),
    splits AS (
        SELECT model_run_id, tree_no, n.feature || coalesce('_' || n.match_value, '') AS feature_name,
               n.impurity - l.impurity - r.impurity AS gain
        FROM nodes n JOIN nodes l USING (model_run_id, tree_no) JOIN nodes r USING (model_run_id, tree_no)
        WHERE n.feature IS NOT NULL AND l.node_no = 2 * n.node_no AND r.node_no = 2 * n.node_no + 1),
    counting AS (
        SELECT *, sum(gain) OVER (PARTITION BY model_run_id, tree_no) AS tree_gain FROM splits QUALIFY tree_gain > 0),
    shares AS (
        SELECT *, gain / tree_gain / count(DISTINCT tree_no) OVER (PARTITION BY model_run_id) AS share FROM counting),
    importances AS (SELECT model_run_id, feature_name, sum(share) AS importance FROM shares GROUP BY ALL)
    SELECT model_run_id, (row_number() OVER by_importance)::INT AS feature_rank, feature_name, importance
    FROM importances
    WINDOW by_importance AS (PARTITION BY model_run_id ORDER BY round(importance, 9) DESC, feature_name)
    QUALIFY feature_rank <= 10"""
