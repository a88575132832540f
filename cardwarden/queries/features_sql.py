"""DuckDB reference SQL for the feature queries."""

from cardwarden.queries.features import SCALED_COLUMNS
from cardwarden.queries.shared_sql import TEXT_FEATURES_SQL, TRAINABLE, unpivot_sql
from cardwarden.schema import TEXT_FEATURES

_RANKED_BY_HASH = f"""(
    SELECT *, row_number() OVER (PARTITION BY is_fraud ORDER BY md5('42:' || trans_num)) AS place,
           count(*) OVER (PARTITION BY is_fraud) AS class_rows
    FROM {TRAINABLE})"""

STRATIFIED_SPLIT = f"""
    WITH classes AS (
        SELECT is_fraud, count(*) AS c, sum(count(*)) OVER () AS n, (n + 4) // 5 AS t
        FROM {TRAINABLE} GROUP BY is_fraud),
    quotas AS (
        SELECT is_fraud, t * c // n AS whole, t - sum(t * c // n) OVER () AS left_over,
               row_number() OVER (ORDER BY t * c % n DESC, is_fraud DESC) AS claim
        FROM classes)
    SELECT trans_num, is_fraud, if(place <= quota, 'test', 'train') AS split, class_rows, quota AS class_test_rows
    FROM {_RANKED_BY_HASH} JOIN (SELECT *, (whole + (claim <= left_over)::INT)::BIGINT AS quota FROM quotas) USING (is_fraud)"""

STRATIFIED_FOLDS = f"""
    SELECT trans_num, is_fraud, (ntile(5) OVER (PARTITION BY is_fraud ORDER BY place) - 1)::INT AS fold, class_rows
    FROM {_RANKED_BY_HASH}"""

SAMPLE_INPUT_EXAMPLE = f"""
    SELECT (row_number() OVER (ORDER BY md5('42:' || trans_num)))::INT AS example_no, trans_num,
           amount::DOUBLE AS amount, {TEXT_FEATURES_SQL}
    FROM {TRAINABLE} QUALIFY example_no <= 5"""


def _standard_scale_sql(column: str) -> str:
    return f"""({column}::DOUBLE - (SELECT avg({column}) FROM {TRAINABLE}))
               / (SELECT if(min({column}) < max({column}), stddev_pop({column}), 1) FROM {TRAINABLE})"""


STANDARD_SCALE = f"""
    SELECT trans_num, {", ".join(f"{_standard_scale_sql(name)} AS scaled_{name}" for name in SCALED_COLUMNS)}
    FROM payment_predictions"""

_VOCABULARY = f"""(
    SELECT (row_number() OVER (ORDER BY list_position({list(TEXT_FEATURES)}, name), value))::INT AS feature_index,
           name, value, count(*) AS n_rows
    FROM {unpivot_sql(TRAINABLE, TEXT_FEATURES, "VARCHAR")} WHERE value IS NOT NULL GROUP BY name, value)"""
_LIVE_TEXT_VALUES = unpivot_sql("payment_predictions", TEXT_FEATURES, "VARCHAR")

FEATURE_NAMES = f"""
    SELECT feature_index, name AS source_column, value AS feature_value, name || '_' || value AS feature_name, n_rows
    FROM {_VOCABULARY}
    UNION ALL SELECT 0, 'amount', NULL, 'amount', count(*) FROM {TRAINABLE}"""

ASSEMBLE_FEATURES = f"""
    SELECT *, (SELECT count(*) + 1 FROM {_VOCABULARY})::INT AS vector_size
    FROM (SELECT trans_num, 0 AS feature_index, {_standard_scale_sql("amount")} AS entry_value FROM payment_predictions
          UNION ALL
          SELECT trans_num, feature_index, 1 FROM {_LIVE_TEXT_VALUES} JOIN {_VOCABULARY} USING (name, value)
          WHERE amount IS NOT NULL)
    WHERE entry_value IS NOT NULL"""

UNSEEN_CATEGORY_RATES = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_column, (SELECT count(DISTINCT {name}) FROM {TRAINABLE}) AS n_known_values,
               count(*) AS n_rows, count(*) - count(value) AS n_null, count(value) FILTER (unseen) AS n_unseen,
               count(DISTINCT value) FILTER (unseen) AS n_unseen_values,
               (n_null + n_unseen) / nullif(n_rows, 0) AS ignored_share,
               first(value ORDER BY uses DESC, value) FILTER (unseen AND value IS NOT NULL) AS top_unseen_value
        FROM (SELECT {name} AS value, count(*) OVER (PARTITION BY {name}) AS uses,
                     {name} NOT IN (SELECT {name} FROM {TRAINABLE} WHERE {name} IS NOT NULL) AS unseen
              FROM payment_predictions)"""
    for name in TEXT_FEATURES
)


def _drift_sql(column: str, window_spec: str, distance_expr: str) -> str:
    return f"""
        SELECT '{column}' AS source_column, coalesce(sum(h), 0)::BIGINT AS n_history,
               coalesce(sum(l), 0)::BIGINT AS n_live, {distance_expr} AS distance
        FROM (SELECT *, abs(sum(h) OVER ({window_spec}) / nullif(sum(h) OVER (), 0)
                            - sum(l) OVER ({window_spec}) / nullif(sum(l) OVER (), 0)) AS gap
              FROM (SELECT value, count(*) FILTER (NOT live) AS h, count(*) FILTER (live) AS l
                    FROM (SELECT {column} AS value, false AS live FROM payments
                          UNION ALL SELECT {column}, true FROM payment_predictions)
                    WHERE value IS NOT NULL GROUP BY value))"""


FEATURE_DRIFT = " UNION ALL ".join(
    [
        _drift_sql("amount", "ORDER BY value", "max(gap)"),
        *(
            _drift_sql(name, "PARTITION BY value", "sum(gap) / 2")
            for name in TEXT_FEATURES
        ),
    ]
)
