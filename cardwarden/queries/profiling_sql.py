"""DuckDB reference SQL for the exact profiling queries."""

_NUMERIC_COLUMNS = (
    "cc_num",
    "amount",
    "lat",
    "long",
    "city_pop",
    "merch_lat",
    "merch_long",
)
_LABEL_GROUP_FILTERS = {
    "all": "true",
    "fraud": "is_fraud",
    "legitimate": "NOT is_fraud",
}

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{group}' AS label_group, '{name}' AS column_name, count(x) AS n_values, avg(x) AS mean_value,
               stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
               quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM payments WHERE {condition})"""
    for group, condition in _LABEL_GROUP_FILTERS.items()
    for name in (*_NUMERIC_COLUMNS, "cur_time")
)

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n_pairs,
               if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
        FROM (SELECT {col_a}::DOUBLE AS x, {col_b}::DOUBLE AS y FROM payments) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for col_a in (*_NUMERIC_COLUMNS, "is_fraud")
    for col_b in (*_NUMERIC_COLUMNS, "is_fraud")
)

NULL_COUNTS = """
    SELECT column_name, n_rows, n_rows - present AS n_missing
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*))
          FROM (SELECT * REPLACE (if(isnan(probability), NULL, probability) AS probability) FROM scored_payments))
    UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))"""
