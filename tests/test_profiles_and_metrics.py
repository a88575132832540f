import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from cardwarden.operators import metrics, profile
from cardwarden.queries import evaluation, profiling
from cardwarden.queries.shared_sql import SCORES
from cardwarden.runtime import materialize
from tests.support import collect_as_map, collect_rows, run_sql


@pytest.fixture(scope="module")
def numbers(spark):
    """Return the same synthetic data as pandas and Spark DataFrames. Missing values are NaN, not null."""
    rng, n_rows = np.random.default_rng(8), 30_000
    pandas_df = pd.DataFrame(
        {
            "heavy tail": rng.lognormal(0, 3, n_rows),
            "mostly.one": np.where(
                rng.random(n_rows) < 0.6, 1.0, rng.normal(size=n_rows)
            ),
            "two_values": np.repeat([0.0, 1.0], n_rows // 2),
            "gaps": np.where(rng.random(n_rows) < 0.3, np.nan, rng.normal(size=n_rows)),
            "constant": np.full(n_rows, 0.5),
            "four": [1.0, 2.0, 3.0, 4.0] + [np.nan] * (n_rows - 4),
            "nothing": np.full(n_rows, np.nan),
        }
    )
    return pandas_df, spark.createDataFrame(
        pandas_df.to_numpy().tolist(), list(pandas_df.columns)
    )


def test_describe_matches_pandas(numbers, as_on_large_tables):
    pandas_df, df = numbers
    summary = (
        profile.describe_numeric(df)
        .toPandas()
        .set_index("column_name")
        .loc[pandas_df.columns]
    )
    np.testing.assert_allclose(
        summary.to_numpy(float), pandas_df.describe().T.to_numpy(), rtol=1e-9
    )
    assert summary.loc["four", ["q25", "q50", "q75"]].tolist() == [1.75, 2.5, 3.25]


def test_correlations_match_pandas(numbers):
    pandas_df, df = numbers
    matrix = (
        profile.correlation_matrix(df)
        .toPandas()
        .pivot(index="column_a", columns="column_b", values="correlation")
    )
    np.testing.assert_allclose(
        matrix.loc[pandas_df.columns, pandas_df.columns], pandas_df.corr(), atol=1e-12
    )
    assert matrix.abs().max().max() == matrix.loc["gaps", "gaps"] == 1


def test_missing_and_distinct_counts_match_pandas(numbers):
    pandas_df, df = numbers
    assert (
        collect_as_map(profile.null_counts(df), "column_name", "n_missing")
        == pandas_df.isna().sum().to_dict()
    )
    assert (
        collect_as_map(profile.distinct_counts(df), "column_name", "n_distinct")
        == pandas_df.nunique().to_dict()
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    df = spark.range(300_000).selectExpr(
        "id", "id % 3000 AS few", "if(id = 0, '', NULL) AS one", "string(NULL) AS none"
    )
    estimates = collect_as_map(
        profile.approx_distinct_counts(df.coalesce(1)), "column_name", "approx_distinct"
    )
    assert estimates == pytest.approx(
        {"id": 300_000, "few": 3_000, "one": 1, "none": 0}, rel=0.05
    )
    duplicated_df = materialize(df.union(df).repartition(5))
    assert estimates == collect_as_map(
        profile.approx_distinct_counts(duplicated_df), "column_name", "approx_distinct"
    )

    payments = run_sql("FROM payments", data_dir)
    for row in collect_rows(profiling.approx_distinct_counts(spark, data_dir)):
        values = payments[row["column_name"]].drop_null()
        assert row["n_values"] == len(values)
        assert row["approx_distinct"] == pytest.approx(
            len(values.unique()), rel=0.05, abs=2
        )


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    rows = collect_rows(profiling.approx_numeric_quartiles(spark, data_dir))
    assert len(rows) == 7
    for row in rows:
        values = (
            run_sql(f"SELECT {row['column_name']}::DOUBLE FROM payments", data_dir)[0]
            .drop_null()
            .to_numpy()
        )
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in profile.QUARTILES.items():
            assert (values < row[name]).mean() <= quantile + 0.005 and (
                values <= row[name]
            ).mean() >= quantile - 0.005


def test_approx_frequent_values_match_exact_counts(spark, data_dir):
    expected = [
        tuple(row.values())
        for name in ("cc_num", "merchant", "city", "job")
        for row in collect_rows(
            run_sql(
                f"""SELECT '{name}', {name}::VARCHAR, count(*) AS n, sum(n) OVER ()::BIGINT AS total
                FROM payments WHERE {name} IS NOT NULL GROUP BY {name} QUALIFY n * 100 >= total""",
                data_dir,
            )
        )
    ]
    assert sorted(
        profiling.approx_frequent_values(spark, data_dir).collect()
    ) == sorted(expected)


def test_frequent_value_is_detected_despite_nulls_and_long_tail(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 10 = 0 THEN id END AS value"
    )
    assert profile.frequent_values(df, ["value"]).collect() == [
        ("value", "-1", 1_000, 100_000)
    ]


def test_f1_uses_fraud_as_positive_class(spark):
    rows = [(False, False)] * 8 + [(True, False), (True, True)]
    scored_df = spark.createDataFrame(rows, "is_fraud boolean, predict boolean")
    result = metrics.with_accuracy_and_f1(
        scored_df.agg(*metrics.confusion_counts())
    ).first()
    assert (result.accuracy, result.f1_score) == (0.9, 2 / 3)


def test_approx_auc_handles_clustered_and_tied_probabilities(spark):
    scored_df = (
        spark.range(90_000)
        .selectExpr(
            "id % 3 AS run",
            "id % 31 = 0 AS is_fraud",
            "(rand(1) + if(id % 31 = 0, 0.3, 0)) / 2 AS signal",
        )
        .withColumn(
            "probability",
            expr(
                "CASE run WHEN 0 THEN signal * 1e-9 WHEN 1 THEN round(signal, 1) ELSE 0.5 END"
            ),
        )
    )
    exact_auc = collect_as_map(
        metrics.probability_diagnostics(scored_df, ["run"]), "run", "roc_auc"
    )
    assert collect_as_map(
        metrics.approx_roc_auc(scored_df, ["run"]), "run", "approx_auc"
    ) == pytest.approx(exact_auc, abs=0.01)


def test_approx_auc_is_within_tolerance_for_every_run(spark, data_dir):
    runs = (
        run_sql(f"FROM {SCORES}", data_dir)
        .to_pandas()
        .dropna(subset=["is_fraud", "probability"])
    )
    runs = dict(list(runs.groupby(["model_run_id", "scored_at"])))
    for row in collect_rows(evaluation.approx_roc_auc(spark, data_dir)):
        run = runs.pop((row["model_run_id"], row["scored_at"]))
        positive_scores, negative_scores = (
            run.probability[run.is_fraud == label].to_numpy() for label in (True, False)
        )
        concordance = (np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
        assert (row["n_rows"], row["n_fraud"]) == (len(run), len(positive_scores))
        assert row["approx_auc"] == (
            pytest.approx(concordance.mean(), abs=0.01) if concordance.size else None
        )
    assert not runs
