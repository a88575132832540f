"""Classification metrics per group. Fraud is the positive class.

Metrics are derived from counts that are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from cardwarden.functions.measures import ratio_or_zero, sum_counts
from cardwarden.operators.columns import to_long
from cardwarden.operators.payments import filter_labelled_payments
from cardwarden.operators.running import running_totals
from cardwarden.schema import KEY, LABEL, PREDICTION

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
_MIN_LIKELIHOOD = 1e-15


def confusion_counts(prediction: Column | str = "predict") -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring rows with a null label or prediction."""
    fraud = col(LABEL)
    flagged = col(prediction) if isinstance(prediction, str) else prediction
    conditions = (
        fraud & flagged,
        ~fraud & flagged,
        fraud & ~flagged,
        ~fraud & ~flagged,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def accuracy() -> Column:
    """Compute accuracy from the confusion counts; null if there are no rows."""
    return expr("try_divide(tp + tn, tp + fp + fn + tn)")


def binary_f1() -> Column:
    """Compute the fraud-class F1 score from the confusion counts; 0 if undefined."""
    return ratio_or_zero(expr("2 * tp"), expr("2 * tp + fp + fn"))


def with_accuracy_and_f1(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``f1_score`` to confusion counts."""
    return counts.withColumns({"accuracy": accuracy(), "f1_score": binary_f1()})


def log_loss(likelihood: Column) -> Column:
    """Compute a row's log loss, where ``likelihood`` is the predicted probability of its true class."""
    return -ln(greatest(likelihood, lit(_MIN_LIKELIHOOD)))


def metrics_by_segment(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute accuracy and F1 of the stored predictions, overall and per value of each of ``columns``."""
    scored = filter_labelled_payments(table).filter(col(PREDICTION).isNotNull())
    overall = scored.agg(
        lit("all").alias("segment_by"),
        lit("all").alias("segment"),
        *confusion_counts(PREDICTION),
    )
    segments = (
        to_long(scored, columns, "segment_by", "segment", keep=[LABEL, PREDICTION])
        .filter(isnotnull("segment"))
        .groupBy("segment_by", "segment")
        .agg(*confusion_counts(PREDICTION))
    )
    return with_accuracy_and_f1(overall.unionByName(segments))


def classification_report(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)

    def compute_class_metrics(
        true_positives: Column, false_positives: Column, false_negatives: Column
    ) -> list[Column]:
        return [
            ratio_or_zero(true_positives, true_positives + false_positives),
            ratio_or_zero(true_positives, true_positives + false_negatives),
            ratio_or_zero(
                2 * true_positives,
                2 * true_positives + false_positives + false_negatives,
            ),
        ]

    def build_row(metrics: Sequence[Column], support: Column) -> Column:
        return struct(*metrics, support).cast(
            "struct<precision_score: double, recall_score: double, f1_score: double, support: bigint>"
        )

    fraud = compute_class_metrics(tp, fp, fn)
    legitimate = compute_class_metrics(tn, fn, fp)
    n_fraud = tp + fn
    n_legit = tn + fp
    n_rows = tp + fp + fn + tn
    report = {
        "fraud": build_row(fraud, n_fraud),
        "legitimate": build_row(legitimate, n_legit),
        "accuracy": build_row([lit(None), lit(None), accuracy()], n_rows),
        "macro avg": build_row(
            [(a + b) / 2 for a, b in zip(fraud, legitimate)], n_rows
        ),
        "weighted avg": build_row(
            [
                ratio_or_zero(a * n_fraud + b * n_legit, n_rows)
                for a, b in zip(fraud, legitimate)
            ],
            n_rows,
        ),
    }
    counts = filter_labelled_payments(scored).groupBy(*groups).agg(*confusion_counts())
    return to_long(counts, report, "report_row", "scores", keep=groups).select(
        *groups, "report_row", "scores.*"
    )


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Return labelled rows with a probability in [0, 1]. NaN sorts above 1, so it is also excluded."""
    return filter_labelled_payments(scored).filter(col("probability").between(0, 1))


def curve_points(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute each group's ROC and precision-recall curves, with one point per distinct probability."""
    return _counts_by_threshold(scored, groups).selectExpr(
        *groups,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        "tp / (tp + fp) AS precision_score",
    )


def probability_diagnostics(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute exact log loss, ROC AUC and average precision per group."""
    n_fraud = col("frauds")
    n_legit = col("others")
    threshold = col("threshold")
    losses = n_fraud * log_loss(threshold) + n_legit * log_loss(1 - threshold)
    # Fraction of legitimate rows ranked below a fraud row with this probability, counting ties as half.
    fraction_below = try_divide(col("fp_total") - col("fp") + n_legit / 2, "fp_total")
    return (
        _counts_by_threshold(scored, groups)
        .groupBy(*groups)
        .agg(
            F.sum(n_fraud + n_legit).alias("n_rows"),
            F.sum(n_fraud).alias("n_fraud"),
            (F.sum(losses) / F.sum(n_fraud + n_legit)).alias("log_loss"),
            try_divide(F.sum(n_fraud * fraction_below), F.sum(n_fraud)).alias(
                "roc_auc"
            ),
            try_divide(F.sum(n_fraud * expr("tp / (tp + fp)")), F.sum(n_fraud)).alias(
                "average_precision"
            ),
        )
    )


def training_diagnostics(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, fraud-class and weighted metrics, log loss and AUC per group."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)

    def weight_by_support(fraud: Column, legitimate: Column) -> Column:
        return (fraud * (tp + fn) + legitimate * (tn + fp)) / (tp + fp + fn + tn)

    counts = with_accuracy_and_f1(
        filter_valid_scores(scored).groupBy(*groups).agg(*confusion_counts())
    ).withColumns(
        {
            "weighted_precision": weight_by_support(
                ratio_or_zero(tp, tp + fp), ratio_or_zero(tn, tn + fn)
            ),
            "weighted_recall": accuracy(),
            "weighted_f1": weight_by_support(
                binary_f1(), ratio_or_zero(2 * tn, 2 * tn + fp + fn)
            ),
        }
    )
    return counts.join(
        probability_diagnostics(scored, groups).drop("n_rows", "n_fraud"), list(groups)
    )


def calibration(
    scored: DataFrame, groups: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare mean probability with the observed fraud rate in equal-width, 0-indexed bins; the last includes 1."""
    bin_index = least(floor(col("probability") * n_bins), lit(n_bins - 1)).cast("int")
    return (
        filter_valid_scores(scored)
        .groupBy(*groups, bin_index.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            avg("probability").alias("mean_probability"),
            avg(col(LABEL).cast("int")).alias("fraud_rate"),
        )
    )


def best_f1_threshold(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return each group's highest threshold that maximizes F1, and the F1 of flagging probabilities above 0.5."""
    points = (
        _counts_by_threshold(scored, groups)
        .withColumn("fn", expr("tp_total - tp"))
        .withColumn("f1_score", binary_f1())
    )
    default_f1 = min_by("f1_score", when(col("threshold") > 0.5, col("threshold")))
    return (
        points.groupBy(*groups)
        .agg(
            F.max(struct("f1_score", "threshold", "tp", "fp", "fn")).alias("best"),
            coalesce(default_f1, lit(0.0)).alias("default_f1"),
        )
        .select(
            *groups,
            "best.threshold",
            "best.tp",
            "best.fp",
            "best.fn",
            "best.f1_score",
            "default_f1",
        )
    )


def approx_roc_auc(
    scored: DataFrame, groups: Sequence[str], n_quantiles: int = 200
) -> DataFrame:
    """Estimate ROC AUC per group in a single aggregation, with an error of at most ``1.5 / n_quantiles``.

    Each class is summarised by evenly spaced quantiles, which adapt to skewed probability distributions.
    The AUC is computed from the rank-sum statistic of the two sets of quantiles.
    """
    quantile_levels = f"array({', '.join(f'{(index + 0.5) / n_quantiles}D' for index in range(n_quantiles))})"

    def approx_quantiles(condition: str) -> Column:
        return expr(
            f"percentile_approx(if({condition}, probability, NULL), {quantile_levels}, {10 * n_quantiles})"
        )

    def fraud_rank_sum_sql(tie_order: int) -> str:
        merged = f"""sort_array(concat(
            transform(frauds, p -> named_struct('p', p, 'tie', {tie_order})),
            transform(others, p -> named_struct('p', p, 'tie', 0))))"""
        return f"aggregate(transform({merged}, (entry, i) -> if(entry.tie = 0, 0, i)), 0L, (a, b) -> a + b)"

    # Average the rank sums with tied fraud values sorted first and last, so each tie contributes 0.5.
    u_statistic = f"({fraud_rank_sum_sql(-1)} + {fraud_rank_sum_sql(1)}) / 2 - {n_quantiles * (n_quantiles - 1) // 2}"
    return (
        filter_valid_scores(scored)
        .groupBy(*groups)
        .agg(
            count("*").alias("n_rows"),
            count_if(LABEL).alias("n_fraud"),
            approx_quantiles(LABEL).alias("frauds"),
            approx_quantiles(f"NOT {LABEL}").alias("others"),
        )
        .selectExpr(
            *groups,
            "n_rows",
            "n_fraud",
            f"({u_statistic}) / {n_quantiles**2} AS approx_auc",
        )
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Compare the latest predictions of each pair of models on the payments that both scored.

    Payments are first counted by prediction pattern, so model pairs are generated once per pattern rather
    than once per payment.
    """
    latest = scores.groupBy(KEY, "model_run_id").agg(
        max_by("predict", "score_id").alias("flagged"),
        max_by(col("predict").eqNullSafe(col(LABEL)), "score_id").alias("correct"),
    )
    patterns = (
        latest.groupBy(KEY)
        .agg(
            sort_array(
                collect_list(struct("model_run_id", "flagged", "correct"))
            ).alias("verdicts")
        )
        .groupBy("verdicts")
        .count()
    )
    pairs = patterns.select(
        "*", posexplode("verdicts").alias("position", "a")
    ).selectExpr(
        "count",
        "a",
        "explode(slice(verdicts, position + 2, array_size(verdicts))) AS b",
    )

    def count_payments(condition: str) -> Column:
        return sum_counts(when(expr(condition), col("count")))

    return pairs.groupBy(
        col("a.model_run_id").alias("model_a"), col("b.model_run_id").alias("model_b")
    ).agg(
        F.sum("count").alias("n_shared"),
        count_payments("a.flagged AND b.flagged").alias("n_both"),
        count_payments("a.flagged AND NOT b.flagged").alias("n_only_a"),
        count_payments("b.flagged AND NOT a.flagged").alias("n_only_b"),
        count_payments("NOT a.flagged AND NOT b.flagged").alias("n_neither"),
        (count_payments("a.flagged = b.flagged") / F.sum("count")).alias("agreement"),
        count_payments("a.flagged != b.flagged AND a.correct").alias("n_a_right"),
        count_payments("a.flagged != b.flagged AND b.correct").alias("n_b_right"),
    )


def _counts_by_threshold(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count ``frauds`` and ``others`` per distinct probability, with totals at or above it as ``tp`` and ``fp``."""
    counts = (
        filter_valid_scores(scored)
        .groupBy(*groups, col("probability").alias("threshold"))
        .agg(count_if(LABEL).alias("frauds"), count_if(~col(LABEL)).alias("others"))
    )
    sums = {"point_no": lit(1), "tp": "frauds", "fp": "others"}
    return running_totals(counts, groups, [desc("threshold")], sums)
