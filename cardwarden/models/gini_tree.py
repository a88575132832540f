"""A shallow decision tree that analysts can read as rules. Every amount and category is evaluated, without binning."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from cardwarden.operators.running import running_totals
from cardwarden.runtime import materialize
from cardwarden.schema import LABEL, TEXT_FEATURES

_RULE_SCHEMA = pa.schema(
    {
        "node_no": pa.int64(),
        "depth": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.decimal128(10, 2),
        "match_value": pa.string(),
        "n_rows": pa.int64(),
        "n_fraud": pa.int64(),
    }
)


@dataclass
class _Rule:
    node_no: int
    depth: int
    feature: str | None = None
    threshold: Decimal | None = None
    match_value: str | None = None
    n_rows: int = 0
    n_fraud: int = 0


def grow_gini_tree(
    train: DataFrame, max_depth: int = 5, categorical: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Fit the tree and return one row per node. Rows that meet node n's condition go to 2n + 1, the rest to 2n.

    Each level takes one aggregation over ``train``, from which only each node's best split is collected.
    """
    n_rows, n_fraud = train.agg(count("*"), count_if(LABEL)).collect()[0]
    rules = {1: _Rule(1, 0, n_rows=n_rows, n_fraud=n_fraud)}
    for depth in range(max_depth):
        impure_nodes = [
            rule
            for rule in rules.values()
            if rule.depth == depth and 0 < rule.n_fraud < rule.n_rows
        ]
        if not impure_nodes:
            break
        routed = train.withColumn("node_no", _route_to_node(rules, 1))
        for split in _find_best_splits(routed, impure_nodes, categorical).collect():
            rule, left = rules[split.node_no], 2 * split.node_no
            rule.feature = ("amount", *categorical)[split.column_no]
            rule.threshold, rule.match_value = split.threshold, split.match_value
            rules[left] = _Rule(
                left,
                depth + 1,
                n_rows=rule.n_rows - split.r,
                n_fraud=rule.n_fraud - split.f,
            )
            rules[left + 1] = _Rule(
                left + 1, depth + 1, n_rows=split.r, n_fraud=split.f
            )
    columns = list(zip(*map(astuple, rules.values())))
    return train.sparkSession.createDataFrame(pa.table(columns, schema=_RULE_SCHEMA))


def _route_to_node(rules: dict[int, _Rule], node_no: int) -> Column:
    rule = rules[node_no]
    if rule.feature is None:
        return lit(node_no)
    value = col(rule.feature)
    condition = (
        value > rule.threshold
        if rule.feature == "amount"
        else value == rule.match_value
    )
    return when(condition, _route_to_node(rules, 2 * node_no + 1)).otherwise(
        _route_to_node(rules, 2 * node_no)
    )


def _find_best_splits(
    routed: DataFrame, nodes: Sequence[_Rule], categorical: Sequence[str]
) -> DataFrame:
    """Return each node's best cost-reducing split, with its right child's row count ``r`` and fraud count ``f``."""
    stack_args = ", ".join(
        [
            "0, amount, NULL",
            *(f"{i}, NULL, `{name}`" for i, name in enumerate(categorical, 1)),
        ]
    )
    counts = materialize(
        routed.filter(col("node_no").isin([node.node_no for node in nodes]))
        .selectExpr(
            "node_no",
            LABEL,
            f"stack({len(categorical) + 1}, {stack_args}) AS (column_no, threshold, match_value)",
        )
        .groupBy("node_no", "column_no", "threshold", "match_value")
        .agg(count("*").alias("r"), count_if(LABEL).alias("f"))
    )
    # Amounts have two decimal places, so a bucket holds at most 200,000 distinct values.
    bucket = F.expr("threshold div 1000")
    amounts = counts.filter("column_no = 0")
    cumulative = running_totals(
        amounts, ["node_no"], ["threshold"], {"rows": "r", "frauds": "f"}, bucket
    )
    above_threshold = cumulative.withColumns(
        {"r": F.expr("rows_total - rows"), "f": F.expr("frauds_total - frauds")}
    )

    sizes = ", ".join(
        f"{node.node_no}, array({node.n_rows}L, {node.n_fraud}L)" for node in nodes
    )
    candidates = (
        counts.filter("match_value IS NOT NULL")
        .unionByName(above_threshold.select(*counts.columns))
        .selectExpr(
            "*",
            f"map({sizes})[node_no][0] - r AS rest_r",
            f"map({sizes})[node_no][1] - f AS rest_f",
        )
        # A split lowers the cost if and only if both children are non-empty and have different fraud rates.
        .filter(
            f"{_cast_decimal_sql('f')} * rest_r != {_cast_decimal_sql('rest_f')} * r"
        )
    )
    best = F.min(
        struct(_exact_split_cost(), "column_no", "threshold", "match_value", "r", "f")
    )
    return (
        candidates.groupBy("node_no")
        .agg(best.alias("best"))
        .select("node_no", "best.*")
    )


def _exact_split_cost() -> Column:
    """Return a sort key that orders splits exactly by weighted Gini impurity, for up to 10^12 rows.

    The cost is a fraction, and doubles would break some true ties and lose some small differences. It is
    therefore expanded by long division, to enough digits to distinguish any two unequal costs.
    """
    divisor = f"({_cast_decimal_sql('r')} * rest_r)"
    remainder = f"({_cast_decimal_sql('f')} * (r - f) * rest_r + {_cast_decimal_sql('rest_f')} * (rest_r - rest_f) * r)"
    digits = []
    for _ in range(5):
        digits.append(f"{remainder} div {divisor}")
        remainder = f"({remainder} % {divisor} * {10**12})"
    return F.expr(f"array({', '.join(digits)})")


def _cast_decimal_sql(expr: str) -> str:
    return f"CAST({expr} AS decimal(38,0))"
