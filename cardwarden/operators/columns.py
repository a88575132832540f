"""Generic helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, inline, lit, struct
from pyspark.sql.types import NumericType

from cardwarden.functions.parsing import quoted


def drop_columns(df: DataFrame, columns: Iterable[str | int]) -> DataFrame:
    """Drop columns by name or by position."""
    return df.drop(
        *(
            df.columns[column] if isinstance(column, int) else column
            for column in columns
        )
    )


def split_columns_by_type(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[list[str], list[str]]:
    """Return the numeric and non-numeric column names as two lists."""
    names = df.columns if columns is None else columns
    numeric = [
        name for name in names if isinstance(df.schema[name].dataType, NumericType)
    ]
    return numeric, [name for name in names if name not in numeric]


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls in each named column with its default, adding the column if it is missing."""
    return df.withColumns(
        {
            name: (
                coalesce(quoted(name), lit(value)) if name in df.columns else lit(value)
            )
            for name, value in defaults.items()
        }
    )


def to_long(
    df: DataFrame,
    values: Mapping[str, Column] | Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, so a single aggregation can cover many columns."""
    if not isinstance(values, Mapping):
        values = {column: col(quoted(column)) for column in values}
    structs = (
        struct(lit(label).alias(name_col), expr.alias(value_col))
        for label, expr in values.items()
    )
    return df.select(*keep, inline(array(*structs)))


def fill_missing_groups(
    summary: DataFrame, groups: Mapping[str, Sequence[str]], fill_cols: Sequence[str]
) -> DataFrame:
    """Return a summary row for every combination of values in ``groups``, filling nulls in ``fill_cols`` with 0."""
    grid = summary.sparkSession.range(0, 1, 1, 1)
    for column, values in groups.items():
        grid = grid.withColumn(column, explode(lit(list(values))))
    return (
        grid.drop("id").join(summary, list(groups), "left").fillna(0, list(fill_cols))
    )


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Catalyst's predicate pushdown inlines a projection's expressions into the filter, once per reference.
    It does not inline generator output, so the columns are produced by a single-row generator.
    """
    if not columns:
        return df
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(quoted(name) for name in df.columns if name not in columns),
        inline(array(row))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
