"""Check that every query with a reference SQL statement returns the same result as that statement."""

import importlib
import pkgutil

import pytest

from cardwarden import queries
from cardwarden.sources.datasets import SCHEMAS
from tests.awkward_data import write_edge_case_datasets
from tests.support import assert_same_rows, append_dataset_file, run_sql


def discover_query_sql_pairs():
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(
        module for module in module_names if f"{module}_sql" in module_names
    ):
        query_module, sql_module = (
            importlib.import_module(f"{queries.__name__}.{module}")
            for module in (name, f"{name}_sql")
        )
        for attr_name, statement in vars(sql_module).items():
            if (
                attr_name.isupper()
                and not attr_name.startswith("_")
                and callable(getattr(query_module, attr_name.lower(), None))
            ):
                yield pytest.param(
                    getattr(query_module, attr_name.lower()),
                    statement,
                    id=attr_name.lower(),
                )


parametrize_queries = pytest.mark.parametrize(
    "query, sql", list(discover_query_sql_pairs())
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_dataset_file(dataset_dir, name, [])
    return str(dataset_dir)


def check(spark, query, sql, dataset_dir):
    actual = query(spark, dataset_dir).toArrow()
    expected = run_sql(sql, dataset_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@parametrize_queries
def test_matches_sql_on_datasets(spark, data_dir, query, sql):
    check(spark, query, sql, data_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, awkward_dir, as_on_large_tables, query, sql
):
    check(spark, query, sql, awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    check(spark, query, sql, empty_dir)
