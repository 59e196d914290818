"""Tests that every query with an exact result matches its reference SQL."""

import importlib
import inspect
import pkgutil

import pytest

from tests.comparing import assert_matches_sql


def _discover_queries_with_sql():
    """Yield each ``(spark, data_dir)`` query with its same-named SQL constant, if it has one."""
    for package_name in ("plans", "reports", "streaming"):
        package = importlib.import_module(f"postlake.{package_name}")
        sql_module = importlib.import_module(f"postlake.{package_name}.sql")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for query_name, query in inspect.getmembers(module, inspect.isfunction):
                sql = getattr(sql_module, query_name.upper(), None)
                if sql and "data_dir" in inspect.signature(query).parameters:
                    yield pytest.param(query, sql, id=query_name)


pytestmark = pytest.mark.parametrize(
    ("query", "sql"), list(_discover_queries_with_sql())
)


def test_matches_sql_on_sample_data(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, like_a_cluster, awkward_dir, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
