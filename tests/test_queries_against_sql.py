"""Check each built-in query against its reference SQL, where one is defined."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from orderflow.plans.catalog import discover_queries
from tests.support import to_multiset, get_physical_plan, run_sql

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture
def checked_writes(monkeypatch):
    """Check the physical plan of every intermediate write for unscalable operators."""
    original_init = DataFrameWriter.__init__

    def checked_init(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", checked_init)


def assert_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL[name])
    assert_scalable(result_df)
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_exported_tables(spark, small_tables, name):
    assert_matches_sql(spark, name, small_tables)


@pytest.mark.usefixtures("checked_writes")
@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward_tables, no_broadcast, name
):
    assert_matches_sql(spark, name, awkward_tables)


def test_docs_list_every_query_with_its_summary():
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs
