"""Check that each query with reference SQL matches DuckDB's result on the same tables."""

import re
from importlib import import_module

import pytest

from starkeep.queries import find_queries
from tests.support import assert_matches_sql, explain_plan


def get_reference_sql(query):
    module = import_module(query.__module__.removesuffix("queries") + "sql")
    return getattr(module, query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in find_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_reference_sql(query))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", explain_plan(result_df)
    )
