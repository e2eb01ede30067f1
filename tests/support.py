"""Test helpers for building small DataFrames and comparing results regardless of row order."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import duckdb
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.shop import TABLES, arrow_table


def create_df(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(arrow_table(to_arrow_schema(schema), rows), schema)


def row_multiset(rows):
    """Return a Counter of row tuples from a DataFrame or an iterable."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that column names, types and rows match the DuckDB result (doubles within 1e-9)."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        approx_doubles = {
            k: pytest.approx(v, abs=1e-9)
            for k, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == {**expected_row, **approx_doubles}


def explain_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
