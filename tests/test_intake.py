"""Tests for ingesting text dumps, database tables, staged lines and product changes."""

import random
from datetime import date, datetime
from uuid import UUID, uuid4

import duckdb
import pytest
from pyspark.sql.functions import lit

from starkeep import Store, Table
from starkeep.plans import tables as t
from starkeep.plans.intake import products, queries, staged
from starkeep.plans.sales import OrderDateRange
from starkeep.sources.catalog import CatalogTables
from starkeep.sources.jdbc import JdbcTables, build_partition_predicates
from starkeep.sources.store import working_copy
from tests.shop import order, read_rows
from tests.support import row_multiset, fetch_rows, create_df

NOTES = Table(
    "notes",
    {
        "title": "string",
        "id": "int",
        "price": "decimal(19,4)",
        "at": t.TIME,
        "body": "string",
    },
)


@pytest.mark.parametrize("low, high", [(0, 1), (-5, 30), (-(2**63), 2**63 - 1)])
def test_each_key_matches_exactly_one_partition_predicate(low, high):
    match_count = " + ".join(
        f"(({predicate}) IS TRUE)::INT"
        for predicate in build_partition_predicates("id", low, high, 8)
    )
    keys = ", ".join(
        f"({key})" for key in ["NULL", low - 1, low, high, high + 1, *range(-9, 40)]
    )
    assert duckdb.sql(
        f"SELECT DISTINCT {match_count} FROM (VALUES {keys}) t(id)"
    ).fetchall() == [(1,)]


def create_orders_database(orders, time_type):
    """Write `orders` to a Derby database and return its JDBC URL. Derby is embedded, so needs no server."""
    java_system = orders.sparkSession._jvm.System
    java_system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
    url = f"jdbc:derby:memory:test{uuid4().hex};create=true"
    string_dates_df = t.HEADER.plus(
        order_date="string", modified_date="string"
    ).conform(orders)
    write_options = {
        "createTableColumnTypes": f"ORDER_DATE {time_type}, MODIFIED_DATE {time_type}"
    }
    string_dates_df.toDF(*map(str.upper, orders.columns)).write.options(
        **write_options
    ).jdbc(url, "SALES.ORDERS")
    return url


def test_jdbc_source_returns_only_online_sales_in_date_range(spark, odd_dir):
    tables = Store(spark, odd_dir)
    url = create_orders_database(tables.read(t.HEADER), "VARCHAR(26)")
    detail_df = tables.read(t.DETAIL)
    detail_df = detail_df.withColumn("line_total", lit(1))
    detail_df.toDF(*map(str.upper, detail_df.columns)).write.jdbc(url, "SALES.LINES")
    table_names = {t.HEADER.name: "SALES.ORDERS", t.DETAIL.name: "SALES.LINES"}
    database = JdbcTables(spark, url, table_names)
    date_range = OrderDateRange(
        date(2013, 6, 30), date(2014, 12, 30), entered_since=date(2013, 7, 1)
    )
    expected_df = detail_df.join(
        date_range.orders(tables), "sales_order_id", "left_semi"
    )
    assert (
        row_multiset(date_range.detail(database))
        == row_multiset(expected_df)
        != row_multiset([])
    )
    assert row_multiset(date_range.orders(database)) == row_multiset(
        date_range.orders(tables)
    )


def test_catalog_table_is_read_by_qualified_name_and_conformed_to_schema(spark):
    source_df = create_df(
        spark, "more int, store_id int, person_id int, customer_id int", [(4, 3, 2, 1)]
    )
    source_df.createOrReplaceGlobalTempView(t.CUSTOMER.name)
    customers_df = CatalogTables(spark, "global_temp").read(t.CUSTOMER)
    assert (dict(customers_df.dtypes), row_multiset(customers_df)) == (
        t.CUSTOMER.columns,
        row_multiset([(1, 2, 3)]),
    )


def test_staged_lines_are_converted_or_quarantined_with_raw_values(
    spark, odd_dir, store
):
    converted_df = staged.run_staged_conversion(Store(spark, odd_dir), store)
    converted_ids = {row.stage_row_id for row in converted_df.collect()}
    invalid_rows = {
        row for row in read_rows(odd_dir, "stage_lines") if row[0] not in converted_ids
    }
    assert converted_ids and row_multiset(
        store.read(staged.INVALID_LINES)
    ) == row_multiset(invalid_rows)


def test_product_changes_preserve_other_columns_and_are_idempotent(spark, odd_dir):
    source = working_copy(spark, odd_dir)
    original_values = {row[0]: row[3:] for row in source.read(t.PRODUCT).collect()}
    first_result = row_multiset(products.run_product_changes(source))
    null_values = (None,) * (len(t.PRODUCT.columns) - 3)
    assert all(
        row[3:-1] == original_values.get(row[0], null_values) for row in first_result
    )
    assert row_multiset(products.run_product_changes(source)) == first_result


def test_new_products_use_earliest_insert_and_column_defaults(spark, data_dir):
    result_df = queries.insert_products_with_defaults(spark, data_dir)
    columns = ", ".join(result_df.columns[:-1])
    existing_rows = fetch_rows(data_dir, f"SELECT {columns}, false FROM src_product")
    assert row_multiset(result_df.filter("NOT inserted")) == row_multiset(existing_rows)

    inserted_rows = sorted(result_df.filter("inserted").collect())
    first_inserts_sql = """
        SELECT product_id, product_name, list_price, rowguid
        FROM product_changes ANTI JOIN src_product USING (product_id) WHERE change_type = 'insert'
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at, change_id) = 1
        ORDER BY product_id"""
    for row, (*values, rowguid) in zip(
        inserted_rows, fetch_rows(data_dir, first_inserts_sql), strict=True
    ):
        rowguid = rowguid or str(UUID(row.rowguid))
        assert tuple(row) == (*values, None, rowguid, datetime(2015, 1, 1), True)
    assert len({row.rowguid for row in inserted_rows}) == len(inserted_rows) > 0


def test_product_inserts_share_load_timestamp_and_are_idempotent(spark, sample_dir):
    source = working_copy(spark, sample_dir)
    start_time = datetime.now()
    (load_time,) = {
        row.modified_date for row in products.run_product_inserts(source).collect()
    }
    assert start_time <= load_time <= datetime.now()
    assert products.run_product_inserts(source).count() == 0
