"""Tests for skew join handling and predicate pushdown in physical plans."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, expr, lit, xxhash64

from starkeep.operators import joins, lookups, presence, scd2
from starkeep.operators.facts import find_matching_facts
from starkeep.plans import tables as t
from starkeep.plans.loads.queries import strict_key_lookup
from starkeep.plans.reports.jobs import flat_sales
from starkeep.plans.reports.queries import top_products_by_month
from starkeep.plans.sales import (
    OrderDateRange,
    StarKeys,
    aggregate_daily_sales,
    online_orders,
)
from starkeep.sources.store import open_tables
from tests.support import explain_plan, settings

# Simulate cluster scale on small data: disable auto-broadcast and lower the AQE size thresholds.
SMALL_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}
NUM_ROWS = 60_000


def hot(name):
    """Return a skewed key column that is 0 for about a third of the rows."""
    return expr(f"IF(pmod(hash(id, '{name}'), 3) = 0, 0, id) AS {name}")


def incompressible_amount(name):
    """Return an incompressible amount column, so shuffle size scales with row count."""
    return xxhash64("id").cast("decimal(38,6)").alias(name)


def versions(spark, dimension):
    tracked_columns = (lit(0).alias(name) for name in dimension.tracked)
    key_columns = (col("id").alias(name) for name in (dimension.key, dimension.member))
    return scd2.opened(
        spark.range(NUM_ROWS).select(*key_columns, *tracked_columns),
        dimension,
        t.INITIAL_VALID_FROM,
    )


def count_skew_joins(spark, df):
    """Execute `df` and count the joins in which AQE split a skewed partition."""
    with settings(spark, SMALL_SCALE_CONF):
        df.toArrow()
        final_plan = explain_plan(df).split("== Initial Plan ==")[0]
    return final_plan.count("skew=true")


@pytest.fixture
def lines(spark):
    columns = (
        hot("sales_order_id"),
        hot("product_id"),
        incompressible_amount("line_total"),
    )
    constants = {"order_qty": lit(1), "order_day": lit(date(2014, 1, 1))}
    return (
        spark.range(NUM_ROWS, numPartitions=8).select(*columns).withColumns(constants)
    )


@pytest.mark.parametrize(
    "lookup",
    [
        lookups.with_key,
        lookups.with_first_key,
        lookups.with_current_key,
        lambda *args: lookups.with_key_in_force(*args, day="order_day"),
    ],
    ids=["plain", "first", "current", "in_force"],
)
def test_lookup_uses_skew_join_even_when_grouped_by_join_key(spark, lines, lookup):
    keyed_df = lookup(lines, versions(spark, t.PRODUCTS), t.PRODUCTS)
    totals_df = keyed_df.groupBy("product_id", "product_key").agg(F.sum("line_total"))
    assert count_skew_joins(spark, totals_df) == 1


def test_load_uses_skew_joins_for_orders_and_products(spark, lines):
    orders_df = spark.range(NUM_ROWS).selectExpr(
        "id AS sales_order_id", "id AS customer_id", "DATE '2014-01-01' AS order_day"
    )
    dimensions = versions(spark, t.CUSTOMERS), versions(spark, t.PRODUCTS)
    star_keys = StarKeys(t.CALENDAR, *dimensions, lookups.with_current_key)
    assert (
        count_skew_joins(
            spark,
            aggregate_daily_sales(
                star_keys.key_sales(orders_df, lines.drop("order_day"))
            ),
        )
        == 2
    )


def test_left_join_handles_skew_on_right_side(spark, lines):
    orders_df = spark.range(NUM_ROWS).toDF("sales_order_id")
    assert (
        count_skew_joins(
            spark, presence.left_join_skewed(orders_df, lines, "sales_order_id")
        )
        == 1
    )


def test_fact_merge_uses_skew_joins_for_hot_key(spark, lines):
    existing_df = lines.select("product_id", "line_total")
    incoming_df = existing_df.groupBy("product_id").agg(
        F.max("line_total").alias("line_total")
    )
    matched_df = find_matching_facts(
        existing_df, incoming_df, ["product_id"], ["line_total"]
    )
    unmatched_df = joins.look_up(existing_df, incoming_df, "product_id", "left_anti")
    assert count_skew_joins(spark, unmatched_df.unionByName(matched_df)) == 2


def test_order_scan_pushes_down_date_range_and_prunes_columns(spark, sample_dir):
    orders_df = online_orders(
        open_tables(spark, sample_dir), date(2013, 6, 30), date(2013, 12, 31)
    )
    plan = explain_plan(orders_df.select("sales_order_id"), "formatted")
    filters = re.search("PushedFilters: (.*)", plan)[1]
    assert "GreaterThanOrEqual(order_date,2013-07-01T00:00)" in filters
    assert "LessThan(order_date,2014-01-01T00:00)" in filters
    assert "modified_date" not in re.search("ReadSchema: (.*)", plan)[1]


def pushed_filters(df):
    return re.findall("PushedFilters: (.*)", explain_plan(df, "formatted"))


def test_entry_date_filter_is_pushed_down(spark, sample_dir):
    orders_df = OrderDateRange(entered_since=date(2014, 3, 1)).orders(
        open_tables(spark, sample_dir)
    )
    assert (
        "GreaterThanOrEqual(modified_date,2014-03-01T00:00)"
        in pushed_filters(orders_df)[0]
    )


def test_business_key_filter_is_pushed_down_to_both_sides_of_lookup(spark, sample_dir):
    filters_per_scan = pushed_filters(
        strict_key_lookup(spark, sample_dir).filter("product_id = 7")
    )
    assert ["EqualTo(product_id,7)" in filters for filters in filters_per_scan] == [
        True,
        True,
    ]


def test_export_month_is_pushed_down_as_date_key_range(spark, sample_dir):
    filters = pushed_filters(flat_sales(open_tables(spark, sample_dir), [201212]))[0]
    assert "GreaterThanOrEqual(date_key,701)" in filters
    assert "LessThanOrEqual(date_key,731)" in filters


def test_point_in_time_lookup_uses_equi_join_with_many_versions(spark):
    day = date_add(lit(date(2012, 1, 1)), (col("id") % 1_400).cast("int"))
    version_columns = {
        "valid_from": day - 1,
        "valid_to": day,
        "product_id": lit(1).cast("bigint"),
    }
    daily_versions_df = (
        spark.range(1_400)
        .withColumns(version_columns)
        .withColumnRenamed("id", "product_key")
    )
    single_product_id = expr("1 + id DIV 5000000")
    sales_df = spark.range(5_000_000).withColumns(
        {"product_id": single_product_id, "day": day}
    )
    keyed_df = lookups.with_key_in_force(sales_df, daily_versions_df, t.PRODUCTS, "day")
    assert re.findall("Join condition: (.*)", explain_plan(keyed_df, "formatted")) == [
        "None"
    ]
    assert (
        keyed_df.agg(count_if(expr("product_key = id % 1400"))).first()[0] == 5_000_000
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = explain_plan(top_products_by_month(spark, sample_dir))
    assert re.search("WindowGroupLimit .*, 10, Partial", plan)
