"""Test sketch error bounds and validate models against brute-force results or held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from starkeep.operators.learning import logistic_score
from starkeep.operators.profiles import frequent_values, profile_columns
from starkeep.operators.recommend import recommend
from starkeep.plans.models import queries as models
from starkeep.plans.quality.queries import approx_hot_keys, source_column_profile
from starkeep.plans.reports.queries import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
)
from starkeep.plans.sql import DATED_FACTS, ONLINE_LINES
from tests.shop import WATERMARK, order, read_rows
from tests.support import row_multiset, fetch_rows, create_df

PURCHASES = """SELECT DISTINCT customer_id, product_id FROM dw_fact
               JOIN dw_customer USING (customer_key) JOIN dw_product USING (product_key)"""


def test_distinct_buyers_are_within_tolerance_and_line_counts_are_exact(
    spark, data_dir
):
    exact = fetch_rows(
        data_dir,
        f"""SELECT product_subcategory_id, period, count(*), count(DISTINCT customer_id) FROM (
                SELECT *, unnest([strftime(order_day, '%Y-%m'), year(order_day)::VARCHAR, 'all'])
                          AS period
                FROM {ONLINE_LINES} JOIN src_product USING (product_id)
                WHERE customer_id IS NOT NULL AND product_subcategory_id IS NOT NULL
            ) GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(approx_distinct_buyers(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], 0.05, 1
    )


def test_quantiles_are_actual_order_values_within_rank_error(spark, data_dir):
    totals_sql = f"""SELECT strftime(order_day, '%Y-%m') AS month, sum(line_total) AS total
                 FROM {ONLINE_LINES} GROUP BY month, sales_order_id"""
    totals_by_month = dict(
        fetch_rows(
            data_dir, f"SELECT month, list(total) FROM ({totals_sql}) GROUP BY ALL"
        )
    )
    result = approx_order_value_quantiles(spark, data_dir).collect()
    assert row_multiset(row[:2] for row in result) == row_multiset(
        (month, len(v)) for month, v in totals_by_month.items()
    )
    for month, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                n
                for n, value in enumerate(sorted(totals_by_month[month]), 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_quantiles_preserve_decimal_precision(spark, store_of):
    amount = Decimal("12345678901234567890.123457")
    orders = [order(1, datetime(2014, 1, 1), 1)]
    source_store = store_of(src_header=orders, src_detail=[(1, 1, 1, 1, 0, amount)])
    result_df = approx_order_value_quantiles(spark, source_store.location)
    assert row_multiset(result_df) == row_multiset(
        [("2014-01", 1, amount, amount, amount)]
    )


def test_reports_all_hot_keys_and_no_rare_keys(spark, data_dir):
    result = approx_hot_keys(spark, data_dir).collect()
    for table, column in (("src_detail", "product_id"), ("src_header", "customer_id")):
        counts_sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} NOT NULL GROUP BY ALL"
        counts = dict(fetch_rows(data_dir, counts_sql))
        total, reported = sum(counts.values()), [
            row for row in result if row.key_column == column
        ]
        hot_keys = {value for value, count in counts.items() if count >= 0.01 * total}
        assert hot_keys and hot_keys <= {row.key_value for row in reported}
        for _, value, estimate, total_rows in reported:
            assert total_rows == total and counts[value] >= 0.005 * total
            assert abs(estimate - counts[value]) <= 0.005 * total


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    value = expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 < 5 THEN -2 ELSE id END"
    )
    df = spark.range(1_000_000, numPartitions=16).select(value.alias("value"))
    [(hot_key, estimate, total)] = frequent_values(df, "value", 0.01).collect()
    assert (hot_key, total) == (-1, 1_000_000) and abs(estimate - 10_000) <= 5_000
    profile = profile_columns(df, ["value"], distinct=True).first()
    assert profile.distinct_values == pytest.approx(986_002, rel=0.05)


def test_profile_has_exact_row_and_null_counts_and_approx_distinct_counts(
    spark, data_dir
):
    profile = source_column_profile(spark, data_dir).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 19
    for table, column, row_count, null_count, distinct_count in profile:
        aggregates = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        [exact] = fetch_rows(data_dir, f"SELECT {aggregates} FROM {table}")
        assert (row_count, null_count, distinct_count) == (
            *exact[:2],
            pytest.approx(exact[2], 0.1, 1),
        )


def expected_rfm_features(data_dir, cutoff):
    cutoff_filter = f"FILTER (date_sql <= '{cutoff}')"
    return fetch_rows(
        data_dir,
        f"""SELECT customer_id, DATE '{cutoff}' - max(date_sql) {cutoff_filter},
                   count(DISTINCT date_sql) {cutoff_filter} AS days, coalesce(sum(line_total) {cutoff_filter}, 0),
                   max(date_sql) > '{cutoff}'
            FROM {DATED_FACTS} JOIN dw_customer USING (customer_key) WHERE date_sql <= '{WATERMARK}'
            GROUP BY ALL HAVING days > 0 ORDER BY ALL""",
    )


def features(rows):
    return np.log1p(np.maximum(np.array([row[1:4] for row in rows], dtype=float), 0))


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    result = sorted(models.customer_segments(spark, data_dir).collect())
    assert [row[:4] for row in result] == [
        row[:4] for row in expected_rfm_features(data_dir, WATERMARK)
    ]
    points, segments = features(result), np.array([row.segment for row in result]) - 1
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2


def test_repeat_purchase_model_minimizes_regularized_log_loss(spark, data_dir):
    training_rows = expected_rfm_features(data_dir, WATERMARK - timedelta(days=180))
    result = sorted(models.repeat_purchase_scores(spark, data_dir).collect())
    assert [row[:2] for row in result] == [(row[0], row[4]) for row in training_rows]
    design_matrix = np.column_stack(
        [np.ones(len(training_rows)), features(training_rows)]
    )
    labels, scores = np.array([row[1:] for row in result], dtype=float).T
    weights = np.linalg.lstsq(design_matrix, np.log(scores / (1 - scores)))[0]
    assert 1 / (1 + np.exp(-design_matrix @ weights)) == pytest.approx(
        scores, abs=1e-12
    )
    gradient = design_matrix.T @ (scores - labels) / len(labels) + 0.01 * np.array(
        [0, *weights[1:]]
    )
    assert gradient == pytest.approx(np.zeros(4), abs=1e-9)


@pytest.mark.parametrize("label", [False, True])
def test_logistic_score_equals_label_for_single_class_data(spark, label):
    df = create_df(spark, "x double, y boolean", [(1.0, label), (2.0, label)])
    assert row_multiset(df.select(logistic_score(df, ["x"], "y", 0.005))) == {
        (float(label),): 2
    }


def test_recommends_up_to_ten_current_unpurchased_products_per_customer(
    spark, data_dir
):
    current_products = {
        row[1] for row in read_rows(data_dir, "dw_product") if row[-1] == date.max
    }
    eligible_by_customer = {
        c: set(current_products)
        for (c,) in fetch_rows(data_dir, "SELECT customer_id FROM dw_customer")
    }
    for customer_id, product_id in fetch_rows(data_dir, PURCHASES):
        eligible_by_customer[customer_id].discard(product_id)
    recs_by_customer = defaultdict(list)
    for row in sorted(models.product_recommendations(spark, data_dir).collect()):
        recs_by_customer[row.customer_id].append(row)
    assert recs_by_customer.keys() <= eligible_by_customer.keys()
    for customer_id, eligible_products in eligible_by_customer.items():
        recs = recs_by_customer[customer_id]
        assert [row.offer_rank for row in recs] == list(
            range(1, min(10, len(eligible_products)) + 1)
        )
        assert len({row.product_id for row in recs} & eligible_products) == len(recs)
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, sample_dir, store_of
):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    tables = {name: read_rows(data_dir, name) for name in ("dw_customer", "dw_product")}
    training_facts = [
        row for row in read_rows(data_dir, "dw_fact") if row[0] and row[0] <= 760
    ]
    recs_df = models.product_recommendations(
        spark, store_of(dw_fact=training_facts, **tables).location
    )

    training_pairs = set(fetch_rows(data_dir, f"{PURCHASES} WHERE date_key <= 760"))
    buyers = {customer_id for customer_id, _ in training_pairs}
    held_out_pairs = {
        pair
        for pair in set(fetch_rows(data_dir, PURCHASES)) - training_pairs
        if pair[0] in buyers
    }
    current_products = {row[1] for row in tables["dw_product"] if row[-1] == date.max}
    best_sellers = [
        p
        for p, _ in Counter(p for _, p in sorted(training_pairs)).most_common()
        if p in current_products
    ]
    baseline_pairs = {
        (c, p)
        for c in buyers
        for p in [p for p in best_sellers if (c, p) not in training_pairs][:10]
    }
    predicted_pairs = set(row_multiset(recs_df.select("customer_id", "product_id")))
    assert len(predicted_pairs & held_out_pairs) > 1.1 * len(
        baseline_pairs & held_out_pairs
    )


def test_counts_all_purchases_of_skewed_buyer_without_pair_explosion(spark):
    skewed_df = spark.range(200_000).select(
        lit(0).alias("buyer"), col("id").alias("item")
    )
    purchases_df = skewed_df.union(
        create_df(spark, "buyer int, item bigint", [(1, 5), (1, 300_000)])
    )
    candidates_df = create_df(
        spark, "item bigint", [(-1,), (5,), (199_999,), (300_000,)]
    )
    recs_df = recommend(
        purchases_df, spark.range(3).toDF("buyer"), candidates_df, top=2, passes=1
    )
    assert sorted(row[:3] for row in recs_df.collect()) == [
        *((0, 1, 300_000), (0, 2, -1)),
        *((1, 1, 199_999), (1, 2, -1)),
        *((2, 1, 5), (2, 2, 199_999)),
    ]
