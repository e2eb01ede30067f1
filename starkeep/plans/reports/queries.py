"""Sales reports. Star schema reports aggregate across all versions of a dimension member."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    first,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    percentile_approx,
    row_number,
    to_date,
    when,
    year,
    zeroifnull,
)

from starkeep.functions.dates import (
    month_index,
    month_label,
    month_name,
    month_start,
    year_label,
)
from starkeep.functions.money import net_unit_price, total
from starkeep.operators.baskets import Baskets
from starkeep.operators.facts import sum_to_grain
from starkeep.operators.history import version_ordering, latest_versions
from starkeep.operators.joins import look_up
from starkeep.operators.profiles import SKETCH_BITS
from starkeep.plans.reports import jobs
from starkeep.plans.sales import online_lines, online_orders, order_totals
from starkeep.plans.tables import (
    CUSTOMERS,
    DETAIL,
    DW_CUSTOMER,
    DW_FACT,
    DW_PRODUCT,
    MEASURES,
    PRODUCT,
    PRODUCTS,
)
from starkeep.plans.warehouse import (
    get_calendar,
    aggregate_daily_customer_sales,
    dated_facts,
    watermark,
    with_business_key,
)
from starkeep.session import sized_for, run_concurrently
from starkeep.sources.scratch import new_scratch_path, stage
from starkeep.sources.store import Store, open_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly online sales and distinct customers and products, excluding orphaned facts."""
    star = open_tables(spark, data_dir)
    facts = with_business_key(
        with_business_key(dated_facts(star), star, CUSTOMERS), star, PRODUCTS
    )
    is_customer = grouping("customer_id") == 0
    grouping_sets = [("month", "customer_id"), ("month", "product_id")]
    sales = facts.withColumn("month", month_start("date_sql"))
    member_totals = sales.groupingSets(
        grouping_sets, "month", "customer_id", "product_id"
    ).agg(
        is_customer.alias("is_customer"),
        count("*").alias("fact_rows"),
        *map(total, MEASURES),
    )
    sums = {
        name: F.sum(when(col("is_customer"), col(name))) for name in jobs.SUM_COLUMNS
    }
    monthly_totals = member_totals.groupBy("month").agg(
        sums.pop("fact_rows").alias("fact_rows"),
        count_if("is_customer").alias("customers"),
        count_if(~col("is_customer")).alias("products"),
        *(expr.alias(name) for name, expr in sums.items()),
    )
    return monthly_totals.select(
        year("month").alias("year"),
        F.month("month").alias("month_number"),
        month_name("month").alias("month_name"),
        *monthly_totals.columns[1:],
    )


def calendar_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rollup of each product's sales by month, by year and for all time."""
    return jobs.run_sales_rollup(open_tables(spark, data_dir), Store.scratch(spark))


def export_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalized sales to monthly partitions and read the result back."""
    return jobs.run_flat_export(
        open_tables(spark, data_dir), new_scratch_path(spark, "flat_sales")
    )


def daily_sales_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, rolling 7-day, year-to-date and prior-year sales for each calendar day.

    Facts are aggregated first, so the windows process only one row per day.
    """
    star = open_tables(spark, data_dir)
    daily_totals = dated_facts(star).groupBy("date_key").agg(total("line_total"))
    daily_sales = get_calendar(star).rows(spark).join(daily_totals, "date_key", "left")
    sales = zeroifnull("line_total")
    date_window = Window.orderBy("date_key")
    lag_days = datediff("date_sql", add_months("date_sql", -12))
    prior_year_sales = when(lag_days == 366, lag(sales, 366).over(date_window))
    return daily_sales.select(
        "date_sql",
        sales.alias("line_total"),
        F.sum(sales).over(date_window.rowsBetween(-6, 0)).alias("week_total"),
        F.sum(sales).over(date_window.partitionBy("year")).alias("year_to_date"),
        prior_year_sales.otherwise(lag(sales, 365).over(date_window)).alias(
            "year_before"
        ),
    )


def top_products_by_month(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each month's `top` products by revenue, with their latest names.

    Spark applies the rank limit in every task before the shuffle, so no task has to collect all
    of a month's rows.
    """
    star = open_tables(spark, data_dir)
    totals = sum_to_grain(
        jobs.aggregate_monthly_sales(star, PRODUCTS), ["month", "product_id"], MEASURES
    )
    rank_window = Window.partitionBy("month").orderBy(desc("line_total"), "product_id")
    ranked = totals.withColumn("sales_rank", row_number().over(rank_window))
    latest_products = latest_versions(star.read(DW_PRODUCT), PRODUCTS)
    top_products = ranked.filter(col("sales_rank") <= top).join(
        latest_products, "product_id"
    )
    sales_month = month_label("month").alias("sales_month")
    return top_products.select(
        sales_month, "sales_rank", "product_id", "product_name", *MEASURES
    )


def customer_lifetime_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's lifetime sales across all versions, with their latest name."""
    star = open_tables(spark, data_dir)
    versions = star.read(DW_CUSTOMER).groupBy("customer_id")
    customers = versions.agg(
        *(max_by(name, "customer_key").alias(name) for name in CUSTOMERS.tracked),
        bool_or(CUSTOMERS.is_open()).alias("is_current"),
    )
    sales_by_customer = aggregate_daily_customer_sales(star).groupBy("customer_id")
    lifetime_totals = sales_by_customer.agg(
        F.min("date_sql").alias("first_day"),
        F.max("date_sql").alias("last_day"),
        count("*").alias("active_days"),
        *map(total, MEASURES),
    )
    metrics = (zeroifnull(name).alias(name) for name in ("active_days", *MEASURES))
    joined = customers.join(lifetime_totals, "customer_id", "left")
    return joined.select(*customers.columns, "first_day", "last_day", *metrics)


def sales_by_then_and_now_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product sales by the name at the time of sale, alongside the current name."""
    star = open_tables(spark, data_dir)
    versions = star.read(DW_PRODUCT)
    sales_by_version = (
        star.read(DW_FACT).groupBy("product_key").agg(*map(total, MEASURES))
    )
    sales_by_name = (
        sales_by_version.join(versions, "product_key")
        .groupBy("product_id", col("product_name").alias("name_then"))
        .agg(count("*").alias("versions_sold"), *map(total, MEASURES))
    )
    current = latest_versions(versions.filter(PRODUCTS.is_open()), PRODUCTS)
    current_names = current.select("product_id", col("product_name").alias("name_now"))
    report = look_up(sales_by_name, current_names, "product_id")
    return report.select(
        "product_id", "name_then", "name_now", "versions_sold", *MEASURES
    )


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold per day before and after each price change in the product history."""
    star = open_tables(spark, data_dir)
    days_valid = datediff(least("valid_to", lit(watermark(star))), "valid_from")
    versions = (
        star.read(DW_PRODUCT)
        .drop("product_name")
        .filter(isnotnull("valid_to") & (days_valid > 0))
    )
    units_sold = (
        star.read(DW_FACT).groupBy("product_key").agg(total("product_quantity"))
    )
    ordering = version_ordering(PRODUCTS)
    sales_rates = ordering.split(versions).join(units_sold, "product_key", "left")
    sales_rates = sales_rates.withColumn(
        "rate", zeroifnull("product_quantity") / days_valid
    )
    pairs = ordering.with_previous(
        sales_rates, "before", "valid_to", "current_price", "rate"
    )
    contiguous = pairs.filter(col("before.valid_to") == col("valid_from"))
    return contiguous.filter(
        col("before.current_price") != col("current_price")
    ).select(
        "product_key",
        "product_id",
        col("valid_from").alias("change_day"),
        col("before.current_price").alias("old_price"),
        col("current_price").alias("new_price"),
        col("before.rate").alias("units_per_day_before"),
        col("rate").alias("units_per_day_after"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention for cohorts defined by month of first purchase.

    Both windows run over monthly aggregates, so each window partition has at most one row per
    calendar month.
    """
    monthly_sales = jobs.aggregate_monthly_sales(
        open_tables(spark, data_dir), CUSTOMERS
    )
    activity = monthly_sales.groupBy("customer_id", "month").agg(total("line_total"))
    cohort_totals = (
        activity.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), total("line_total"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    return cohort_totals.select(
        month_label("cohort").alias("cohort_month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "active_customers",
        first("active_customers").over(cohort_window).alias("cohort_size"),
        "line_total",
    )


def same_day_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and total repeat online purchases of a product by the same customer on the same day."""
    group_keys = ["order_day", "customer_id", "product_id"]
    source = open_tables(spark, data_dir)
    lines = online_lines(source).filter(
        isnotnull("customer_id") & isnotnull("product_id")
    )
    totals = lines.groupBy(*group_keys).agg(
        count("*").alias("line_count"),
        count_distinct("sales_order_id").alias("order_count"),
        F.sum("order_qty").alias("product_quantity"),
        F.sum("line_total").alias("line_total"),
    )
    # The grouping key is nearly unique, so task memory scales with the lines per partition.
    with sized_for(spark, source.read(DETAIL).count()):
        return stage(totals.filter(col("line_count") > 1))


def monthly_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of discounts on online order lines by month and product subcategory."""
    source = open_tables(spark, data_dir)
    quantity, price, discount = map(
        col, ("order_qty", "unit_price", "unit_price_discount")
    )
    subcategories = source.read(PRODUCT).select("product_id", "product_subcategory_id")
    lines = (
        online_lines(source)
        .filter(discount.between(0, 1))
        .join(subcategories, "product_id")
    )
    month = month_start("order_day").alias("order_month")
    report = lines.groupBy(month, "product_subcategory_id").agg(
        count("*").alias("line_count"),
        count_if(discount > 0).alias("discounted_lines"),
        F.sum(quantity * price).alias("gross_amount"),
        F.sum(quantity * net_unit_price(price, discount)).alias("net_amount"),
    )
    gross = col("gross_amount")
    net = col("net_amount")
    amounts = {"gross_amount": gross, "net_amount": net, "discount_amount": gross - net}
    cast_amounts = {
        name: amount.cast("decimal(38,4)") for name, amount in amounts.items()
    }
    return report.withColumns(
        {"order_month": month_label("order_month"), **cast_amounts}
    )


def watermark_skipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group online orders by days late and report what a lookback of that length would miss.

    The window processes one row per distinct `days_late` value.
    """
    source = open_tables(spark, data_dir)
    days_late = greatest(datediff(to_date("modified_date"), "order_day"), lit(0))
    orders = online_orders(source).join(order_totals(source), "sales_order_id", "left")
    orders_by_delay = orders.groupBy(days_late.alias("days_late"))
    missed_window = Window.orderBy(desc("days_late")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return orders_by_delay.agg(
        count("*").alias("order_count"), total("line_total")
    ).withColumns(
        {
            "orders_still_missed": coalesce(
                F.sum("order_count").over(missed_window), lit(0)
            ),
            "total_still_missed": coalesce(
                F.sum("line_total").over(missed_window), lit(0)
            ),
        }
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two online orders and compute their lift."""
    lines = online_lines(open_tables(spark, data_dir)).filter(isnotnull("product_id"))
    baskets = Baskets.of(
        stage(lines.select("sales_order_id", "product_id").toDF("basket", "item"))
    )
    pairs, item_counts, basket_count = run_concurrently(
        spark, baskets.repeated_pairs, lambda: stage(baskets.per_item()), baskets.count
    )
    pairs = pairs.toDF("product_a", "product_b", "orders_both")
    for side in ("a", "b"):
        pairs = look_up(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    orders_both = col("orders_both").cast("double")
    orders_a = col("orders_a").cast("double")
    lift = (orders_both * basket_count / (orders_a * col("orders_b"))).alias("lift")
    return pairs.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", lift
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct online buyers per subcategory by month, by year and for all time.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    source = open_tables(spark, data_dir)
    group_key = "product_subcategory_id"
    products = (
        source.read(PRODUCT)
        .select("product_id", group_key)
        .filter(isnotnull(group_key))
    )
    lines = (
        online_lines(source)
        .filter(isnotnull("customer_id"))
        .join(products, "product_id")
    )
    monthly_sketches = lines.groupBy(
        group_key, month_start("order_day").alias("month")
    ).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("seen"),
    )
    labels = array(month_label("month"), year_label("month"), lit("all"))
    period_sketches = monthly_sketches.withColumn("period_label", explode(labels))
    return period_sketches.groupBy(group_key, "period_label").agg(
        total("line_count"), hll_sketch_estimate(hll_union_agg("seen")).alias("buyers")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of online order values per month.

    The sketch uses doubles, so each estimate is mapped back to its exact decimal amount.
    """
    source = open_tables(spark, data_dir)
    orders = online_orders(source).join(order_totals(source), "sales_order_id")
    order_values = stage(
        orders.select(month_start("order_day").alias("order_month"), "line_total")
    )
    as_double = col("line_total").cast("double")
    percentiles = percentile_approx(
        as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    # Small enough to broadcast: one row per month.
    estimates = broadcast(
        order_values.groupBy("order_month").agg(percentiles.alias("estimates"))
    )
    exact_amounts = (
        F.min(when(as_double == col("estimates")[index], col("line_total"))).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    orders_by_month = order_values.join(estimates, "order_month").groupBy("order_month")
    report = orders_by_month.agg(count("*").alias("order_count"), *exact_amounts)
    return report.withColumn("order_month", month_label("order_month"))
