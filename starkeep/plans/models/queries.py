"""Models fitted to all sales and accounts stored in a data directory."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
)

from starkeep.functions.dates import month_index
from starkeep.operators.components import connected_components
from starkeep.operators.joins import look_up
from starkeep.operators.learning import logistic_score, with_clusters
from starkeep.operators.recommend import recommend
from starkeep.operators.rows import union_all
from starkeep.plans.reports.jobs import aggregate_monthly_sales
from starkeep.plans.tables import (
    CUSTOMER,
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    DW_CUSTOMER,
    DW_FACT,
    DW_PRODUCT,
    PRODUCTS,
)
from starkeep.plans.warehouse import (
    aggregate_daily_customer_sales,
    watermark,
    with_business_key,
)
from starkeep.sources.scratch import stage
from starkeep.sources.store import Release, open_tables

# Log-transformed recency, frequency and monetary (RFM) features, mapped to their input columns.
FEATURES = {
    "spend": "line_total",
    "frequency": "active_days",
    "recency": "recency_days",
}


def durable_customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one durable ID to accounts linked transitively by current or historical person IDs."""
    source = open_tables(spark, data_dir)
    customer_dfs = (source.read(table) for table in (CUSTOMER, CUSTOMER_EXTRACTS))
    links = stage(union_all(customer_dfs).select("customer_id", "person_id").distinct())
    # Represent each person by their lowest account ID, so only shared persons create edges.
    person_links = links.filter(isnotnull("person_id"))
    persons = person_links.groupBy("person_id").agg(
        F.min("customer_id").alias("first_account")
    )
    links = stage(look_up(links, persons, "person_id").drop("person_id"))

    components = connected_components(links.dropna()).toDF("customer_id", "root")
    person_count = count_if(col("first_account") == col("customer_id"))
    accounts = links.groupBy("customer_id").agg(person_count.alias("persons"))
    accounts = accounts.join(components, "customer_id", "left")
    accounts = accounts.withColumn("durable_id", coalesce("root", "customer_id"))
    component_sizes = accounts.groupBy("durable_id").agg(
        count("*").alias("accounts"), F.sum("persons").alias("persons")
    )
    identities = look_up(
        accounts.drop("persons"), component_sizes, "durable_id", "inner"
    )
    return identities.select("customer_id", "durable_id", "accounts", "persons")


def product_demand_forecast(
    spark: SparkSession, data_dir: str, months: int = 24
) -> DataFrame:
    """Fit a linear trend to each product's monthly units and forecast the month after the watermark.

    With the months centred on zero, the least-squares slope is a weighted sum. Months without
    sales contribute nothing to it, so they do not need to be zero-filled.
    """
    star = open_tables(spark, data_dir)
    month_number = month_index("month") - month_index(lit(watermark(star))) + months
    doubled_offset = 2 * month_number - (months + 1)
    sales_by_product = (
        aggregate_monthly_sales(star, PRODUCTS)
        .filter(month_number.between(1, months))
        .groupBy("product_id")
    )
    regression_stats = sales_by_product.agg(
        F.sum("product_quantity").alias("total_units"),
        F.sum(doubled_offset * col("product_quantity").cast("decimal(20,0)")).alias(
            "moment"
        ),
    )
    # Keep the numerators integer-valued so that each result needs only one division.
    moment = col("moment").cast("double")
    units = col("total_units").cast("double")
    slope = 6 * moment / (months * (months**2 - 1))
    forecast = ((months - 1) * units + 3 * moment) / (months * (months - 1))
    return regression_stats.select(
        "product_id",
        "total_units",
        F.round(slope, 6).alias("monthly_trend"),
        F.round(greatest(forecast, lit(0.0)), 6).alias("forecast_units"),
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers by their RFM features. Segment 1 has the highest spend."""
    star = open_tables(spark, data_dir)
    watermark_date = watermark(star)
    clustered = with_clusters(
        _build_purchase_features(star, watermark_date, watermark_date),
        list(FEATURES),
        segments,
        "segment",
    )
    return clustered.select(
        "customer_id", "recency_days", "active_days", "line_total", "segment"
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, horizon_days: int = 180, penalty: float = 0.005
) -> DataFrame:
    """Return each customer's repeat purchase probability and outcome for the last `horizon_days`."""
    star = open_tables(spark, data_dir)
    watermark_date = watermark(star)
    features = _build_purchase_features(
        star, watermark_date - timedelta(days=horizon_days), watermark_date
    )
    score = logistic_score(features, list(FEATURES), "bought_again", penalty)
    return features.select("customer_id", "bought_again", score.alias("score"))


def product_recommendations(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Recommend the `top` current products that each customer has not yet purchased."""
    star = open_tables(spark, data_dir)
    facts = with_business_key(
        with_business_key(star.read(DW_FACT), star, CUSTOMERS), star, PRODUCTS
    )
    purchases = (
        facts.select("customer_id", "product_id").toDF("buyer", "item").distinct()
    )
    buyers = star.read(DW_CUSTOMER).select("customer_id").toDF("buyer").distinct()
    current_products = star.read(DW_PRODUCT).filter(PRODUCTS.is_open())
    recommendations = recommend(
        purchases,
        buyers,
        current_products.select("product_id").toDF("item").distinct(),
        top,
    )
    return recommendations.toDF("customer_id", "offer_rank", "product_id", "score")


def _build_purchase_features(
    star: Release, cutoff: date, label_end_date: date
) -> DataFrame:
    """Build each buyer's `FEATURES` as of `cutoff` and `bought_again` label through `label_end_date`."""
    sale_date = col("date_sql")

    def mask_after_cutoff(value: Column) -> Column:
        return when(sale_date <= lit(cutoff), value)

    sales_by_customer = (
        aggregate_daily_customer_sales(star)
        .filter(sale_date <= lit(label_end_date))
        .groupBy("customer_id")
    )
    rfm_metrics = sales_by_customer.agg(
        datediff(lit(cutoff), F.max(mask_after_cutoff(sale_date))).alias(
            "recency_days"
        ),
        count(mask_after_cutoff(sale_date)).alias("active_days"),
        F.sum(mask_after_cutoff(col("line_total"))).alias("line_total"),
        (F.max(sale_date) > lit(cutoff)).alias("bought_again"),
    )
    feature_exprs = {
        name: log1p(greatest(column, lit(0))) for name, column in FEATURES.items()
    }
    return stage(rfm_metrics.filter(col("active_days") > 0).withColumns(feature_exprs))
