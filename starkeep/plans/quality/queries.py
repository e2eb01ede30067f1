"""Data quality checks and pre-load data profiling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from starkeep.functions.dates import microsecond_text
from starkeep.functions.money import line_amount, total
from starkeep.functions.text import first_matching_label
from starkeep.operators.constraints import (
    find_key_violations,
    find_missing_references,
    find_length_violations,
    find_duplicate_values,
)
from starkeep.operators.profiles import frequent_values, profile_columns
from starkeep.operators.rows import with_literal_columns, union_all
from starkeep.plans.sales import online_orders
from starkeep.plans.tables import (
    CUSTOMER,
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    DETAIL,
    DIMENSIONS,
    DW_CUSTOMER,
    DW_FACT,
    GRAIN,
    HEADER,
    PERSON,
    PRODUCT,
)
from starkeep.plans.warehouse import get_calendar
from starkeep.schema import Table, TableSource
from starkeep.sources.store import open_tables

# Required fact table columns, and the source columns that feed required warehouse columns.
REQUIRED_COLUMNS = (
    (DW_FACT, DW_FACT.required),
    (PERSON, ("first_name", "last_name")),
    (PRODUCT, ("product_name",)),
    (HEADER, ("customer_id",)),
    (DETAIL, ("product_id",)),
)
LOADED_COLUMNS = (
    (CUSTOMER, tuple(CUSTOMER.columns)),
    (PERSON, tuple(PERSON.columns)),
    (PRODUCT, ("product_id", "product_name", "list_price")),
    (HEADER, tuple(HEADER.without("modified_date").columns)),
    (DETAIL, tuple(DETAIL.columns)),
)
# Referential integrity rules: (child table, child column, parent table, parent column).
SOURCE_REFERENCES = {
    "line_order": (DETAIL, "sales_order_id", HEADER, "sales_order_id"),
    "line_product": (DETAIL, "product_id", PRODUCT, "product_id"),
    "order_customer": (HEADER, "customer_id", CUSTOMER, "customer_id"),
    "customer_person": (CUSTOMER, "person_id", PERSON, "business_entity_id"),
    "order_lines": (HEADER, "sales_order_id", DETAIL, "sales_order_id"),
}


def check_fact_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null fact keys; `distinct_measures` is 1 for exact duplicates."""
    facts = open_tables(spark, data_dir).read(DW_FACT)
    distinct_facts = facts.groupBy(*DW_FACT.columns).agg(count("*").alias("copies"))
    distinct_measures = count("*").alias("distinct_measures")
    violations = find_key_violations(
        distinct_facts, GRAIN, distinct_measures, weight="copies"
    )
    return violations.select(*GRAIN, "violation", "row_count", "distinct_measures")


def check_fact_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table and total the affected sales."""
    star = open_tables(spark, data_dir)
    fact_keys = star.read(DW_FACT).unpivot(
        "line_total", list(GRAIN), "key_column", "key"
    )
    candidates = fact_keys.filter(
        (col("key_column") != "date_key") | ~get_calendar(star).holds("key")
    )
    dimension_keys = union_all(
        with_literal_columns(
            star.read(dim.table).select(col(dim.key).alias("key")), key_column=dim.key
        )
        for dim in DIMENSIONS
    )
    missing = find_missing_references(
        candidates, "key", dimension_keys, total("line_total"), within=["key_column"]
    )
    return missing.withColumnRenamed("missing", "missing_key")


def check_source_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations in the source before a load drops or rejects rows."""
    source = open_tables(spark, data_dir)
    violations = []
    for rule, (child, column, parent, parent_column) in SOURCE_REFERENCES.items():
        parent_keys = source.read(parent).select(parent_column)
        missing = find_missing_references(source.read(child), column, parent_keys)
        violations.append(with_literal_columns(missing, rule_name=rule))
    return union_all(violations).withColumnRenamed("missing", "missing_id")


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates among current customer IDs, product names and online order timestamps."""
    tables = open_tables(spark, data_dir)
    rules = (
        (
            tables.read(DW_CUSTOMER).filter(CUSTOMERS.is_open()),
            "customer_id",
            "customer_key",
        ),
        (tables.read(PRODUCT), "product_name", "product_id"),
        (online_orders(tables), "order_date", "sales_order_id"),
    )
    violations = []
    for df, column, id_column in rules:
        value = col(column)
        text = (
            microsecond_text(value) if column == "order_date" else value.cast("string")
        )
        duplicates = find_duplicate_values(
            df, column, F.min(id_column).alias("first_id")
        )
        formatted = duplicates.select(
            text.alias("repeated_value"), "row_count", "first_id"
        )
        violations.append(with_literal_columns(formatted, rule_name=column))
    return union_all(violations)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column that is required or feeds a required column."""
    counts = _profile_tables(
        open_tables(spark, data_dir), REQUIRED_COLUMNS, distinct=False
    )
    return counts.withColumn("passed", col("null_count") == 0)


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source strings that exceed the warehouse's column length limits."""
    source = open_tables(spark, data_dir)
    return union_all(
        find_length_violations(source.read(table), table) for table in (PERSON, PRODUCT)
    )


def check_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with a discount outside [0, 1] or an incorrect line total."""
    discount = col("unit_price_discount")
    expected = line_amount(col("order_qty"), col("unit_price"), discount)
    conditions = {
        "bad_discount": ~discount.between(0, 1),
        "wrong_total": col("line_total") != col("expected_total"),
    }
    lines = (
        open_tables(spark, data_dir).read(DETAIL).withColumn("expected_total", expected)
    )
    return lines.withColumn("finding", first_matching_label(conditions)).filter(
        isnotnull("finding")
    )


def check_extract_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each customer extract has unique business keys, as a merge requires."""
    extracts = open_tables(spark, data_dir).read(CUSTOMER_EXTRACTS)
    is_duplicate = col("count") > 1
    key_counts = extracts.groupBy("extract_date", "customer_id").count()
    return key_counts.groupBy("extract_date").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("customer_count"),
        count_if(is_duplicate).alias("repeated_ids"),
        F.min(when(is_duplicate, col("customer_id"))).alias("first_repeated_id"),
        (count_if(is_duplicate) == 0).alias("keys_unique"),
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for the source columns that loads read."""
    return _profile_tables(open_tables(spark, data_dir), LOADED_COLUMNS, distinct=True)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find product and customer IDs in at least `share` of the rows, such as a guest account."""
    source = open_tables(spark, data_dir)
    hot_keys = union_all(
        with_literal_columns(
            frequent_values(source.read(table), column, share), key_column=column
        )
        for table, column in ((DETAIL, "product_id"), (HEADER, "customer_id"))
    )
    return hot_keys.withColumnRenamed("value", "key_value")


def _profile_tables(
    tables: TableSource, wanted: Iterable[tuple[Table, Sequence[str]]], distinct: bool
) -> DataFrame:
    return union_all(
        with_literal_columns(
            profile_columns(tables.read(table), columns, distinct),
            table_name=table.name,
        )
        for table, columns in wanted
    )
