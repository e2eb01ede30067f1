"""Intermediate load results, for tracing where a row was added, changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    datediff,
    dayofmonth,
    expr,
    isnotnull,
    isnull,
    year,
)

from starkeep.functions.dates import month_columns
from starkeep.functions.money import MONEY_TYPE, net_unit_price
from starkeep.operators import facts, keys, lookups, rows, scd2
from starkeep.operators.calendar import Calendar
from starkeep.operators.history import format_validity_dates
from starkeep.operators.presence import having_match, lacking_match
from starkeep.plans import snapshots, warehouse
from starkeep.plans.sales import online_lines, online_orders
from starkeep.plans.tables import (
    CUSTOMER,
    CUSTOMERS,
    DETAIL,
    DW_CUSTOMER,
    DW_DATE,
    DW_FACT,
    DW_PRODUCT,
    DW_WATERMARK,
    HEADER,
    INITIAL_CUTOFF,
    MEASURES,
    PERSON,
    PRODUCT,
    PRODUCTS,
    UNKNOWN,
)
from starkeep.sources.catalog import CatalogTables, describe_files, register_views
from starkeep.sources.scratch import stage
from starkeep.sources.store import Release, Store, open_tables, working_copy


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table by its catalog name, as a SQL user would."""
    register_views(open_tables(spark, data_dir), DW_FACT)
    return CatalogTables(spark).read(DW_FACT)


def create_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five core tables and return their schemas with the existing store's row counts."""
    new_store = Store.scratch(spark)
    existing = _provision_store(working_copy(spark, data_dir))
    schemas = describe_files(_provision_store(new_store), *warehouse.CORE_TABLES)
    return schemas.join(_row_counts(existing, "stored_rows"), "table_name")


def clear_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the five core tables and return their schemas with their previous row counts."""
    store = working_copy(spark, data_dir)
    counts_before = _row_counts(_provision_store(store), "stored_rows")
    warehouse.run_clearing(store)
    return describe_files(store.latest(), *warehouse.CORE_TABLES).join(
        counts_before, "table_name"
    )


def append_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after appending new products with only key, ID and name set."""
    with working_copy(spark, data_dir).update() as draft:
        existing = draft.read(DW_PRODUCT)
        new_products = lacking_match(
            snapshots.products(draft), existing, "product_id"
        ).drop("current_price")
        max_key = keys.get_max_key(existing, "product_key")
        keyed = keys.assign_surrogate_keys(
            new_products, "product_key", ["product_id"], max_key
        )
        draft.append(DW_PRODUCT, rows.with_defaults(keyed, DW_PRODUCT.columns, {}))
        return format_validity_dates(draft.read(DW_PRODUCT))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three product columns used by the loads, renamed to their warehouse names."""
    return snapshots.products(open_tables(spark, data_dir))


def filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online orders."""
    return online_orders(open_tables(spark, data_dir))


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a `person_id` and no `store_id`, whether or not the person exists."""
    customers = open_tables(spark, data_dir).read(CUSTOMER)
    return customers.filter(isnotnull("person_id") & isnull("store_id"))


def filter_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online orders dated on or before the initial load cutoff."""
    return online_orders(open_tables(spark, data_dir), through=INITIAL_CUTOFF)


def filter_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online orders dated after the watermark, pending an incremental load."""
    tables = open_tables(spark, data_dir)
    return online_orders(tables, after=warehouse.watermark(tables))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null person names with "Unknown", leaving empty strings unchanged."""
    return open_tables(spark, data_dir).read(PERSON).fillna(UNKNOWN)


def set_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add initial validity dates to individual customers, before surrogate keys are assigned."""
    individuals = snapshots.individuals(open_tables(spark, data_dir))
    return format_validity_dates(
        scd2.opened(individuals, CUSTOMERS, CUSTOMERS.first_day)
    )


def computed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the net unit price, as stored in the line fact table, to each order line."""
    net_price = net_unit_price(col("unit_price"), col("unit_price_discount"))
    return (
        open_tables(spark, data_dir)
        .read(DETAIL)
        .withColumn("actual_unit_price", net_price)
    )


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the orders to a schema that uses dates instead of timestamps."""
    target_table = HEADER.plus(order_date="date", modified_date="date")
    return target_table.conform(open_tables(spark, data_dir).read(HEADER))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join customers to persons to get their names."""
    return snapshots.customers_with_person(open_tables(spark, data_dir))


def join_inner_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online order lines whose order, product and customer all exist in the source."""
    source = open_tables(spark, data_dir)
    lines = online_lines(source).select(*DETAIL.columns, "customer_id")
    matched = lines.join(source.read(PRODUCT), "product_id", "left_semi")
    return matched.join(source.read(CUSTOMER), "customer_id", "left_semi").select(
        *lines.columns
    )


def lookup_first_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer's earliest surrogate key for each online order."""
    return _orders_with_customer_key(
        open_tables(spark, data_dir), lookups.with_first_key
    )


def lookup_current_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key of the customer's only open version for each online order."""
    return _orders_with_customer_key(
        open_tables(spark, data_dir), lookups.with_current_key
    )


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source products that have at least one version in the dimension."""
    tables = open_tables(spark, data_dir)
    return having_match(
        snapshots.products(tables), tables.read(DW_PRODUCT), "product_id"
    )


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return individual customers that have no version in the dimension."""
    tables = open_tables(spark, data_dir)
    return lacking_match(
        snapshots.individuals(tables), tables.read(DW_CUSTOMER), "customer_id"
    )


def attach_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each online order with the watermark and the number of days past it."""
    tables = open_tables(spark, data_dir)
    watermark = tables.read(DW_WATERMARK).agg(F.max("last_updated")).scalar()
    orders = online_orders(tables).select(
        "sales_order_id", "order_day", watermark.alias("watermark")
    )
    return orders.withColumn("days_beyond", datediff("order_day", "watermark"))


def sum_to_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate online sales by day, customer ID and product ID, including unknown IDs."""
    lines = online_lines(open_tables(spark, data_dir))
    lines = lines.withColumnRenamed("order_qty", "product_quantity")
    return facts.sum_to_grain(
        lines, ["order_day", "customer_id", "product_id"], MEASURES
    )


def except_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product IDs that exist only in the source or only in the warehouse."""
    tables = open_tables(spark, data_dir)
    source_ids, warehouse_ids = (
        tables.read(table).select("product_id") for table in (PRODUCT, DW_PRODUCT)
    )
    source_only = rows.with_literal_columns(
        source_ids.subtract(warehouse_ids.distinct()), only_in="source"
    )
    warehouse_only = lacking_match(warehouse_ids, source_ids, "product_id").distinct()
    return source_only.unionByName(
        rows.with_literal_columns(warehouse_only, only_in="warehouse")
    )


def except_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously loaded products whose current name and price match no stored version."""
    tables = open_tables(spark, data_dir)
    snapshot = snapshots.products(tables)
    existing = tables.read(DW_PRODUCT).select(*snapshot.columns)
    return having_match(snapshot.subtract(existing.distinct()), existing, "product_id")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each online order with the calendar attributes of its order date."""
    orders = online_orders(open_tables(spark, data_dir)).select(
        "sales_order_id", "order_day"
    )
    parts = {"year": year("order_day"), "day_of_month": dayofmonth("order_day")}
    return orders.withColumns({**month_columns("order_day"), **parts})


def shift_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each online order's date offset by -1 day, +1 year and +1 hour."""
    return online_orders(open_tables(spark, data_dir)).select(
        "sales_order_id",
        date_sub("order_day", 1).alias("day_before"),
        add_months("order_day", 12).alias("year_after"),
        (col("order_date") + expr("INTERVAL 1 HOUR")).alias("hour_after"),
    )


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order line discounts that were entered as percentages to fractions."""
    discount = col("unit_price_discount")
    updates = {"unit_price_discount": (discount / 100).cast(MONEY_TYPE)}
    lines = open_tables(spark, data_dir).read(DETAIL)
    return rows.update_where(
        lines, (discount > 1) & (discount <= 100), updates, "corrected"
    )


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys, in value order, to order lines (which have no key)."""
    lines = open_tables(spark, data_dir).read(DETAIL)
    # Number duplicates to make the sort key unique, so large groups can span range partitions.
    numbered = rows.repeat_rows(
        lines.groupBy(*lines.columns).count(), "count", number="copy"
    )
    return keys.assign_surrogate_keys(numbered, "line_key", numbered.columns).drop(
        "copy"
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the smallest date dimension that covers every online order."""
    orders = online_orders(open_tables(spark, data_dir))
    min_date, max_date = orders.agg(F.min("order_day"), F.max("order_day")).first()
    return (
        Calendar(min_date, max_date).rows(spark) if min_date else DW_DATE.empty(spark)
    )


def scd2_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions the next SCD2 merge inserts for products with no open version."""
    tables = open_tables(spark, data_dir)
    return lacking_match(
        _versions_to_open(tables), _read_open_product_versions(tables), "product_id"
    )


def scd2_insert_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions the next SCD2 merge inserts for changed products."""
    tables = open_tables(spark, data_dir)
    return having_match(
        _versions_to_open(tables), _read_open_product_versions(tables), "product_id"
    )


def scd2_close_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions the next SCD2 merge closes for products deleted from the source."""
    tables = open_tables(spark, data_dir)
    return lacking_match(_versions_to_close(tables), tables.read(PRODUCT), "product_id")


def scd2_close_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions the next SCD2 merge closes for changed products."""
    tables = open_tables(spark, data_dir)
    return having_match(_versions_to_close(tables), tables.read(PRODUCT), "product_id")


def scd2_detect_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open customer versions whose names differ from the snapshot, with the new names."""
    tables = open_tables(spark, data_dir)
    snapshot = snapshots.individuals(tables)
    changed = scd2.changed_versions(tables.read(DW_CUSTOMER), snapshot, CUSTOMERS)
    return changed.select("customer_key", "customer_id", "new.*")


def _provision_store(store: Store) -> Release:
    warehouse.run_provisioning(store)
    return store.latest()


def _row_counts(star: Release, name: str) -> DataFrame:
    return rows.union_all(
        rows.with_literal_columns(
            star.read(table).agg(count("*").alias(name)), table_name=table.name
        )
        for table in warehouse.CORE_TABLES
    )


def _orders_with_customer_key(tables: Release, lookup: lookups.Lookup) -> DataFrame:
    keyed = lookup(online_orders(tables), tables.read(DW_CUSTOMER), CUSTOMERS)
    return keyed.select("sales_order_id", "customer_id", "customer_key")


def _read_open_product_versions(tables: Release) -> DataFrame:
    return tables.read(DW_PRODUCT).filter(PRODUCTS.is_open())


def _versions_to_open(tables: Release) -> DataFrame:
    existing = tables.read(DW_PRODUCT)
    snapshot = snapshots.products(tables)
    delta = stage(scd2.compute_delta(existing, snapshot, PRODUCTS))
    merge_date = warehouse.watermark(tables)
    max_key = keys.get_max_key(existing, PRODUCTS.key)
    return format_validity_dates(
        scd2.build_new_versions(delta, snapshot, PRODUCTS, merge_date, max_key)
    )


def _versions_to_close(tables: Release) -> DataFrame:
    current = _read_open_product_versions(tables)
    delta = scd2.compute_delta(current, snapshots.products(tables), PRODUCTS)
    updated = scd2.close_outdated_versions(
        current, delta, PRODUCTS, warehouse.watermark(tables)
    )
    return format_validity_dates(updated.filter(~PRODUCTS.is_open()))
