"""Compare two star schemas by business key, regardless of their calendars and surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, zeroifnull

from starkeep.functions.money import AMOUNT_TYPE
from starkeep.functions.text import first_matching_label
from starkeep.operators.presence import look_up_integer_keys
from starkeep.operators.rows import union_all
from starkeep.plans.tables import CUSTOMERS, DW_FACT, PRODUCTS
from starkeep.plans.warehouse import get_calendar
from starkeep.schema import Table
from starkeep.session import sized_for
from starkeep.sources.store import Release, Store

STAR_DIFFERENCES = Table(
    "star_differences",
    {
        "sales_day": "date",
        "customer_id": "bigint",
        "product_id": "bigint",
        "difference": "string",
        "kept_quantity": "bigint",
        "kept_total": AMOUNT_TYPE,
        "rebuilt_quantity": "bigint",
        "rebuilt_total": AMOUNT_TYPE,
    },
    key=("sales_day", "customer_id", "product_id"),
)


def run_star_comparison(kept: Release, rebuilt: Release, target: Store) -> DataFrame:
    """Write the sales by day, customer and product that a rebuild would remove, add or change.

    All versions of a dimension member are aggregated together. Null or unknown keys resolve to a
    null day or id, and nulls compare equal. Aggregating the union of both stars avoids joining them.
    """
    sales = union_all(
        [
            _facts_by_business_keys(kept, "kept"),
            _facts_by_business_keys(rebuilt, "rebuilt"),
        ]
    )
    measures = sales.drop(*STAR_DIFFERENCES.key).columns
    # Keys are nearly unique within a star, so map-side aggregation would only widen the rows.
    sales = sales.repartition(*STAR_DIFFERENCES.key)
    totals = sales.groupBy(*STAR_DIFFERENCES.key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    difference_conditions = {
        "only_kept": isnull("rebuilt_total"),
        "only_rebuilt": isnull("kept_total"),
        "changed": expr(
            "kept_quantity <> rebuilt_quantity OR kept_total <> rebuilt_total"
        ),
    }
    differences = totals.withColumn(
        "difference", first_matching_label(difference_conditions)
    ).dropna(subset="difference")
    fact_count = sum(star.read(DW_FACT).count() for star in (kept, rebuilt))
    with target.update() as draft, sized_for(target.spark, fact_count):
        return draft.replace(STAR_DIFFERENCES, differences)


def _facts_by_business_keys(star: Release, prefix: str) -> DataFrame:
    facts = star.read(DW_FACT).withColumn(
        "sales_day", get_calendar(star).day_of("date_key")
    )
    # Join customers first: loads cluster rows by customer, which keeps that shuffle small.
    for dimension in (CUSTOMERS, PRODUCTS):
        key_lookup = star.read(dimension.table).select(dimension.key, dimension.member)
        facts = look_up_integer_keys(facts, key_lookup, dimension.key)
    return facts.select(
        *STAR_DIFFERENCES.key,
        zeroifnull("product_quantity").alias(f"{prefix}_quantity"),
        zeroifnull("line_total").alias(f"{prefix}_total"),
    )
