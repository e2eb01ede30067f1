"""Find and restate facts that reference the wrong SCD2 version for their sale date.

Loads and replays use the current version, and history repair changes validity ranges.
Point-in-time reports by name or price then attribute those sales to the wrong version.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from starkeep.functions.money import total
from starkeep.operators.constraints import any_null
from starkeep.operators.facts import sum_to_grain
from starkeep.operators.joins import look_up
from starkeep.operators.lookups import with_key_in_force
from starkeep.operators.rows import update_where
from starkeep.plans.loads.facts import merge_into_fact
from starkeep.plans.tables import (
    DATE_KEY_PARTITIONING,
    DIMENSIONS,
    DW_FACT,
    GRAIN,
    MEASURES,
    REPLAYED_SALES,
)
from starkeep.plans.warehouse import dated_facts, with_business_key
from starkeep.schema import Dimension
from starkeep.session import run_concurrently
from starkeep.sources.scratch import stage
from starkeep.sources.store import Release, Store


def find_version_mismatches(star: Release, dimension: Dimension) -> DataFrame:
    """Return fact totals by date and `stored_key` where that key differs from `key_in_force`.

    Dates on which the member has no effective version are omitted, as there is no replacement key.
    """
    grouped_facts = dated_facts(star).groupBy("date_key", "date_sql", dimension.key)
    daily_totals = grouped_facts.agg(count("*").alias("fact_rows"), total("line_total"))
    stored_totals = with_business_key(daily_totals, star, dimension).withColumnRenamed(
        dimension.key, "stored_key"
    )
    resolved_totals = with_key_in_force(
        stored_totals, star.read(dimension.table), dimension, "date_sql"
    )
    key_comparison = resolved_totals.withColumnRenamed(dimension.key, "key_in_force")
    return key_comparison.filter(col("stored_key") != col("key_in_force"))


def run_restatement(warehouse: Store) -> None:
    """Remap mismatched facts to their point-in-time versions and merge rows that then share a key.

    Facts with a null key are left unchanged.
    """
    with warehouse.update() as draft:
        staging_tasks = (
            partial(_stage_key_corrections, draft, dimension)
            for dimension in DIMENSIONS
        )
        corrections = run_concurrently(draft.spark, *staging_tasks)

        def restate_keys(facts: DataFrame) -> DataFrame:
            facts = facts.withColumn("moved", lit(False))
            for dimension, correction in zip(DIMENSIONS, corrections):
                needs_remap = isnotnull("key_in_force") & ~any_null(GRAIN)
                updates = {dimension.key: col("key_in_force"), "moved": lit(True)}
                joined = look_up(facts, correction, ["date_key", dimension.key])
                facts = update_where(joined, needs_remap, updates).drop("key_in_force")
            return facts

        restated_facts = stage(
            sum_to_grain(
                restate_keys(draft.read(DW_FACT)).filter("moved"), GRAIN, MEASURES
            )
        )
        partitions = DATE_KEY_PARTITIONING.values_in(restated_facts)
        if partitions:
            draft.rewrite(
                DW_FACT, partitions, lambda df: restate_keys(df).filter("NOT moved")
            )
            merge_into_fact(draft, restated_facts)
            if draft.paths(REPLAYED_SALES):
                draft.replace(REPLAYED_SALES, restate_keys(draft.read(REPLAYED_SALES)))


def _stage_key_corrections(star: Release, dimension: Dimension) -> DataFrame:
    mismatches = find_version_mismatches(star, dimension).withColumnRenamed(
        "stored_key", dimension.key
    )
    return stage(mismatches.select("date_key", dimension.key, "key_in_force"))
