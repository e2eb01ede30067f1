"""Jobs that rewrite stored tables. Each publishes all of its tables in one release."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from starkeep.errors import WatermarkError
from starkeep.functions.text import first_matching_label
from starkeep.operators import history
from starkeep.operators.constraints import any_null, exceeds_type, find_key_violations
from starkeep.operators.joins import look_up
from starkeep.operators.keys import assign_surrogate_keys, translate_keys
from starkeep.operators.rows import delete_where, repeat_rows, update_where
from starkeep.plans.loads.corrections import requarantine_replayed_sales
from starkeep.plans.loads.limits import report_overlong_names
from starkeep.plans.tables import (
    DATE_KEY_PARTITIONING,
    DIMENSIONS,
    DW_FACT,
    DW_PRODUCT,
    DW_WATERMARK,
    GRAIN,
    LOAD_LOG,
    OVERLONG_NAMES,
    PRODUCT,
    PRODUCTS,
    REJECTED_SALES,
    REPLAYED_SALES,
    INGESTED_LINES,
    INGESTED_ORDERS,
)
from starkeep.plans.warehouse import (
    ADOPTED_THROUGH,
    get_calendar,
    set_watermark,
    watermark,
)
from starkeep.schema import Dimension, Table, TableSource
from starkeep.session import run_concurrently
from starkeep.sources.scratch import stage
from starkeep.sources.store import Draft, Release, Store

FACT_VALIDATION_RESULTS = Table(
    "fact_verdicts", {**DW_FACT.columns, "copies": "bigint", "verdict": "string"}
)
REJECTED_FACTS = Table("rejected_facts", {**DW_FACT.columns, "reason": "string"})

DATED_CONTROL_TABLES = (
    (REJECTED_SALES, "order_day"),
    (INGESTED_ORDERS, "order_day"),
    (INGESTED_LINES, "order_day"),
    (LOAD_LOG, "through_date"),
)


def run_history_repair(warehouse: Store, dimension: Dimension) -> DataFrame:
    """Repair overwritten end dates so that a member's SCD2 versions no longer overlap.

    Returns the dimension, with `repaired` flagging the versions whose end date changed.
    """
    with warehouse.update() as draft:
        trimmed = history.trim_overlaps(draft.read(dimension.table), dimension)
        return draft.replace(dimension.table.plus(repaired="boolean"), trimmed)


def run_history_compaction(warehouse: Store, dimension: Dimension) -> DataFrame:
    """Merge consecutive versions with equal attributes and remap their facts to the first version.

    Returns the dimension, with `versions` counting the versions merged into each row.
    """
    with warehouse.update() as draft:
        runs = stage(history.with_run_keys(draft.read(dimension.table), dimension))
        key_mapping = runs.filter(col("new_key") != col(dimension.key))
        remap_keys = partial(
            translate_keys, key=dimension.key, mapping=key_mapping, keep_unmapped=True
        )
        table = dimension.table.plus(versions="bigint")
        compacted, _ = run_concurrently(
            draft.spark,
            lambda: draft.replace(table, history.collapse_runs(runs, dimension)),
            lambda: _remap_foreign_keys(draft, remap_keys),
        )
    return compacted


def run_rekey(warehouse: Store, seed: int = 1) -> None:
    """Rekey both dimensions from `seed`, ordered by business key and old key, and remap the facts."""
    with warehouse.update() as draft:
        rekey_tasks = (
            partial(_rekey_dimension, draft, dimension, seed)
            for dimension in DIMENSIONS
        )
        key_mappings = run_concurrently(draft.spark, *rekey_tasks)

        def remap_keys(df: DataFrame) -> DataFrame:
            for dimension, key_mapping in zip(DIMENSIONS, key_mappings):
                df = translate_keys(df, dimension.key, key_mapping)
            return df

        _remap_foreign_keys(draft, remap_keys)


def run_rollback(warehouse: Store, day: date) -> None:
    """Roll back all loads after `day` and reset the watermark so that they can be rerun.

    Raises `WatermarkError` if `day` is after the watermark, as sales in between would be skipped.
    """
    current_watermark = watermark(warehouse.latest())
    if day > current_watermark:
        raise WatermarkError(
            f"cannot roll back to {day}: the warehouse only reaches {current_watermark}"
        )
    roll_back_warehouse(warehouse, day)


def roll_back_warehouse(warehouse: Store, day: date) -> None:
    """Remove data added by loads after `day` and unconditionally set the watermark to `day`.

    Earlier sales that were replayed against a removed dimension version are quarantined again.
    """
    with warehouse.update() as draft:
        if draft.notes.get(ADOPTED_THROUGH):
            draft.notes[ADOPTED_THROUGH] = min(
                draft.notes[ADOPTED_THROUGH], day.isoformat()
            )
        requarantine_replayed_sales(draft, day)
        control_tables = [
            (table, column)
            for table, column in DATED_CONTROL_TABLES
            if draft.has(table)
        ]
        run_concurrently(
            draft.spark,
            partial(_roll_back_fact, draft, day),
            *(
                partial(_roll_back_dimension, draft, dimension, day)
                for dimension in DIMENSIONS
            ),
            *(
                partial(_delete_rows_after, draft, table, column, day)
                for table, column in control_tables
            ),
        )
        if draft.has(OVERLONG_NAMES):
            report_overlong_names(draft)
        remaining_watermarks = _delete_rows_after(
            draft, DW_WATERMARK, "last_updated", day
        )
        if remaining_watermarks.filter(col("last_updated") == lit(day)).isEmpty():
            set_watermark(draft, day)


def run_price_backfill(source: TableSource, warehouse: Store) -> DataFrame:
    """Backfill null prices on open product versions with the current list price.

    Otherwise, the next merge would detect those products as changed. Returns the
    dimension, with `updated` flagging the backfilled versions.
    """
    with warehouse.update() as draft:
        prices = source.read(PRODUCT).select("product_id", "list_price")
        versions = look_up(draft.read(DW_PRODUCT), prices, "product_id")
        can_backfill = (
            PRODUCTS.is_open() & isnull("current_price") & isnotnull("list_price")
        )
        backfilled = update_where(
            versions, can_backfill, {"current_price": col("list_price")}, "updated"
        )
        return draft.replace(DW_PRODUCT.plus(updated="boolean"), backfilled)


def run_constraint_enforcement(warehouse: Store) -> DataFrame:
    """Deduplicate valid fact rows, quarantining duplicates and rows that violate a constraint.

    Returns each distinct row with its occurrence count (`copies`) and validation result (`verdict`).
    """
    with warehouse.update() as draft:
        validation_results = _classify_facts(draft)
        is_valid = col("verdict") == "kept"
        duplicate_updates = {
            "copies": col("copies") - 1,
            "verdict": lit("surplus_copy"),
        }
        violations = validation_results.filter(~is_valid | (col("copies") > 1))
        rejects = update_where(
            violations, is_valid, duplicate_updates
        ).withColumnRenamed("verdict", "reason")
        saved_results, *_ = run_concurrently(
            draft.spark,
            lambda: draft.replace(FACT_VALIDATION_RESULTS, validation_results),
            lambda: draft.replace(DW_FACT, validation_results.filter(is_valid)),
            lambda: draft.append(REJECTED_FACTS, repeat_rows(rejects, "copies")),
        )
    return saved_results


def _classify_facts(star: Release) -> DataFrame:
    facts = star.read(DW_FACT).groupBy(*DW_FACT.columns).agg(count("*").alias("copies"))
    has_valid_keys = get_calendar(star).holds("date_key")
    for dimension in DIMENSIONS:
        dimension_keys = star.read(dimension.table).select(
            dimension.key, lit(True).alias(dimension.name)
        )
        facts = look_up(facts, dimension_keys, dimension.key)
        has_valid_keys &= isnotnull(dimension.name)
    reject_rules = {
        "null_value": any_null(DW_FACT.required),
        "unknown_key": ~has_valid_keys,
        "out_of_range": exceeds_type("product_quantity", "int"),
    }
    classified = stage(
        FACT_VALIDATION_RESULTS.conform(
            facts.withColumn("verdict", first_matching_label(reject_rules, "kept"))
        )
    )
    is_valid = col("verdict") == "kept"
    flagged_facts = look_up(
        classified,
        stage(find_key_violations(classified.filter(is_valid), GRAIN)),
        GRAIN,
    )
    conflict_updates = {"verdict": lit("key_conflict")}
    return update_where(
        flagged_facts, is_valid & isnotnull("violation"), conflict_updates
    )


def _rekey_dimension(draft: Draft, dimension: Dimension, seed: int) -> DataFrame:
    sort_columns = [dimension.member, dimension.key]
    key_mapping = assign_surrogate_keys(
        draft.read(dimension.table), "new_key", sort_columns, after=seed - 1
    )
    draft.replace(
        dimension.table, key_mapping.withColumn(dimension.key, col("new_key"))
    )
    return key_mapping


def _remap_foreign_keys(
    draft: Draft, remap_keys: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply `remap_keys` to every table that references dimension surrogate keys."""
    for table in filter(draft.paths, (DW_FACT, REPLAYED_SALES)):
        draft.replace(table, remap_keys(draft.read(table)))


def _roll_back_dimension(draft: Draft, dimension: Dimension, day: date) -> None:
    draft.replace(
        dimension.table,
        history.roll_back_to(draft.read(dimension.table), dimension, day),
    )


def _roll_back_fact(draft: Draft, day: date) -> None:
    is_after_cutoff = col("date_key") > get_calendar(draft).position(day)
    partitions = DATE_KEY_PARTITIONING.values_in(
        draft.read(DW_FACT).filter(is_after_cutoff)
    )
    draft.rewrite(DW_FACT, partitions, lambda df: delete_where(df, is_after_cutoff))


def _delete_rows_after(draft: Draft, table: Table, column: str, day: date) -> DataFrame:
    return draft.replace(table, delete_where(draft.read(table), col(column) > lit(day)))
