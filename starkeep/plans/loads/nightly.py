"""The nightly pipeline for the versioned warehouse, as a single schedulable job."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from starkeep.operators.constraints import require_no_violations
from starkeep.operators.rows import union_all
from starkeep.plans.loads.corrections import run_late_sales_upsert, run_reject_replay
from starkeep.plans.loads.incremental import (
    run_calendar_extension,
    run_incremental_load,
    yesterday,
)
from starkeep.plans.tables import DATE_KEY_PARTITIONING, DW_FACT, GRAIN, LOAD_LOG
from starkeep.schema import TableSource
from starkeep.sources.store import Draft, Store


def run_nightly(
    source: TableSource,
    warehouse: Store,
    through: date | None = None,
    entered_since: date | None = None,
    max_closed: int | None = None,
) -> DataFrame:
    """Extend the calendar, load new days, upsert late orders, and replay quarantined sales.

    On completion, every online sale up to `through` (default: yesterday) appears exactly once in
    either the fact table or the quarantine. Each step is idempotent and publishes independently,
    so rerun the whole job after a failure. Returns the inserted or updated fact rows.

    `entered_since` extends the lookback for late orders. `max_closed` fails a run that would
    close more than that many versions in one dimension, guarding against partial source tables.
    """
    through = through or yesterday()
    validate_draft = (
        None
        if max_closed is None
        else partial(_enforce_closed_version_limit, through, max_closed)
    )
    run_calendar_extension(warehouse, through)
    new_facts = run_incremental_load(
        source, warehouse, through, approve=validate_draft
    ).facts
    late_facts = run_late_sales_upsert(source, warehouse, entered_since)
    changed_keys = union_all(
        [new_facts, late_facts, run_reject_replay(warehouse)]
    ).select(*GRAIN)
    candidate_facts = warehouse.latest().read(
        DW_FACT, DATE_KEY_PARTITIONING.values_in(changed_keys)
    )
    return candidate_facts.join(changed_keys, list(GRAIN), "left_semi")


def _enforce_closed_version_limit(through: date, limit: int, draft: Draft) -> None:
    log_entry = draft.read(LOAD_LOG).filter(col("through_date") == lit(through))
    violations = log_entry.filter(
        greatest("products_closed", "customers_closed") > limit
    )
    require_no_violations(
        "increment", {f"closes more than {limit} versions": violations}
    )
