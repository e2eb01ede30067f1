"""Validate loaded data against the declared name lengths and quantity range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starkeep.operators.constraints import (
    exceeds_type,
    find_length_violations,
    require_no_violations,
)
from starkeep.operators.keys import get_max_key
from starkeep.operators.rows import with_literal_columns, union_all
from starkeep.plans.tables import (
    DIMENSIONS,
    DW_FACT,
    GRAIN,
    OVERLONG_NAMES,
    QUANTITY_RANGE,
)
from starkeep.schema import Table
from starkeep.sources.store import Draft, Release

EXCEEDED_LIMITS = Table(
    "exceeded_limits",
    {
        "table_name": "string",
        "column_name": "string",
        **dict.fromkeys(GRAIN, "bigint"),
        "actual_size": "bigint",
    },
)


def exceeded_limits(star: Release, baseline: Release | None = None) -> DataFrame:
    """Return the limit violations in `star`, checking only rows added after `baseline` if given."""
    facts = (
        star.read_marked(DW_FACT, baseline, "new").filter("new")
        if baseline
        else star.read(DW_FACT)
    )
    out_of_range = facts.filter(exceeds_type("product_quantity", QUANTITY_RANGE))
    out_of_range = out_of_range.withColumnRenamed("product_quantity", "actual_size")
    violations = [
        with_literal_columns(
            out_of_range, table_name=DW_FACT.name, column_name="product_quantity"
        )
    ]
    for dimension in DIMENSIONS:
        versions = star.read(dimension.table)
        if baseline:
            baseline_max_key = get_max_key(
                baseline.read(dimension.table), dimension.key
            )
            versions = versions.filter(col(dimension.key) > baseline_max_key)
        column_mapping = {"row_id": dimension.key, "actual_length": "actual_size"}
        violations.append(
            find_length_violations(versions, dimension.table).withColumnsRenamed(
                column_mapping
            )
        )
    return EXCEEDED_LIMITS.conform(union_all(violations))


def require_within_limits(star: Release, baseline: Release | None = None) -> None:
    """Raise an error if `exceeded_limits` finds any violations."""
    require_no_violations("load", {"limit exceeded": exceeded_limits(star, baseline)})


def report_overlong_names(draft: Draft) -> None:
    """Report names over their declared length for data owners to review; names are not truncated."""
    violations = (
        find_length_violations(draft.read(dimension.table), dimension.table)
        for dimension in DIMENSIONS
    )
    draft.replace(OVERLONG_NAMES, union_all(violations))
