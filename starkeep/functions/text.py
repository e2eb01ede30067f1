"""Column expressions for string normalization and labeling."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lower, rtrim, when


def fold_case(text: Column | str) -> Column:
    """Lowercase `text` and trim trailing spaces to match a case-insensitive database collation."""
    return lower(rtrim(text))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default`; null conditions are false."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
