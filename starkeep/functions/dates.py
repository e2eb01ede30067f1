"""Date expressions that are independent of time zone and locale."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    get,
    lit,
    month,
    rpad,
    split,
    to_date,
    trunc,
    year,
)


def month_start(moment: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the month label."""
    return trunc(to_date(moment), "month")


def month_label(moment: Column | str) -> Column:
    """Format the month as `yyyy-MM`."""
    return date_format(month_start(moment), "yyyy-MM")


def year_label(moment: Column | str) -> Column:
    """Format the year as `yyyy`."""
    return date_format(month_start(moment), "yyyy")


def month_name(moment: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(month_start(moment), "MMMM")


def month_index(moment: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(moment) * 12 + month(moment)


def month_columns(moment: Column | str) -> dict[str, Column]:
    """Build the `month_number` and `month_name` columns for the date dimensions."""
    return {"month_number": month(moment), "month_name": month_name(moment)}


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a `timestamp_ntz` literal; plain `lit` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def microsecond_text(moment: Column) -> Column:
    """Format a `timestamp_ntz` as `yyyy-MM-dd HH:mm:ss.SSSSSS`.

    Avoids `date_format`, which converts via the session time zone and shifts times in a DST gap.
    """
    parts = split(moment.cast("string"), r"\.")
    fraction = rpad(coalesce(get(parts, 1), lit("")), 6, "0")
    return concat(parts[0], lit("."), fraction)
