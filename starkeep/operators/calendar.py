"""Date dimension with one row per day and sequential surrogate keys starting at 1."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, dayofmonth, lit, when, year

from starkeep.functions.dates import month_columns


@dataclass(frozen=True)
class Calendar:
    """The date range from `first_day` to `last_day`, inclusive.

    Keys are consecutive, so converting between dates and keys needs no join.
    """

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before {self.first_day}"
            )

    @property
    def length(self) -> int:
        """The number of days, which is also the maximum key."""
        return self.position(self.last_day)

    def position(self, day: date) -> int:
        """Return the date key for `day`, extrapolating if it is out of range."""
        return (day - self.first_day).days + 1

    def holds(self, key: str) -> Column:
        """Check whether the column `key` is within this calendar's key range."""
        return col(key).between(1, self.length)

    def key_of(self, day: str) -> Column:
        """Convert the date column `day` to a date key, or null if out of range."""
        key = datediff(day, lit(self.first_day)).cast("bigint") + 1
        return when(key.between(1, self.length), key)

    def day_of(self, key: str) -> Column:
        """Convert the date key column `key` to a date, or null if out of range."""
        offset = (col(key) - 1).try_cast("int")
        return when(self.holds(key), date_add(lit(self.first_day), offset))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: key, date, month number and name, year and day of month."""
        keys = spark.range(1, self.length + 1, numPartitions=1).toDF("date_key")
        return keys.withColumn("date_sql", self.day_of("date_key")).withColumns(
            {
                **month_columns("date_sql"),
                "year": year("date_sql"),
                "day_of_month": dayofmonth("date_sql"),
            }
        )
