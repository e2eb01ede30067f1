"""From source orders to lines that either have their three keys or a reason why not."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_date, when

from starkeep.functions.text import first_matching_label
from starkeep.operators.calendar import Calendar
from starkeep.operators.facts import AggregationResult, sum_or_reject, sum_to_grain
from starkeep.operators.lookups import Lookup, match_count_column
from starkeep.operators.presence import lacking_match
from starkeep.operators.rows import union_all
from starkeep.plans.tables import (
    CUSTOMERS,
    DETAIL,
    DW_CUSTOMER,
    DW_PRODUCT,
    GRAIN,
    HEADER,
    MEASURES,
    PRODUCTS,
    REJECTED_SALES,
)
from starkeep.plans.warehouse import get_calendar
from starkeep.schema import TableSource
from starkeep.sources.jdbc import JdbcTables
from starkeep.sources.store import Release

NO_LINES = "no_lines"


@dataclass(frozen=True)
class OrderDateRange:
    """The whole order days after `after` up to `through`; each bound is optional.

    `entered_since` leaves out the orders that were entered before that day. All bounds reach a
    file scan by themselves, and are spelled out for a database, which then sends nothing else.
    """

    after: date | None = None
    through: date | None = None
    entered_since: date | None = None

    def orders(self, source: TableSource) -> DataFrame:
        """The online orders of these days, with their `order_day`."""
        remote = isinstance(source, JdbcTables)
        orders = (
            source.read(HEADER, self._condition(source))
            if remote
            else source.read(HEADER)
        )
        orders = orders.filter("online_order_flag").withColumn(
            "order_day", to_date("order_date")
        )
        if self.after is not None:
            orders = orders.filter(col("order_day") > lit(self.after))
        if self.through is not None:
            orders = orders.filter(col("order_day") <= lit(self.through))
        if self.entered_since is not None:
            orders = orders.filter(to_date("modified_date") >= lit(self.entered_since))
        return orders

    def detail(self, source: TableSource) -> DataFrame:
        """Lines among which are all those of `orders`; from a database, exactly those."""
        if not isinstance(source, JdbcTables):
            return source.read(DETAIL)
        ids = f"SELECT sales_order_id FROM {source.name_of(HEADER)} WHERE {self._condition(source)}"
        return source.read(DETAIL, f"sales_order_id IN ({ids})")

    def _condition(self, database: JdbcTables) -> str:
        bounds = {
            "order_date >=": self.after and self.after + timedelta(days=1),
            "order_date <": self.through and self.through + timedelta(days=1),
            "modified_date >=": self.entered_since,
        }
        tests = [f"{test} '{day} 00:00:00'" for test, day in bounds.items() if day]
        return " AND ".join([f"online_order_flag = {database.true}", *tests])


def online_orders(
    source: TableSource, after: date | None = None, through: date | None = None
) -> DataFrame:
    """The online orders of the whole days after `after` up to `through`, with their `order_day`."""
    return OrderDateRange(after, through).orders(source)


def online_lines(source: TableSource) -> DataFrame:
    """Every line of an online order, with the columns of both."""
    return source.read(DETAIL).join(online_orders(source), "sales_order_id")


def order_totals(source: TableSource) -> DataFrame:
    """The `line_total` of every order id that has lines."""
    return sum_to_grain(source.read(DETAIL), ["sales_order_id"], ["line_total"])


@dataclass(frozen=True)
class StarKeys:
    """The three dimensions of the fact, and the `lookup` that picks a member's version."""

    calendar: Calendar
    customers: DataFrame
    products: DataFrame
    lookup: Lookup

    @classmethod
    def of(cls, star: Release, lookup: Lookup) -> "StarKeys":
        """The dimensions as `star` has them now."""
        return cls(
            get_calendar(star), star.read(DW_CUSTOMER), star.read(DW_PRODUCT), lookup
        )

    def key_sales(self, orders: DataFrame, detail: DataFrame) -> DataFrame:
        """`key_lines`, and one row with the reason `no_lines` for each order without any."""
        return union_all(
            [self.key_lines(orders, detail), orders_without_lines(orders, detail)]
        )

    def key_lines(self, orders: DataFrame, detail: DataFrame) -> DataFrame:
        """The lines of `orders` with their keys, and a `reason` where one is missing.

        The customer is looked up once per order, before its lines are joined.
        """
        return self._key_line(detail.join(self._key_customer(orders), "sales_order_id"))

    def key_recorded(self, lines: DataFrame) -> DataFrame:
        """Taken or rejected lines, which name their day and customer, with keys and reasons."""
        return self._key_line(self._key_customer(lines))

    def references(self) -> dict[str, DataFrame]:
        """The dimension behind each of the fact's keys."""
        days = self.calendar.rows(self.products.sparkSession)
        return {
            "date_key": days,
            "customer_key": self.customers,
            "product_key": self.products,
        }

    def _key_customer(self, rows: DataFrame) -> DataFrame:
        return self.lookup(rows, self.customers, CUSTOMERS)

    def _key_line(self, lines: DataFrame) -> DataFrame:
        keyed = self.lookup(lines, self.products, PRODUCTS)
        return with_reject_reason(
            keyed.withColumn("date_key", self.calendar.key_of("order_day"))
        )


def with_reject_reason(lines: DataFrame) -> DataFrame:
    """Add the first `reason` for which a keyed line cannot be loaded; null if it can."""
    reasons = {}
    for dimension, not_found in (
        (PRODUCTS, "unknown_product"),
        (CUSTOMERS, "not_individual"),
    ):
        if match_count_column(dimension) in lines.columns:
            reasons[f"ambiguous_{dimension.name}"] = (
                col(match_count_column(dimension)) > 1
            )
        reasons[not_found] = isnull(dimension.key)
    reasons["outside_calendar"] = isnull("date_key")
    return lines.withColumn("reason", first_matching_label(reasons))


def orders_without_lines(
    orders: DataFrame, detail: DataFrame, small: bool = False
) -> DataFrame:
    """The `orders` that have no line, with that as their `reason`; `small` as in `having_match`."""
    empty = lacking_match(orders, detail, "sales_order_id", small)
    return empty.withColumn("reason", lit(NO_LINES))


def aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """The keyed lines summed per day, customer and product, which merges repeat purchases."""
    accepted = lines.filter(isnull("reason")).withColumnRenamed(
        "order_qty", "product_quantity"
    )
    return sum_to_grain(accepted, GRAIN, MEASURES)


def aggregate_daily_sales_with_rejects(lines: DataFrame) -> AggregationResult:
    """`daily_sums` of the stored `lines` in order of their days, and those that have a reason."""
    reject = when(isnotnull("reason"), struct(*REJECTED_SALES.columns))
    marked = lines.withColumns({"product_quantity": col("order_qty"), "reject": reject})
    return sum_or_reject(marked, GRAIN, MEASURES, "reject")
