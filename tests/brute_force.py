"""Brute-force reference implementations of the stateful jobs, using lists of tuples."""

from collections import Counter
from datetime import date

from starkeep.plans.tables import CALENDAR
from starkeep.schema import OPEN_END


def merge_scd2(versions, snapshot, effective_at):
    """Merge a snapshot into an SCD Type 2 dimension.

    `versions` holds (surrogate_key, natural_key, *values, valid_from, valid_to) tuples, and
    `snapshot` maps natural keys to values.
    """
    active_ids = {row[1] for row in versions if row[-1] == OPEN_END}
    result = [
        (
            (*row[:-1], effective_at)
            if row[-1] == OPEN_END and snapshot.get(row[1]) != row[2:-2]
            else row
        )
        for row in versions
    ]
    insert_ids = snapshot.keys() - {row[1] for row in result if row[-1] == OPEN_END}
    next_key = max((row[0] for row in versions), default=0) + 1
    for key, natural_key in enumerate(
        sorted(insert_ids, key=lambda k: (k in active_ids, k)), next_key
    ):
        result.append(
            (key, natural_key, *snapshot[natural_key], effective_at, OPEN_END)
        )
    return result


def known(name):
    return "Unknown" if name is None else name


def individuals_as_of(extracts, day):
    return {
        customer_id: (known(first_name), known(last_name))
        for customer_id, extract_date, person_id, store_id, first_name, last_name in extracts
        if extract_date == day and person_id is not None and store_id is None
    }


def products_as_of(products, changes, day=date.max):
    state = {row[0]: (known(row[1]), row[2]) for row in products}
    for _, changed_at, change_type, product_id, name, price, _ in sorted(
        changes, key=lambda c: (c[1], c[0])
    ):
        if changed_at.date() > day:
            break
        state[product_id] = known(name), price
        if change_type == "delete":
            del state[product_id]
    return state


def current_keys(versions):
    open_versions = [row for row in versions if row[-1] == OPEN_END]
    counts = Counter(row[1] for row in open_versions)
    return {row[1]: row[0] for row in open_versions if counts[row[1]] == 1}


def load_sales(headers, lines, customers, products, after, through):
    """Return sales totals by day, customer key and product key, and the rejected row count."""
    totals, rejected_count = Counter(), 0
    customer_keys = current_keys(customers)
    product_keys = current_keys(products)
    for order_id, order_date, customer_id, is_online, _ in headers:
        day = order_date.date()
        if not is_online or not after < day <= through:
            continue
        order_lines = [line for line in lines if line[0] == order_id]
        rejected_count += not order_lines
        for _, product_id, *_, amount in order_lines:
            in_calendar = CALENDAR.first_day <= day <= CALENDAR.last_day
            if (
                in_calendar
                and customer_id in customer_keys
                and product_id in product_keys
            ):
                totals[
                    day, customer_keys[customer_id], product_keys[product_id]
                ] += amount
            else:
                rejected_count += 1
    return totals, rejected_count
