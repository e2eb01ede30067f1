"""Small retail datasets for tests. All names and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from starkeep.plans import tables as t
from starkeep.schema import OPEN_END

WAREHOUSE_TABLES = (t.DW_PRODUCT, t.DW_CUSTOMER, t.DW_FACT, t.DW_WATERMARK)
TABLES = {table.name: table for table in t.SOURCE_TABLES + WAREHOUSE_TABLES}
ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(19,4)": pa.decimal128(19, 4),
    "decimal(38,6)": pa.decimal128(38, 6),
}

NAMES = [
    "Ada",
    "ada",
    "Ada ",
    " Ada",
    "Bø",
    "",
    "Unknown",
    "NULL",
    'a,"b"\\\n',
    "𠮷" * 50,
    "x" * 51,
]
PRICES = [None, Decimal("0"), Decimal("0.0051"), Decimal("19.99"), Decimal("1234.5678")]
DISCOUNTS = [Decimal(text) for text in ("0", "0", "0.05", "0.9902", "1", "15", "-0.1")]
WATERMARK = date(2013, 6, 30)
LOAD_DAYS = [
    t.INITIAL_VALID_FROM,
    date(2012, 2, 29),
    date(2012, 12, 31),
    date(2013, 3, 31),
    WATERMARK,
]
EXTRACT_DAYS = [WATERMARK, date(2013, 12, 31), date(2014, 3, 9), date(2014, 12, 31)]
# Dates on and around every boundary; 02:30 on 2014-03-09 falls in New York's DST gap.
ORDER_DAYS = [
    *LOAD_DAYS,
    *EXTRACT_DAYS,
    *(date(2010, 12, 31), date(2011, 1, 1), date(2013, 1, 1), date(2013, 7, 1)),
    *(date(2014, 1, 1), date(2014, 12, 30), date(2039, 12, 30), date(2039, 12, 31)),
]
TIMES = [
    timedelta(0),
    timedelta(hours=2, minutes=30),
    timedelta(days=1, microseconds=-1),
]
VALID_STRINGS = {
    "time": ["20120229", " 2014-01-02 ", "2014-03-09 02:30:00.120"],
    "whole": ["1", "+3", "-32768", "007"],
    "decimal": ["0", "0.9902", "-7.00005", " 12.5", "0.12345650"],
}
INVALID_STRINGS = {
    "time": [
        None,
        " ",
        "20130229",
        "2014-3-9",
        "2014-01-01 24:00:00.000",
        "2014-01-01\n",
    ],
    "whole": [None, "", "32768", "1.0", "1e2", "٣", "9" * 60],
    "decimal": [
        None,
        "",
        "5.",
        ".5",
        "$8",
        "1,2",
        "NaN",
        "1\t",
        "9" * 15 + ".99995",
        "9" * 40,
    ],
}


def arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples of the leading columns; missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_file(path, table, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    pq.write_table(arrow_table(schema, rows), path)


def write_tables(data_dir, **rows):
    """Write every table to `data_dir` as Parquet and return the path. Omitted tables are empty."""
    assert rows.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        write_file(data_dir / f"{name}.parquet", table, rows.get(name, []))
    return str(data_dir)


def read_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def order(order_id, ordered_at, customer_id, online=True, entered=None):
    return order_id, ordered_at, customer_id, online, entered or ordered_at


def line(order_id, product_id, quantity, total):
    return (
        order_id,
        product_id,
        quantity,
        Decimal(total) / quantity,
        Decimal(0),
        Decimal(total),
    )


def make_edge_case_tables(seed):
    """Generate random dirty data that satisfies only the source system's guarantees."""
    rng = random.Random(seed)
    customer_ids, person_ids, product_ids, order_ids = (
        _random_ids(rng, count) for count in (30, 30, 20, 150)
    )
    dw_product = _random_versions(
        rng, product_ids, lambda: (_random_name(rng), rng.choice(PRICES))
    )
    dw_customer = _random_versions(
        rng, customer_ids, lambda: (_random_name(rng), _random_name(rng))
    )
    return {
        "src_customer": [
            (
                customer_id,
                _random_foreign_key(rng, person_ids),
                _maybe_null(rng, 7, 0.85),
            )
            for customer_id in customer_ids
        ],
        "src_person": [
            (person_id, _random_source_name(rng), _random_source_name(rng))
            for person_id in person_ids
        ],
        "src_product": [
            _random_product(rng, product_id) for product_id in product_ids[:-3]
        ],
        "src_header": [
            (
                order_id,
                _random_timestamp(rng),
                _random_foreign_key(rng, customer_ids),
                _random_flag(rng),
                _random_timestamp(rng),
            )
            for order_id in order_ids
        ],
        "src_detail": _shuffle_with_duplicates(
            rng, [_random_order_line(rng, order_ids, product_ids) for _ in range(700)]
        ),
        "product_changes": _shuffle_with_duplicates(
            rng,
            [_random_product_change(rng, n, product_ids) for n in _random_ids(rng, 90)],
        ),
        "customer_extracts": _shuffle_with_duplicates(
            rng, _random_extracts(rng, customer_ids, person_ids)
        ),
        "stage_lines": _shuffle_with_duplicates(
            rng,
            [_random_staging_row(rng, n, customer_ids) for n in _random_ids(rng, 200)],
        ),
        "dw_product": dw_product,
        "dw_customer": dw_customer,
        "dw_fact": _shuffle_with_duplicates(
            rng, [_random_fact(rng, dw_customer, dw_product) for _ in range(500)]
        ),
        "dw_watermark": [(9, LOAD_DAYS[1]), (3, WATERMARK), (12, None)],
    }


def _random_ids(rng, count):
    """Return shuffled unique IDs: small ones with gaps, a negative one, and some over 53 bits."""
    ids = [-5, 0, 2**60 + 1, 2**60 + 2, *rng.sample(range(1, 3 * count), count - 4)]
    return rng.sample(ids, count)


def _maybe_null(rng, value, null_probability=0.08):
    return None if rng.random() < null_probability else value


def _random_foreign_key(rng, ids):
    """Return a skewed key: the first ID a third of the time, else a random ID, an orphan or null."""
    return rng.choices([ids[0], rng.choice(ids), 99_999, None], [33, 59, 4, 4])[0]


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_name(rng):
    return rng.choice(NAMES) if rng.random() < 0.4 else NAMES[0]


def _random_source_name(rng):
    return _maybe_null(rng, _random_name(rng))


def _random_flag(rng):
    return _maybe_null(rng, rng.random() < 0.9)


def _random_timestamp(rng):
    return datetime.combine(rng.choice(ORDER_DAYS), datetime.min.time()) + rng.choice(
        TIMES
    )


def _random_product(rng, product_id):
    return {
        "product_id": product_id,
        "product_name": _random_source_name(rng),
        "list_price": rng.choice(PRICES),
        "product_number": _maybe_null(rng, "C" * rng.choice([1, 25, 26])),
        "make_flag": _random_flag(rng),
        "color": _maybe_null(rng, rng.choice(NAMES)),
        "product_subcategory_id": _maybe_null(rng, rng.choice([1, 2, 2**40])),
        "sell_end_date": _maybe_null(rng, _random_timestamp(rng), 0.4),
    }


def _random_order_line(rng, order_ids, product_ids):
    quantity = rng.choice([1, 1, 2, 0, -3, 32767])
    price = rng.choice(PRICES[1:])
    discount = rng.choice(DISCOUNTS)
    total = round(quantity * price * (1 - discount), rng.choice([6, 6, 2]))
    order_id = _random_foreign_key(rng, order_ids)
    order_id = 88_888 if order_id is None else order_id
    return (
        order_id,
        _random_foreign_key(rng, product_ids),
        quantity,
        price,
        discount,
        total,
    )


def _random_product_change(rng, change_id, product_ids):
    operation = rng.choice(["insert", "update", "update", "update", "delete", "DELETE"])
    unknown_id = rng.choice([77_777, 77_778, 2**61])
    product_id = (
        _maybe_null(
            rng,
            _random_foreign_key(rng, product_ids),
            0.5 if operation == "insert" else 0,
        )
        or unknown_id
    )
    attributes = (
        _random_source_name(rng),
        rng.choice(PRICES[:2]),
        _maybe_null(rng, f"guid-{change_id}", 0.5),
    )
    return change_id, _random_timestamp(rng), operation, product_id, *attributes


def _random_extracts(rng, customer_ids, person_ids):
    rows = []
    for extract_date in EXTRACT_DAYS:
        for customer_id, person_id in zip([*customer_ids[:-1], 66_666], person_ids):
            linked_person_id = _maybe_null(
                rng, person_id if rng.random() < 0.95 else rng.choice(person_ids)
            )
            if rng.random() < 0.9:
                rows.append(
                    (
                        customer_id,
                        extract_date,
                        linked_person_id,
                        _maybe_null(rng, 7, 0.9),
                        "Ada",
                        _random_source_name(rng),
                    )
                )
    return rows


def _random_staging_row(rng, row_id, ids):
    field_types = ["time", "whole", "decimal", "decimal", "decimal"]
    raw_values = [
        rng.choice(
            (INVALID_STRINGS if rng.random() < 0.15 else VALID_STRINGS)[field_type]
        )
        for field_type in field_types
    ]
    return (
        row_id,
        _random_foreign_key(rng, ids),
        _random_foreign_key(rng, ids),
        *raw_values,
    )


def _random_versions(rng, business_keys, make_attributes):
    """Generate SCD Type 2 histories, some with invalid date ranges; one key has many versions."""
    rows = []
    for business_key in business_keys[:5] + business_keys[7:] + [business_keys[1]] * 6:
        start_dates = sorted(rng.sample(LOAD_DAYS, rng.randint(1, 4)))
        for valid_from, valid_to in zip(start_dates, [*start_dates[1:], OPEN_END]):
            if rng.random() < 0.2:
                valid_from = _maybe_null(rng, valid_from, 0.3)
                valid_to = rng.choice([*LOAD_DAYS, OPEN_END, None])
            rows.append((business_key, *make_attributes(), valid_from, valid_to))
    return [
        (surrogate_key, *row)
        for surrogate_key, row in zip(_random_ids(rng, len(rows)), rows)
    ]


def _random_fact(rng, dw_customer, dw_product):
    boundary_keys = [None, -(2**63), 0, 1, 425, 731, 732, 912, 913, 1460, 1461, 2**40]
    date_key = rng.choice(boundary_keys) if rng.random() < 0.5 else rng.randint(1, 1000)
    dimension_keys = (
        _random_foreign_key(rng, [row[0] for row in rows])
        for rows in (dw_customer, dw_product)
    )
    quantity = rng.choice([1, 1, 2, -1, 2**31, None])
    return date_key, *dimension_keys, quantity, rng.choice([*PRICES, -PRICES[3]])
