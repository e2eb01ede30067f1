"""Table definitions for the order-entry database, its feeds and the sales warehouse."""

from dataclasses import replace
from datetime import date

from starkeep.functions.money import AMOUNT_TYPE, MONEY_TYPE
from starkeep.operators.calendar import Calendar
from starkeep.schema import OPEN_FLAG_PARTITIONING, Dimension, Partitioning, Table

# Fixed warehouse dates: the first day of trading, the inclusive cutoff of the initial load, and
# the end date that a history reload assigns to open product versions.
INITIAL_VALID_FROM = date(2011, 5, 31)
INITIAL_CUTOFF = date(2013, 12, 31)
RELOAD_OPEN_END = date(2099, 12, 31)

# Calendars for the SCD2 warehouse and for the full-refresh star schemas.
CALENDAR = Calendar(date(2011, 1, 1), date(2014, 12, 30))
THIRTY_YEAR_CALENDAR = Calendar(date(2010, 1, 1), date(2039, 12, 30))

# Default for null names, and the declared limits for names, catalog codes and quantities.
UNKNOWN = "Unknown"
MAX_NAME_LENGTH = 50
MAX_CODE_LENGTH = 25
QUANTITY_RANGE = "int"

TIME = "timestamp_ntz"
GRAIN = ("date_key", "customer_key", "product_key")
MEASURES = ("product_quantity", "line_total")

# Source tables in the order-entry database.

CUSTOMER = Table(
    "src_customer",
    {"customer_id": "bigint", "person_id": "bigint", "store_id": "bigint"},
    key=("customer_id",),
)
PERSON = Table(
    "src_person",
    {"business_entity_id": "bigint", "first_name": "string", "last_name": "string"},
    key=("business_entity_id",),
    max_lengths={"first_name": MAX_NAME_LENGTH, "last_name": MAX_NAME_LENGTH},
)
PRODUCT = Table(
    "src_product",
    {
        "product_id": "bigint",
        "product_name": "string",
        "list_price": MONEY_TYPE,
        "product_number": "string",
        "make_flag": "boolean",
        "finished_goods_flag": "boolean",
        "color": "string",
        "safety_stock_level": "smallint",
        "reorder_point": "smallint",
        "standard_cost": MONEY_TYPE,
        "size_label": "string",
        "size_unit_measure_code": "string",
        "weight_unit_measure_code": "string",
        "weight": "decimal(8,2)",
        "days_to_manufacture": "int",
        "product_line": "string",
        "class_code": "string",
        "style_code": "string",
        "product_subcategory_id": "bigint",
        "product_model_id": "bigint",
        "sell_start_date": TIME,
        "sell_end_date": TIME,
        "discontinued_date": TIME,
        "rowguid": "string",
        "modified_date": TIME,
    },
    key=("product_id",),
    max_lengths={"product_name": MAX_NAME_LENGTH, "product_number": MAX_CODE_LENGTH},
)
HEADER = Table(
    "src_header",
    {
        "sales_order_id": "bigint",
        "order_date": TIME,
        "customer_id": "bigint",
        "online_order_flag": "boolean",
        "modified_date": TIME,
    },
    key=("sales_order_id",),
)
DETAIL = Table(
    "src_detail",
    {
        "sales_order_id": "bigint",
        "product_id": "bigint",
        "order_qty": "smallint",
        "unit_price": MONEY_TYPE,
        "unit_price_discount": MONEY_TYPE,
        "line_total": AMOUNT_TYPE,
    },
)

# Feeds from the order-entry database.

PRODUCT_CHANGES = Table(
    "product_changes",
    {
        "change_id": "bigint",
        "changed_at": TIME,
        "change_type": "string",
        "product_id": "bigint",
        "product_name": "string",
        "list_price": MONEY_TYPE,
        "rowguid": "string",
    },
)
CUSTOMER_EXTRACTS = Table(
    "customer_extracts",
    {
        "customer_id": "bigint",
        "extract_date": "date",
        "person_id": "bigint",
        "store_id": "bigint",
        "first_name": "string",
        "last_name": "string",
    },
)
STAGED_LINES = Table(
    "stage_lines",
    {
        "stage_row_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "order_date_text": "string",
        "order_qty_text": "string",
        "unit_price_text": "string",
        "discount_text": "string",
        "line_total_text": "string",
    },
)
SOURCE_TABLES = (
    CUSTOMER,
    PERSON,
    PRODUCT,
    HEADER,
    DETAIL,
    PRODUCT_CHANGES,
    CUSTOMER_EXTRACTS,
    STAGED_LINES,
)

# Star schema with SCD2 dimensions.

DW_DATE = Table(
    "dw_date",
    {
        "date_key": "bigint",
        "date_sql": "date",
        "month_number": "int",
        "month_name": "string",
        "year": "int",
        "day_of_month": "int",
    },
    key=("date_key",),
)
DW_CUSTOMER = Table(
    "dw_customer",
    {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    key=("customer_key",),
    max_lengths={"first_name": MAX_NAME_LENGTH, "last_name": MAX_NAME_LENGTH},
    partitioning=OPEN_FLAG_PARTITIONING,
)
DW_PRODUCT = Table(
    "dw_product",
    {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_name": "string",
        "current_price": MONEY_TYPE,
        "valid_from": "date",
        "valid_to": "date",
    },
    key=("product_key",),
    max_lengths={"product_name": MAX_NAME_LENGTH},
    partitioning=OPEN_FLAG_PARTITIONING,
)
CUSTOMERS = Dimension(
    "customer",
    DW_CUSTOMER,
    "customer_id",
    ("first_name", "last_name"),
    INITIAL_VALID_FROM,
)
PRODUCTS = Dimension(
    "product",
    DW_PRODUCT,
    "product_id",
    ("product_name", "current_price"),
    INITIAL_VALID_FROM,
)
DIMENSIONS = (PRODUCTS, CUSTOMERS)

# Partition the fact table by four-week period so that a correction rewrites only the affected
# partitions. Null and out-of-range date keys are treated as day 0.
DATE_KEY_PARTITIONING = Partitioning(
    "four_weeks", "IF(date_key > 0 AND date_key <= 36600, date_key, 0) DIV 28"
)
DW_FACT = Table(
    "dw_fact",
    {
        "date_key": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "product_quantity": "bigint",
        "line_total": AMOUNT_TYPE,
    },
    key=GRAIN,
    required=GRAIN + MEASURES,
    partitioning=DATE_KEY_PARTITIONING,
)
DW_WATERMARK = Table(
    "dw_watermark", {"load_id": "bigint", "last_updated": "date"}, key=("load_id",)
)

# Star schemas without history tracking.

PLAIN_PRODUCTS, PLAIN_CUSTOMERS = (
    replace(
        dim,
        table=replace(dim.table.without("valid_from", "valid_to"), partitioning=None),
    )
    for dim in DIMENSIONS
)
DW_ORDER_DATE = Table(
    "dw_order_date",
    {
        "date_key": "bigint",
        "date_id": "bigint",
        "order_date": TIME,
        "month_number": "int",
        "month_name": "string",
    },
    key=("date_key",),
)
DW_ORDER_TIME = replace(DW_ORDER_DATE.without("date_id"), name="dw_order_time")
DW_LINE_FACT = Table(
    "dw_line_fact",
    {
        "date_key": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "order_qty": "smallint",
        "line_total": AMOUNT_TYPE,
        "unit_price": MONEY_TYPE,
        "discount": MONEY_TYPE,
        "actual_unit_price": MONEY_TYPE,
    },
    required=(*GRAIN, "order_qty", "line_total", "unit_price", "discount"),
)

# Control and audit tables written by the loads.

REJECTED_SALES = Table(
    "rejected_sales",
    {
        "sales_order_id": "bigint",
        "order_day": "date",
        "customer_id": "bigint",
        "product_id": "bigint",
        "order_qty": "smallint",
        "line_total": AMOUNT_TYPE,
        "reason": "string",
    },
)
INGESTED_ORDERS = Table(
    "taken_orders",
    {"sales_order_id": "bigint", "order_day": "date", "customer_id": "bigint"},
)
# An ingested line that is later deleted from the source is reversed with negative `copies`.
INGESTED_LINES = Table(
    "taken_lines", REJECTED_SALES.without("reason").plus(copies="bigint").columns
)
# Whole-day loads write lines with their keys and rejection reasons, then aggregate those files.
KEYED_LINES = INGESTED_LINES.plus(**dict.fromkeys(GRAIN, "bigint"), reason="string")
LINE_COUNTS = Table(
    "line_counts",
    {"order_block": "bigint", "line_count": "bigint", "line_checksum": "decimal(38,0)"},
)
REPLAYED_SALES = Table(
    "replayed_sales",
    {**REJECTED_SALES.without("reason").columns, **dict.fromkeys(GRAIN, "bigint")},
)
LOAD_LOG = Table(
    "load_log",
    {
        "through_date": "date",
        "from_date": "date",
        "products_opened": "bigint",
        "products_closed": "bigint",
        "customers_opened": "bigint",
        "customers_closed": "bigint",
        "fact_rows": "bigint",
        "line_total": AMOUNT_TYPE,
        "rejected_rows": "bigint",
    },
    key=("through_date",),
)
OVERLONG_NAMES = Table(
    "overlong_names",
    {
        "table_name": "string",
        "column_name": "string",
        "row_id": "bigint",
        "actual_length": "int",
    },
)
DUPLICATE_LINE_KEYS = Table(
    "shared_line_keys", {**dict.fromkeys(GRAIN, "bigint"), "row_count": "bigint"}
)
