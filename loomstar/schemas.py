"""Declared schemas of the source tables, the star and the report.

Column groups follow the canonical 19-column order record: ORDER, CRAFTSMAN,
PRODUCT and CUSTOMER. Prices are exact ``decimal(15,2)`` because the price is
part of the product's natural key; load stamps are zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
DATE = T.DateType()
STRING = T.StringType()
PRICE = T.DecimalType(15, 2)
STAMP = T.TimestampNTZType()


def _fields(pairs):
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


ORDER = [("order_id", LONG), ("order_created_date", DATE), ("order_completion_date", DATE), ("order_status", STRING)]
CRAFTSMAN = [
    ("craftsman_id", LONG),
    ("craftsman_name", STRING),
    ("craftsman_address", STRING),
    ("craftsman_birthday", DATE),
    ("craftsman_email", STRING),
]
PRODUCT = [
    ("product_id", LONG),
    ("product_name", STRING),
    ("product_description", STRING),
    ("product_type", STRING),
    ("product_price", PRICE),
]
CUSTOMER = [
    ("customer_id", LONG),
    ("customer_name", STRING),
    ("customer_address", STRING),
    ("customer_birthday", DATE),
    ("customer_email", STRING),
]

ORDER_RECORD = T.StructType(_fields(ORDER + CRAFTSMAN + PRODUCT + CUSTOMER))
RECORD_COLUMNS = ORDER_RECORD.fieldNames()

#: One version of an order, as a nightly extract of its source first showed it.
ORDER_EXTRACTS = ("order_id long, source_table string, extract_date date, order_completion_date date, "
                  "order_status string")

# Source tables, as the load reads them.
SOURCE_SCHEMAS = {
    "s1_craft_market_wide": ORDER_RECORD,
    "s2_masters_products": T.StructType(_fields(CRAFTSMAN + PRODUCT)),
    "s2_orders_customers": T.StructType(
        _fields(ORDER + [("craftsman_id", LONG), ("product_id", LONG)] + CUSTOMER)
    ),
    "s3_orders": T.StructType(_fields(ORDER + [("craftsman_id", LONG)] + PRODUCT + [("customer_id", LONG)])),
    "s3_craftsmans": T.StructType(_fields(CRAFTSMAN)),
    "s3_customers": T.StructType(_fields(CUSTOMER)),
    "ext_products_orders": T.StructType(_fields(ORDER + CRAFTSMAN + PRODUCT + [("customer_id", LONG)])),
    "ext_customers": T.StructType(_fields(CUSTOMER)),
}

# Warehouse star. Ids here are surrogate keys; load_dttm is the load that last wrote the row.
STAR_SCHEMAS = {
    "d_craftsman": T.StructType(_fields(CRAFTSMAN + [("load_dttm", STAMP)])),
    "d_product": T.StructType(
        _fields(
            [("product_id", LONG), ("product_name", STRING), ("product_description", STRING),
             ("product_type", STRING), ("product_price", PRICE), ("load_dttm", STAMP)]
        )
    ),
    "d_customer": T.StructType(_fields(CUSTOMER + [("load_dttm", STAMP)])),
    "f_order": T.StructType(
        _fields(
            [("order_id", LONG), ("product_id", LONG), ("craftsman_id", LONG), ("customer_id", LONG),
             ("order_created_date", DATE), ("order_completion_date", DATE), ("order_status", STRING),
             ("load_dttm", STAMP)]
        )
    ),
}

# The monthly per-customer report. Every column is NOT NULL except the median.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", LONG, False),
        T.StructField("customer_id", LONG, False),
        T.StructField("customer_name", STRING, False),
        T.StructField("customer_address", STRING, False),
        T.StructField("customer_birthday", DATE, False),
        T.StructField("customer_email", STRING, False),
        T.StructField("customer_money_spend", PRICE, False),
        T.StructField("platform_money", PRICE, False),
        T.StructField("count_order", LONG, False),
        T.StructField("avg_price_order", PRICE, False),
        T.StructField("median_time_order_completed", T.DecimalType(10, 1), True),
        T.StructField("top_product_category", STRING, False),
        T.StructField("top_craftsman", LONG, False),
        T.StructField("count_order_created", LONG, False),
        T.StructField("count_order_in_progress", LONG, False),
        T.StructField("count_order_delivery", LONG, False),
        T.StructField("count_order_done", LONG, False),
        T.StructField("count_order_not_done", LONG, False),
        T.StructField("report_period", STRING, False),
    ]
)
REPORT_COLUMNS = REPORT_SCHEMA.fieldNames()
REPORT_KEY = ["customer_id", "report_period"]
# Columns a refresh compares to decide whether a stored row changed: all but the id.
REPORT_VALUE_COLUMNS = [c for c in REPORT_COLUMNS if c != "id"]
REPORT_PERIOD_LENGTH = 7

# The watermark log: one row per refresh that saw changes.
WATERMARK_SCHEMA = T.StructType([T.StructField("id", LONG, False), T.StructField("load_dttm", STAMP, False)])

# Natural keys of the dimensions and the fact match key.
CRAFTSMAN_KEY = ["craftsman_name", "craftsman_email"]
CUSTOMER_KEY = ["customer_name", "customer_email"]
PRODUCT_KEY = ["product_name", "product_description", "product_price"]
FACT_MATCH_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date"]

# Order statuses the report counts, and the full set a source may carry.
STATUS_CREATED = "created"
STATUS_IN_PROGRESS = "in progress"
STATUS_DELIVERY = "delivery"
STATUS_DONE = "done"
STATUS_CANCELLED = "cancelled"
OPEN_STATUSES = [STATUS_CREATED, STATUS_IN_PROGRESS, STATUS_DELIVERY]
KNOWN_STATUSES = [STATUS_CREATED, STATUS_IN_PROGRESS, STATUS_DELIVERY, STATUS_DONE, STATUS_CANCELLED]
