"""Declared schemas of the shop change logs, raw topic records and served views.

Every reader in the library uses these instead of schema inference, so a
scan reads exactly the declared columns and types on any input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Change-event metadata carried by every flattened log row.
CHANGE_FIELDS = [
    T.StructField("__op", T.StringType()),
    T.StructField("__table", T.StringType()),
    T.StructField("__source_ts_ms", T.LongType()),
    T.StructField("__deleted", T.StringType()),
    T.StructField("__seq", T.LongType()),
]

ORDER_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
]

CUSTOMER_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
]

PRODUCT_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("stock", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
]

ORDER_LOG = T.StructType(ORDER_FIELDS + CHANGE_FIELDS)
CUSTOMER_LOG = T.StructType(CUSTOMER_FIELDS + CHANGE_FIELDS)
PRODUCT_LOG = T.StructType(PRODUCT_FIELDS + CHANGE_FIELDS)

ORDER_COLUMNS = [f.name for f in ORDER_FIELDS]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_FIELDS]
PRODUCT_COLUMNS = [f.name for f in PRODUCT_FIELDS]

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CUSTOMER_DUMPS = T.StructType([T.StructField("dump_date", T.DateType())] + CUSTOMER_FIELDS)

STOCK_MOVES = T.StructType(
    [
        T.StructField("move_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("delta", T.IntegerType()),
        T.StructField("moved_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

ORDER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

STATUS_TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("ticked_at", T.TimestampType()),
        T.StructField("station", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "order_log": ORDER_LOG,
    "customer_log": CUSTOMER_LOG,
    "product_log": PRODUCT_LOG,
    "topic_records": TOPIC_RECORDS,
    "customer_dumps": CUSTOMER_DUMPS,
    "stock_moves": STOCK_MOVES,
    "order_requests": ORDER_REQUESTS,
    "status_ticks": STATUS_TICKS,
}

# The decoded, flat change log of all three source tables (one row per raw record).
DECODED_CHANGE_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("source_ts_ms", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("order_ref", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("stock", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Image columns of the decoded log after id, all source tables together, in output order.
IMAGE_COLUMNS = [f.name for f in DECODED_CHANGE_LOG.fields[7:]]
