"""Declared schemas of every table and message form the library handles.

The schema is never inferred: streams, JSON decoding and table reads all use
these declarations, so a drifting producer cannot change column types.
"""

from pyspark.sql import types as T

# Field names of an order, in the fixed order the capture job selects them.
ORDER_FIELDS = (
    "order_id",
    "customer_name",
    "restaurant_name",
    "item",
    "amount",
    "order_status",
    "created_at",
)
TEXT_FIELDS = ("customer_name", "restaurant_name", "item", "order_status")

AMOUNT_TYPE = T.DecimalType(10, 2)

# The typed message: every field nullable, order_id a 32-bit integer.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.IntegerType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("order_status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# The relational source table (serial key stored as bigint).
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("order_status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Columns of a lake row: the decoded fields plus the partition date.
LAKE_COLUMNS = ORDER_FIELDS + ("date",)

LAKE_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("date", T.DateType())])

# A row that takes the place of a later copy names the batch that stored that copy.
REPLACES_FIELDS = [T.StructField("replaces_stream", T.StringType()), T.StructField("replaces_batch", T.LongType())]

# A lake written by micro-batch writers: date=D/stream=ID/batch_id=N directories.
BATCHED_LAKE_SCHEMA = T.StructType(
    LAKE_SCHEMA.fields + REPLACES_FIELDS + [T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType())]
)

# The index of stored order keys: when the stored copy arrived and which batch stored it, in bucket=N directories.
KEY_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("stream", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

# A lake row as stored with its file lineage (path of the data file and its write time).
STORED_LAKE_SCHEMA = T.StructType(
    LAKE_SCHEMA.fields
    + [T.StructField("file_path", T.StringType()), T.StructField("file_time", T.TimestampType())]
)

# The message envelope of Spark's Kafka source.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The capture ledger: one row per poll of the source.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("cursor_from", T.TimestampType()),
        T.StructField("cursor_to", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

# The library's own ledger: the capture ledger plus the key half of a (created_at, order_id) cursor.
CURSOR_LEDGER_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("cursor_key", T.LongType())])

# The stream consumer's offset log: one row per micro-batch and topic partition.
OFFSET_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("planned_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Keyless rows waiting to be inserted into the source.
NEW_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("order_status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The shared events table used to build a test view of orders.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# Order statuses the service uses by convention.
STATUS_DOMAIN = ("PLACED", "PREPARING", "DELIVERED", "CANCELLED")

# Source column limits (characters) from the table definition.
TEXT_LIMITS = {"customer_name": 255, "restaurant_name": 255, "item": 255, "order_status": 50}

# Smallest absolute amount that no longer fits decimal(10,2).
AMOUNT_LIMIT = 100000000
