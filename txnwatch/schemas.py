"""Schemas of the wire format, the transaction relation and the sink tables."""

from __future__ import annotations

from pyspark.sql import types as T

# JSON payload of one topic message. Every field is optional on the wire.
PAYLOAD = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

CORRUPT_FIELD = "_corrupt_record"

# How a payload is read first. What does not fit goes to the corrupt field.
PLAIN_PAYLOAD = T.StructType([*PAYLOAD.fields, T.StructField(CORRUPT_FIELD, T.StringType())])

# How the others are read: the amount with its JSON type, and the text of a record that is no JSON.
WIRE_PAYLOAD = T.StructType(
    [T.StructField(f.name, T.VariantType() if f.name == "amount" else f.dataType) for f in PAYLOAD.fields]
    + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

# Raw topic as a consumer sees it (stored topic or Kafka source, renamed).
MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

TXN_IDS = T.StructType(TRANSACTIONS.fields[:1])

# Warehouse rows: transactions plus the Hive partition columns.
VALIDATED = T.StructType(
    TRANSACTIONS.fields
    + [T.StructField("date", T.StringType()), T.StructField("hour", T.IntegerType())]
)

ALERTS = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
    ]
)

# Stored alert table: the sink columns behind a surrogate key.
ALERT_LOG = T.StructType([T.StructField("alert_id", T.LongType())] + ALERTS.fields)

BUCKET_TOTALS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("txn_count", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

BUCKET_TOTALS_LOG = T.StructType([T.StructField("metric_id", T.LongType())] + BUCKET_TOTALS.fields)

REPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Dead letters: messages the ingest cannot use, with the reason.
REJECTS = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

# Side output of rows an event-time watermark drops as late.
LATE_ROWS = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)
