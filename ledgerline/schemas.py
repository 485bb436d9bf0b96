"""Fixed schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction columns of a CSV batch, in the intended header order.
TXN_FIELDS = ["transaction_id", "customer_id", "amount", "timestamp", "merchant"]

TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("merchant", T.StringType()),
])

# A stored row of the versioned table: the load (version) that wrote it first.
STORED_TRANSACTION = T.StructType(
    [T.StructField("load_version", T.LongType())] + TRANSACTION.fields)
STORED_FIELDS = [f.name for f in STORED_TRANSACTION.fields]

LOAD_LOG = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("read_version", T.LongType()),
    T.StructField("writer", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("engine", T.StringType()),
])

LANDING_LINE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SERVED_TOTAL = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("daily_total", T.FloatType()),
])
SERVED_KEY = ["customer_id", "transaction_date"]

DAILY_TOTAL = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("daily_total", T.DoubleType()),
])

# A typed landing row, keyed by its file (batch) and line number.
ACCEPTED_ROW = T.StructType([T.StructField("batch_id", T.LongType()),
                             T.StructField("line_no", T.IntegerType())] + TRANSACTION.fields)

QUARANTINE_ROW = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("line", T.StringType()),
])
