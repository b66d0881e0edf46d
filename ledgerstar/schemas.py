"""Declared schemas of every layer. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of one landing record, in delivery order: (JSON key, column name, type).
# The source key "IP Address" carries a space; as a table column it is IPAddress.
LANDING_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("TransactionID", "TransactionID", T.StringType()),
    ("AccountID", "AccountID", T.StringType()),
    ("TransactionAmount", "TransactionAmount", T.DoubleType()),
    ("TransactionDate", "TransactionDate", T.StringType()),
    ("TransactionType", "TransactionType", T.StringType()),
    ("TransactionDuration", "TransactionDuration", T.IntegerType()),
    ("AccountBalance", "AccountBalance", T.DoubleType()),
    ("Channel", "Channel", T.StringType()),
    ("Location", "Location", T.StringType()),
    ("DeviceID", "DeviceID", T.StringType()),
    ("IP Address", "IPAddress", T.StringType()),
    ("MerchantID", "MerchantID", T.StringType()),
    ("CustomerAge", "CustomerAge", T.IntegerType()),
    ("CustomerOccupation", "CustomerOccupation", T.StringType()),
    ("LoginAttempts", "LoginAttempts", T.IntegerType()),
    ("source", "source", T.StringType()),
    ("ingested_at", "ingested_at", T.StringType()),
    ("batch_id", "batch_id", T.StringType()),
]

# The first 15 landing fields come from the source extract; the last three are added per batch.
SOURCE_FIELD_COUNT = 15
LINEAGE_COLUMNS = ["source", "ingested_at", "batch_id"]

RAW_COLUMNS = [name for _, name, _ in LANDING_FIELDS]
RAW_TYPES = {name: dtype for _, name, dtype in LANDING_FIELDS}
SOURCE_COLUMNS = RAW_COLUMNS[:SOURCE_FIELD_COUNT]

# Landing JSON as read: field names as delivered in the JSON text.
LANDING_JSON_SCHEMA = T.StructType(
    [T.StructField(key, dtype, True) for key, _, dtype in LANDING_FIELDS]
)

BATCH_COLUMN = "batch_no"

# Bronze: the 18 typed fields plus the integer batch number taken from the landing file name.
BRONZE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for _, name, dtype in LANDING_FIELDS]
    + [T.StructField(BATCH_COLUMN, T.LongType(), True)]
)

# Columns the cleaned layer does not keep.
DROPPED_COLUMNS = ["DeviceID", "IPAddress", "source", "ingested_at", "batch_id"]

NUMERIC_DEFAULTS = {
    "TransactionAmount": 0.0,
    "TransactionDuration": 0,
    "AccountBalance": 0.0,
    "CustomerAge": 0,
    "LoginAttempts": 0,
}
CATEGORICAL_COLUMNS = [
    "TransactionType",
    "Channel",
    "Location",
    "MerchantID",
    "CustomerOccupation",
]
UNKNOWN = "Unknown"

DOUBLE_MEASURES = ["TransactionAmount", "AccountBalance"]
INT_MEASURES = ["TransactionDuration", "CustomerAge", "LoginAttempts"]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("TransactionID", T.StringType()),
        T.StructField("AccountID", T.StringType()),
        T.StructField("TransactionAmount", T.DoubleType()),
        T.StructField("TransactionDate", T.TimestampType()),
        T.StructField("TransactionType", T.StringType()),
        T.StructField("TransactionDuration", T.IntegerType()),
        T.StructField("AccountBalance", T.DoubleType()),
        T.StructField("Channel", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("MerchantID", T.StringType()),
        T.StructField("CustomerAge", T.IntegerType()),
        T.StructField("CustomerOccupation", T.StringType()),
        T.StructField("LoginAttempts", T.IntegerType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

DIM_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.StringType()),
        T.StructField("AccountID", T.StringType()),
        T.StructField("CustomerAge", T.IntegerType()),
        T.StructField("CustomerOccupation", T.StringType()),
    ]
)
DIM_LOCATION_SCHEMA = T.StructType(
    [T.StructField("location_key", T.StringType()), T.StructField("Location", T.StringType())]
)
DIM_TRANSACTION_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_type_key", T.StringType()),
        T.StructField("TransactionType", T.StringType()),
    ]
)
DIM_JUNK_SCHEMA = T.StructType(
    [
        T.StructField("junk_key", T.StringType()),
        T.StructField("Channel", T.StringType()),
        T.StructField("MerchantID", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("TransactionID", T.StringType()),
        T.StructField("customer_key", T.StringType()),
        T.StructField("transaction_type_key", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("location_key", T.StringType()),
        T.StructField("junk_key", T.StringType()),
        T.StructField("TransactionAmount", T.DoubleType()),
        T.StructField("TransactionDuration", T.IntegerType()),
        T.StructField("AccountBalance", T.DoubleType()),
        T.StructField("LoginAttempts", T.IntegerType()),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
FACT_KEY = "TransactionID"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(BATCH_COLUMN, T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("consumed_at", T.TimestampType()),
    ]
)

SCHEDULED_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("logical_date", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Schemas of the stored tables, by table name, as read from a folder of Parquet tables.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "landing_lines": LINES_SCHEMA,
    "extract_lines": LINES_SCHEMA,
    "bronze_txn": BRONZE_SCHEMA,
    "wh_fact_transactions": FACT_SCHEMA,
    "wh_dim_customer": DIM_CUSTOMER_SCHEMA,
    "wh_dim_location": DIM_LOCATION_SCHEMA,
    "wh_dim_transaction_type": DIM_TRANSACTION_TYPE_SCHEMA,
    "wh_dim_junk": DIM_JUNK_SCHEMA,
    "consumed_batches": LEDGER_SCHEMA,
    "scheduled_runs": SCHEDULED_RUNS_SCHEMA,
}
