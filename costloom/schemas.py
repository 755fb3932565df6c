"""Explicit schemas for the billing tables. No job infers a schema from JSON."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
QUANTITY = DecimalType(18, 4)
RATE = DecimalType(12, 8)
COST = DecimalType(18, 6)
TOTAL_QUANTITY = DecimalType(28, 4)
TOTAL_COST = DecimalType(28, 6)
REPORTED_COST = DecimalType(24, 2)

TAG_COLUMNS = ("team", "env", "app")
AMOUNT_COLUMNS = ("usage_qty", "cost_usd")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _derive_schema(
    base: StructType, without: str | None = None, **extra_columns: DataType
) -> StructType:
    return _build_schema(
        **{field.name: field.dataType for field in base if field.name != without},
        **extra_columns
    )


LINE_ITEMS = _build_schema(
    usage_date=DateType(),
    account_id=TEXT,
    cloud_vendor=TEXT,
    service=TEXT,
    region=TEXT,
    resource_id=TEXT,
    usage_type=TEXT,
    usage_qty=QUANTITY,
    unit=TEXT,
    cost_usd=COST,
    currency=TEXT,
    team=TEXT,
    env=TEXT,
    app=TEXT,
)
USAGE_LINES = _derive_schema(LINE_ITEMS, without="cost_usd")
COST_LINES = _derive_schema(LINE_ITEMS, filename=TEXT, ingest_ts=TimestampNTZType())
FACT = _derive_schema(LINE_ITEMS, without="resource_id", filename=TEXT)

# Top-level keys of a JSON cost record, in export order.
RECORD_KEYS = (*(name for name in LINE_ITEMS.names if name not in TAG_COLUMNS), "tags")

EXPORT_FILES = _build_schema(
    filename=TEXT, modified_ts=TimestampNTZType(), multiline=BooleanType(), body=TEXT
)
STAGE_OBJECTS = _build_schema(
    filename=TEXT, modified_ts=TimestampNTZType(), content=BinaryType()
)
FILENAMES = _build_schema(filename=TEXT)
LOADED_FILES = _derive_schema(FILENAMES, raw_rows=LongType())
RECORDLESS_FILES = _derive_schema(
    FILENAMES, size_bytes=LongType(), modified_ts=TimestampNTZType(), fault=TEXT
)
RAW = _build_schema(
    ingest_ts=TimestampNTZType(), filename=TEXT, file_row=LongType(), raw_json=TEXT
)
RAW_LINEAGE = _derive_schema(RAW, without="raw_json")
STATE = _build_schema(state_key=TEXT, state_value=TEXT)
RATE_CARD = _build_schema(
    usage_type=TEXT, cloud_vendor=TEXT, valid_from=DateType(), rate_usd=RATE
)
CAUSE_NOTES = _build_schema(
    note_id=LongType(),
    usage_date=DateType(),
    account_id=TEXT,
    note_text=TEXT,
    cause=TEXT,
)
WATCHED_SPEND = _build_schema(
    usage_date=DateType(), account_id=TEXT, service=TEXT, cost_usd=COST
)
ANOMALY_MARKS = _build_schema(usage_date=DateType(), account_id=TEXT, kind=TEXT)
