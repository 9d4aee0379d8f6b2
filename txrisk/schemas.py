"""Explicit schemas for topics and tables. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING_TYPE = StringType()
TIMESTAMP_TYPE = TimestampType()
LONG_TYPE = LongType()
BOOLEAN_TYPE = BooleanType()
MONEY_TYPE = DecimalType(12, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Payment message fields, in serialization order.
PAYMENT_FIELDS = (
    "transaction_id",
    "user_id",
    "timestamp",
    "merchant_category",
    "amount",
    "location",
)
RULE_FIELDS = ("fraud_type", "fraud_reason")
ALERT_FIELDS = (*PAYMENT_FIELDS, *RULE_FIELDS)

ARRIVAL_ORDER = ("arrived_at", "message_id")

RECORD_SCHEMA = schema(
    message_id=LONG_TYPE,
    topic_partition=IntegerType(),
    topic_offset=LONG_TYPE,
    arrived_at=TIMESTAMP_TYPE,
    payload=BinaryType(),
)


def _payment_schema(amount_type: DataType) -> StructType:
    return schema(
        transaction_id=STRING_TYPE,
        user_id=STRING_TYPE,
        event_time=TIMESTAMP_TYPE,
        merchant_category=STRING_TYPE,
        amount=amount_type,
        location=STRING_TYPE,
    )


DECODED_SCHEMA = schema(
    **{
        name: DoubleType() if name == "amount" else STRING_TYPE
        for name in PAYMENT_FIELDS
    },
    event_time=TIMESTAMP_TYPE
)
STORED_PAYMENT_SCHEMA = _payment_schema(MONEY_TYPE)
DELIVERY_SCHEMA = schema(schema(message_id=LONG_TYPE), _payment_schema(DoubleType()))
HISTORY_SCHEMA = schema(DELIVERY_SCHEMA, arrived_at=TIMESTAMP_TYPE)
MERCHANT_PAYMENTS_SCHEMA = schema(
    HISTORY_SCHEMA, merchant_id=LONG_TYPE, refund_of=STRING_TYPE
)
VALID_TABLE_SCHEMA = schema(
    STORED_PAYMENT_SCHEMA, raw_json=STRING_TYPE, created_at=TIMESTAMP_TYPE
)
FRAUD_TABLE_SCHEMA = schema(
    STORED_PAYMENT_SCHEMA,
    fraud_type=STRING_TYPE,
    fraud_reason=STRING_TYPE,
    raw_json=STRING_TYPE,
    created_at=TIMESTAMP_TYPE,
)
EXTRACT_SCHEMA = schema(STORED_PAYMENT_SCHEMA, created_at=TIMESTAMP_TYPE)
REJECTS_SCHEMA = schema(
    message_id=LONG_TYPE,
    arrived_at=TIMESTAMP_TYPE,
    transaction_id=STRING_TYPE,
    reject_reason=STRING_TYPE,
    payload=BinaryType(),
    created_at=TIMESTAMP_TYPE,
)
LABELS_SCHEMA = schema(
    transaction_id=STRING_TYPE, is_fraud=BOOLEAN_TYPE, decided_at=TIMESTAMP_TYPE
)
RUNS_SCHEMA = schema(
    run_id=LONG_TYPE,
    window_end=TIMESTAMP_TYPE,
    scheduled_for=TIMESTAMP_TYPE,
    attempt=IntegerType(),
)
