"""Serialize and deserialize payments in the JSON wire format."""

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from txrisk.functions.clock import (
    format_fractional_seconds,
    parse_timestamp,
    format_utc,
)
from txrisk.functions.predicates import all_not_null
from txrisk.functions.text import decode_utf8
from txrisk.schemas import PAYMENT_FIELDS, RULE_FIELDS

# The only strings accepted as an amount, and the format of `event_time` in published messages.
NON_FINITE_AMOUNTS = ("NaN", "Infinity", "-Infinity")
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_SENTINEL_ID = secrets.token_hex(8)


def _optimizer_barrier(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that uses its result."""
    return explode(array(value))


def with_parsed_json(records: DataFrame, schema: str) -> DataFrame:
    """Parse `payload` into `message` using the struct or map type `schema`; null unless it is exactly one JSON object.

    `from_json` ignores content after the first value. To reject trailing content, the payload is wrapped in an
    array followed by a sentinel message, whose id no sender can guess. The sentinel must parse as the second element.
    """
    sentinel_json = json.dumps({"transaction_id": _SENTINEL_ID})
    json_array = concat(
        lit("["), decode_utf8(col("payload")), lit(f",{sentinel_json}]")
    )
    items = from_json(json_array, f"array<{schema}>", {"allowSingleQuotes": "false"})
    message = expr(
        f"if(string(get(_items, 1)['transaction_id']) = '{_SENTINEL_ID}', get(_items, 0), NULL)"
    )
    return records.withColumn("_items", _optimizer_barrier(items)).select(
        *records.columns, message.alias("message")
    )


def _amount(value: Column) -> Column:
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(
        is_number | value.cast("string").isin(*NON_FINITE_AMOUNTS),
        value.try_cast("double"),
    )


def parse_payloads(
    records: DataFrame, fields: Sequence[str] = PAYMENT_FIELDS
) -> DataFrame:
    """Parse each row's `payload`, adding `is_object`, the declared `fields` and `event_time`.

    Unparseable values become null and never fail the job. The amount is parsed as a variant, so that a type
    mismatch nulls only that field and a numeric string can be distinguished from a number.
    """
    fields_ddl = ", ".join(
        f"{name}: {'variant' if name == 'amount' else 'string'}" for name in fields
    )
    parsed = with_parsed_json(records, f"struct<{fields_ddl}>")
    values = {name: col(f"message.{name}") for name in fields}
    values["amount"] = _amount(values["amount"])
    return parsed.select(
        *records.columns,
        all_not_null("message").alias("is_object"),
        *(value.alias(name) for name, value in values.items()),
    ).withColumn("event_time", _optimizer_barrier(parse_timestamp(col("timestamp"))))


def decode_payments(
    records: DataFrame, fields: Sequence[str] = PAYMENT_FIELDS
) -> DataFrame:
    """Decode records into typed payments, keeping only JSON objects with a parseable timestamp."""
    return (
        parse_payloads(records, fields)
        .filter(all_not_null("event_time"))
        .drop("payload", "is_object")
    )


def decode_reject_reason() -> Column:
    """Return the reject reason for a `parse_payloads` row whose `event_time` is null."""
    return when(col("is_object"), "bad_timestamp").otherwise("bad_json")


def get_undecodable_records(records: DataFrame) -> DataFrame:
    """Return the records that `decode_payments` drops, with their raw payload and a `reject_reason`."""
    rejected = (
        parse_payloads(records)
        .filter(~all_not_null("event_time"))
        .withColumn("reject_reason", decode_reject_reason())
    )
    return rejected.select(
        "message_id", "arrived_at", "transaction_id", "reject_reason", "payload"
    )


def decode_raw_text(records: DataFrame) -> DataFrame:
    """Return each payload as unparsed text (null if it is not valid UTF-8) with its length in bytes."""
    return records.select(
        "message_id",
        decode_utf8(col("payload")).alias("json"),
        octet_length("payload").cast("long").alias("payload_bytes"),
    )


def with_wire_timestamp(payments: DataFrame) -> DataFrame:
    """Add the wire-format `timestamp` string to archived payments, which store only `event_time`."""
    timestamp = concat(
        format_utc("event_time"), format_fractional_seconds("event_time"), lit("+00:00")
    )
    return payments.withColumn("timestamp", timestamp)


def to_json_message(payments: DataFrame) -> Column:
    """Serialize each payment or alert as a JSON message, omitting null fields."""
    fields = [
        *PAYMENT_FIELDS,
        "event_time",
        *(name for name in RULE_FIELDS if name in payments.columns),
    ]
    options = {
        "timeZone": "UTC",
        "timestampFormat": EVENT_TIME_FORMAT,
        "ignoreNullFields": "true",
    }
    return to_json(struct(*fields), options)


def encode_payments(payments: DataFrame) -> DataFrame:
    """Encode payments as records to publish, preserving the source message's id and arrival time."""
    return payments.select(
        "message_id",
        "arrived_at",
        to_json_message(payments).cast("binary").alias("payload"),
    )
