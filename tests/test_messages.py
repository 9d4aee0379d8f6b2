"""Decoding and encoding. The payloads, the corrupted ones too, are made up for the tests."""

import json
import math
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from tests.builders import create_df, raw_record, record
from tests.compare import assert_rows_equal, collect_dicts
from txrisk.functions.money import to_money
from txrisk.operators.messages import parse_payloads
from txrisk.plans.messages import encode_route_messages
from txrisk.schemas import RECORD_SCHEMA


def assert_parsed(spark, column: str, cases: dict) -> None:
    records = [raw_record(payload) for payload in cases]
    parsed_df = parse_payloads(create_df(spark, records, RECORD_SCHEMA)).select(
        "payload", column
    )
    assert_rows_equal(
        parsed_df,
        [(row["payload"], value) for row, value in zip(records, cases.values())],
    )


def test_payload_must_be_single_complete_utf8_json_object(spark):
    valid = [
        "{}",
        ' \n{"a": [1, {}]}\r\n',
        '{"amount": NaN}',
        json.dumps({"memo": "m" * 30_000}),
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        '{"a": 1',
        "{},{}",
        "{} x",
        "{}]",
        b'{"a": "\xc3"}',
    ]
    trailing_content = ["{},null]", "{},null] and more", "{},7]"]
    assert_parsed(
        spark,
        "is_object",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid + trailing_content, False),
    )


def test_parses_valid_timestamps(spark):
    cases = {
        "2026-03-08": datetime(2026, 3, 8, tzinfo=UTC),
        "2026-03-08 02:30": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "2026-03-08T02:30:01": datetime(2026, 3, 8, 2, 30, 1, tzinfo=UTC),
        "2026-03-08T02:30:01.5Z": datetime(2026, 3, 8, 2, 30, 1, 500_000, UTC),
        "2026-03-08T02:30:01.999999999999Z": datetime(
            2026, 3, 8, 2, 30, 1, 999_999, UTC
        ),
        "2026-03-08T10:55:01+05:30": datetime(2026, 3, 8, 5, 25, 1, tzinfo=UTC),
        "2024-02-29 23:00:00-01:00": datetime(2024, 3, 1, tzinfo=UTC),
        "2026-03-08T00:00:00+23:00": datetime(2026, 3, 7, 1, tzinfo=UTC),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1, tzinfo=UTC),
        "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    assert_parsed(
        spark,
        "event_time",
        {json.dumps({"timestamp": text}): expected for text, expected in cases.items()},
    )


def test_invalid_timestamps_parse_to_null(spark):
    malformed = [
        None,
        "",
        "now",
        "2026",
        1772928000,
        "10:00:00",
        "T10:00:00",
        "08-03-2026",
    ]
    out_of_range = [
        "2026-02-30",
        "2026-13-01",
        "2026-03-08T24:00:00",
        "2026-03-08T10:60",
        "2026-03-08T23:59:60Z",
    ]
    assert_parsed(
        spark,
        "event_time",
        {json.dumps({"timestamp": value}): None for value in malformed + out_of_range},
    )


def test_amount_accepts_only_numbers_and_non_finite_literals(spark):
    numbers = {
        "7": 7.0,
        "-0.5": -0.5,
        "5e3": 5000.0,
        "0.1234567890123456789": 0.12345678901234568,
        "9" * 50: 1e50,
    }
    non_finite = {
        "NaN": math.nan,
        '"NaN"': math.nan,
        "Infinity": math.inf,
        '"-Infinity"': -math.inf,
    }
    invalid = dict.fromkeys(
        ['"12.5"', '"nan"', '"INF"', '""', "true", "null", "[1]", '{"usd": 1}']
    )
    cases = numbers | non_finite | invalid
    assert_parsed(
        spark,
        "amount",
        {f'{{"amount": {text}}}': amount for text, amount in cases.items()},
    )


def test_string_fields_are_not_normalized(spark):
    cases = {
        '{"user_id": " U1 "}': " U1 ",
        '{"user_id": ""}': "",
        '{"user_id": 42}': "42",
        '{"user\\u005fid": "\\u017d\\ud83d\\ude00"}': "Ž\U0001f600",
        '{"amount": "wrong type", "user_id": "U1"}': "U1",
        '{"User_id": "U1"}': None,
        '{"card": {"user_id": "U1"}}': None,
    }
    assert_parsed(spark, "user_id", cases)


def test_amounts_are_rounded_from_their_decimal_representation(spark):
    cases = {
        2.675: "2.68",
        1.005: "1.01",
        -0.005: "-0.01",
        9999999999.994: "9999999999.99",
        9999999999.995: None,
    }
    rounded = (
        spark.range(1).select(*(to_money(lit(amount)) for amount in cases)).first()
    )
    assert list(rounded) == [text and Decimal(text) for text in cases.values()]


def test_encoded_messages_round_trip_all_fields(spark, awkward_tables, awkward_dir):
    source_rows = {
        row["message_id"]: row
        for row in awkward_tables["tx_history"]
        if row["amount"] is not None
    }
    encoded_rows = collect_dicts(encode_route_messages(spark, awkward_dir))
    assert sorted(row["message_id"] for row in encoded_rows) == sorted(source_rows)

    for row in encoded_rows:
        source = source_rows[row["message_id"]]
        amount = source["amount"]
        is_alert = not source["amount"] <= 5000
        fields = {
            "transaction_id": source["transaction_id"],
            "user_id": source["user_id"],
            "timestamp": source["event_time"].isoformat(timespec="microseconds"),
            "merchant_category": source["merchant_category"],
            "amount": amount if math.isfinite(amount) else json.dumps(amount),
            "location": source["location"],
            "event_time": source["event_time"]
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z"),
            **(
                {"fraud_type": "HIGH_VALUE", "fraud_reason": "amount > 5000"}
                if is_alert
                else {}
            ),
        }
        expected = {name: value for name, value in fields.items() if value is not None}
        assert list(json.loads(row["value"]).items()) == list(expected.items())
        assert row["route"] == ("alert" if is_alert else "valid")
        assert row["field_names"] == ",".join(expected)
        assert (row["timestamp_text"], row["event_time_text"]) == (
            fields["timestamp"],
            fields["event_time"],
        )
        assert (repr(row["amount"]), row["location"]) == (
            repr(amount),
            source["location"],
        )
