"""Query tests on small hand-written inputs with manually computed expected results."""

import math
from decimal import Decimal

import pytest

from tests.builders import (
    TICK,
    at_minute,
    delivery,
    raw_record,
    record,
    landed_row,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_column, collect_dicts
from txrisk.plans.catalog import QUERIES


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_runs(*end_minutes: float) -> list[dict]:
    return [
        {"run_id": run_id, "window_end": at_minute(end), "attempt": 1}
        for run_id, end in enumerate(end_minutes)
    ]


def test_flagged_delivery_invalidates_its_transaction_but_not_other_null_ids(query):
    history = [
        *(delivery("clean", 0, amount=5000.0) for _ in range(2)),
        delivery("resent higher", 20),
        delivery("resent higher", 21, amount=math.nan),
        delivery("travelled", 40),
        delivery("evidence only", 49, "Peru", amount=None),
        delivery("next window", 50, "Peru"),
        delivery(None, 60, amount=6000.0),
        delivery(None, 61),
    ]
    valid_df = query("valid_strict", tx_history=history)
    assert collect_column(valid_df, "transaction_id") == [
        "clean",
        "clean",
        "next window",
        None,
    ]


def test_extract_filters_by_created_at_and_numbers_rows_by_event_time(query):
    valid_rows = [
        landed_row("undated", 40, event_time=None),
        landed_row("b", 50, event_time=at_minute(7)),
        landed_row("B", 60, event_time=at_minute(7)),
        landed_row(
            "paid first", event_time=at_minute(-9), created_at=at_minute(400) - TICK
        ),
        landed_row("too early", created_at=at_minute(40) - TICK),
        landed_row("too late", 400),
        landed_row("never landed", created_at=None),
    ]
    extract_df = query(
        "extract_window",
        valid_transactions=valid_rows,
        reconciliation_runs=make_runs(400, 100),
    )
    assert_rows_equal(
        extract_df.select("row_position", "transaction_id"),
        enumerate(["paid first", "B", "b", "undated"], 1),
    )


def test_quality_profile_counts_each_defect_per_window(query):
    messages = [
        raw_record("[1]"),
        record("bad time", timestamp="yesterday"),
        record(None, user_id=None, location=None, amount=None),
        record("a", amount=9999999999.995, user_id="x" * 256),
        record("a", 330, user_id="", arrived_at=at_minute(360)),
        record("b", 330, user_id="x" * 255, arrived_at=at_minute(360) + TICK),
    ]
    expected = [
        (at_minute(0), 4, 1, 1, 2, 1, 1, 1, 1, 1, 1, 0, 0),
        (at_minute(360), 2, 0, 0, 2, 0, 0, 0, 0, 0, 0, 1, 1),
    ]
    assert_rows_equal(query("quality_profile", tx_messages=messages), expected)


def test_fraud_is_aggregated_by_category_and_type(query):
    fraud_rows = [
        landed_row("a", amount="7", fraud_type="X"),
        landed_row("b", amount="-2", fraud_type="X", user_id="u1"),
        landed_row("c", amount=None, fraud_type="X", user_id=None),
        landed_row("d", amount=None, merchant_category=None),
    ]
    expected = [
        ("Fuel", "X", 3, 2, 5.0, 2.5, Decimal("7.00"), 0.75),
        (None, None, 1, 1, 0.0, None, None, 0.25),
    ]
    assert_rows_equal(
        query("fraud_by_merchant", fraud_transactions=fraud_rows), expected
    )


def test_reconciliation_detects_mismatches_despite_equal_totals(query):
    check_df = query(
        "reconcile_check",
        tx_history=[
            delivery("twice"),
            delivery("lost"),
            delivery("fine", 400, amount=2.675),
            delivery("fine", 900),
        ],
        valid_transactions=[
            landed_row("twice"),
            landed_row("fine", 800, "2.68"),
            landed_row("stray", created_at=None),
        ],
        fraud_transactions=[landed_row("twice", 500)],
    )
    expected = [
        (at_minute(0), 2, 1, 1, 1, 1, 0, 20.0, 20.0, False),
        (at_minute(360), 1, 1, 0, 0, 0, 0, 2.68, 2.68, True),
        (None, 0, 1, 0, 0, 0, 1, 0.0, 10.0, False),
    ]
    assert_rows_equal(check_df, expected)


def test_run_coverage_reports_overlaps_and_gaps_with_amounts(query):
    coverage_df = query(
        "run_coverage",
        reconciliation_runs=make_runs(360, 400, 800),
        valid_transactions=[
            landed_row("twice", 40, "1"),
            landed_row("once", 360, "2"),
            landed_row("never", 400, "4"),
        ],
        fraud_transactions=[
            landed_row("never", 439, "8"),
            landed_row("once", 440, "16"),
        ],
    )
    assert_rows_equal(
        coverage_df,
        [
            (at_minute(40), at_minute(360), 2, 1, 0, 1.0),
            (at_minute(400), at_minute(440), 0, 1, 1, 12.0),
        ],
    )


def test_velocity_features_use_strictly_earlier_events_with_inclusive_lookback(query):
    history = [
        delivery("a", 0, amount=1.005),
        delivery("b", 10, "Peru", amount=math.nan),
        delivery("tie", 10, "Peru", amount=2.0),
        delivery("next day", 1450, None),
        delivery("a", 1449, "India"),
    ]
    expected = [
        ("a", 0, 0, 0, 0.0, None, True),
        ("b", 1, 1, 1, 1.01, 600.0, True),
        ("tie", 1, 1, 1, 1.01, 600.0, True),
        ("next day", 0, 2, 1, 2.0, 86_400.0, False),
    ]
    assert_rows_equal(
        query("velocity_features", tx_history=history).drop("user_id", "event_time"),
        expected,
    )


def test_schema_drift_lists_fields_by_name_and_type(query):
    # Synthetic test payloads.
    payloads = [
        '{"amount": NaN, "card": {"amount": 1}}',
        '{"\\u0061mount": 2, "Amount": null}',
        '{"amount": "3"}',
        "{",
    ]
    drift_df = query(
        "message_schema_drift",
        tx_messages=[raw_record(payload, i) for i, payload in enumerate(payloads)],
    )
    expected = [
        ("amount", "number", 2, at_minute(0), at_minute(1), True),
        ("amount", "string", 1, at_minute(2), at_minute(2), False),
        ("Amount", "null", 1, at_minute(1), at_minute(1), False),
        ("card", "object", 1, at_minute(0), at_minute(0), False),
    ]
    assert_rows_equal(drift_df, expected)


def test_offset_gaps_are_detected_only_within_a_partition(query):
    partition_offsets = [(0, 5), (0, 6), (0, 10), (0, 6), (1, 8)]
    records = [
        {**raw_record(None, i), "topic_partition": p, "topic_offset": o}
        for i, (p, o) in enumerate(partition_offsets)
    ]
    assert_rows_equal(
        query("topic_offset_gaps", valid_messages=records),
        [("valid_messages", 0, 7, 9, 3, at_minute(1), at_minute(2))],
    )


def test_user_summary_upsert_counts_both_tables_idempotently(query):
    summary_df = query(
        "user_summary_upsert",
        valid_transactions=[
            landed_row("a", 0, "1"),
            landed_row("b", 900, "2"),
            landed_row("c", 5, "4", created_at=None),
        ],
        fraud_transactions=[
            landed_row("a", 450, "8"),
            landed_row("d", user_id=None),
            landed_row("e", 1, None, user_id=""),
        ],
    )
    assert_rows_equal(
        summary_df,
        [
            ("U1", 3, 7.0, 1, 8.0, at_minute(0), at_minute(900)),
            ("", 0, 0.0, 1, 0.0, at_minute(1), at_minute(1)),
        ],
    )


def test_stored_routes_are_validated_against_rules(query):
    history = [
        delivery(tx_id, amount=6000.0) for tx_id in ("right", "missed", "mistyped")
    ] + [delivery("unfounded")]
    fraud_types = {
        "right": "HIGH_VALUE",
        "mistyped": "high_value",
        "unfounded": "HIGH_VALUE",
        "unarchived": "HIGH_VALUE",
    }
    fraud_rows = [
        landed_row(tx_id, fraud_type=fraud_type)
        for tx_id, fraud_type in fraud_types.items()
    ]
    valid_rows = [landed_row("missed"), landed_row("right")]
    misrouted_df = query(
        "misrouted_transactions",
        tx_history=history,
        valid_transactions=valid_rows,
        fraud_transactions=fraud_rows,
    )
    expected = {
        "missed": "missed_alert",
        "mistyped": "other_type",
        "unfounded": "unfounded_alert",
    }
    assert_rows_equal(
        misrouted_df.select("transaction_id", "finding"), expected.items()
    )


def test_split_payments_are_flagged_only_when_total_exceeds_limit(query):
    charges = [
        (0, 2500.0),
        (30, 2500.01),
        (61, 2500.0),
        (62, 2500.0),
        (63, 6000.0),
        (64, -9.0),
    ]
    history = [
        delivery(f"t{minute}", minute, amount=amount) for minute, amount in charges
    ]
    other_category_charge = delivery("elsewhere", 61, merchant_category="Travel")
    split_payments_df = query(
        "split_payments", tx_history=[*history, other_category_charge]
    )
    assert_rows_equal(
        split_payments_df, [("U1", "Fuel", at_minute(0), at_minute(30), 2, 5000.01)]
    )


def test_only_visits_in_week_before_first_fraud_implicate_a_merchant(query):
    week_minutes = 7 * 1440
    visits = [
        ("U1", 1, at_minute(0)),
        ("U1", 1, at_minute(9)),
        ("U1", 2, at_minute(0) - TICK),
        ("U1", 3, at_minute(week_minutes)),
    ]
    visits += [
        ("U2", 2, at_minute(0)),
        ("U3", 2, at_minute(9999)),
        (None, 1, at_minute(0)),
        ("U2", None, at_minute(0)),
    ]
    merchants_df = query(
        "compromised_merchants",
        merchant_payments=[
            delivery(
                f"v{i}", user_id=user_id, merchant_id=merchant_id, event_time=event_time
            )
            for i, (user_id, merchant_id, event_time) in enumerate(visits)
        ],
        tx_history=[
            delivery("first", week_minutes),
            delivery("second", 2 * week_minutes),
            delivery("cleared", 5, user_id="U2"),
        ],
        fraud_labels=[
            *(
                {"transaction_id": tx_id, "is_fraud": True}
                for tx_id in ("first", "second", "cleared")
            ),
            {
                "transaction_id": "cleared",
                "is_fraud": False,
                "decided_at": at_minute(0),
            },
        ],
    )
    assert_rows_equal(merchants_df, [(1, 1, 1, 0.25, 4.0), (2, 3, 0, 0.75, 0.0)])


def test_refunds_are_applied_to_their_charge_in_order(query):
    refunds = {
        "early": {"minute": -1},
        "fine": {},
        "to another card": {"minute": 2, "user_id": "U2"},
        "by another shop": {"minute": 3, "merchant_id": 2},
        "too much": {"minute": 4, "merchant_id": None},
        "of a refund": {"refund_of": "fine"},
        "of nothing": {"refund_of": None},
    }
    defaults = {"amount": -30.0, "merchant_id": 1, "refund_of": "charge"}
    payments = [
        delivery(tx_id, **(defaults | overrides))
        for tx_id, overrides in refunds.items()
    ]
    audit_df = query(
        "refund_audit",
        merchant_payments=[delivery("charge", amount=100.0, merchant_id=1), *payments],
    )
    expected = [
        ("early", "before_charge", 0.0),
        ("to another card", "other_card", 0.0),
        ("by another shop", "other_merchant", 20.0),
        ("too much", "exceeds_charge", 30.0),
        ("of a refund", "no_such_charge", None),
        ("of nothing", "unlinked", None),
    ]
    assert_rows_equal(
        audit_df.select("transaction_id", "finding", "excess_amount"), expected
    )


def test_drift_compares_smoothed_proportions_over_union_of_bins(query):
    history = [delivery("t", amount=amount) for amount in (10.0, 20.0, math.inf)]
    messages = [record("t", 0, "Peru", amount=10), raw_record("{", 1440)]
    drift = {
        row.pop("feature"): row
        for row in collect_dicts(
            query("traffic_drift", tx_history=history, tx_messages=messages)
        )
    }

    def make_expected(unseen: int, *proportions: tuple[float, float]) -> dict:
        psi = pytest.approx(
            sum((p - q) * math.log(p / q) for p, q in proportions), abs=1e-12
        )
        return {
            "arrival_date": at_minute(0).date(),
            "messages": 1,
            "unseen": unseen,
            "stability_index": psi,
        }

    amount_drift = make_expected(0, (0.6, 1 / 3), (0.2, 1 / 3), (0.2, 1 / 3))
    location_drift = make_expected(1, (0.25, 0.875), (0.75, 0.125))
    assert drift == {
        "merchant_category": make_expected(0),
        "hour": make_expected(0),
        "location": location_drift,
        "amount": amount_drift,
    }
