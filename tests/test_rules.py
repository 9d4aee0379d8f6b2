"""Boundary-condition tests for the fraud rules, using hand-written payments."""

import math

import pytest

from tests.builders import TICK, at_minute, delivery, create_df, write_tables
from tests.compare import assert_rows_equal, collect_column
from txrisk import Policy
from txrisk.operators import rules
from txrisk.operators.travel_pairs import find_travel_pairs
from txrisk.plans.rules import flag_high_value
from txrisk.schemas import HISTORY_SCHEMA


def ids(df) -> list:
    return collect_column(df, "transaction_id")


def test_amount_at_limit_is_valid_and_null_amount_is_neither_valid_nor_flagged(spark):
    amounts = {
        "limit": 5000.0,
        "above": 5000.001,
        "nan": math.nan,
        "refund": -9000.0,
        "none": None,
    }
    payments_df = create_df(
        spark,
        [delivery(tx_id, amount=amount) for tx_id, amount in amounts.items()],
        HISTORY_SCHEMA,
    )
    assert ids(rules.detect_high_value_alerts(payments_df)) == ["above", "nan"]
    assert ids(rules.filter_within_limit(payments_df)) == ["limit", "refund"]


def test_predicate_pushdown_does_not_skip_nan_amounts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tx_history=[delivery("small"), delivery("nan", amount=math.nan)]
    )
    assert ids(flag_high_value(spark, data_dir)) == ["nan"]


@pytest.mark.parametrize(
    ("payments", "by_window", "by_distance"),
    [
        pytest.param(
            [delivery("a", 9), delivery("b", 11, "Peru")],
            "",
            "ab",
            id="across a window's edge",
        ),
        pytest.param(
            [delivery("a", 0), delivery("b", 10, "Peru")],
            "",
            "ab",
            id="exactly the limit apart",
        ),
        pytest.param(
            [
                delivery("a", 0),
                delivery("b", 0, "Peru", event_time=at_minute(10) + TICK),
            ],
            "",
            "",
            id="just beyond",
        ),
        pytest.param(
            [delivery("a", 1), delivery("b", 2, ""), delivery("c", 3, None)],
            "abc",
            "ab",
            id="no country",
        ),
        pytest.param(
            [delivery("a", user_id=None), delivery("b", 1, "Peru", user_id=None)],
            "",
            "",
            id="no user",
        ),
    ],
)
def test_tumbling_window_and_pairwise_travel_rules(
    spark, payments, by_window, by_distance
):
    payments_df = create_df(spark, payments, HISTORY_SCHEMA)
    assert ids(rules.detect_travel_alerts(payments_df)) == list(by_window)
    assert ids(find_travel_pairs(payments_df)) == list(by_distance)


def test_nearest_travel_pair_ties_resolve_to_alphabetically_first_other_country(spark):
    payments = [
        delivery("a", 0, "A"),
        delivery("b", 0, "B"),
        delivery("c", 0, "C"),
        delivery("later", 2, "A"),
    ]
    pairs_df = find_travel_pairs(create_df(spark, payments, HISTORY_SCHEMA)).select(
        "transaction_id", "other_location", "gap_seconds"
    )
    assert_rows_equal(
        pairs_df,
        [("a", "B", 0.0), ("b", "A", 0.0), ("c", "A", 0.0), ("later", "B", 120.0)],
    )


def test_rules_use_policy_thresholds(spark):
    payments_df = create_df(
        spark,
        [delivery("a", 0, amount=100.0), delivery("b", 45, "Peru")],
        HISTORY_SCHEMA,
    )
    alerts_df = rules.detect_all_alerts(
        payments_df, Policy(amount_limit=99.5, travel_minutes=60)
    )
    travel_reason = "2 countries within 60 minutes"
    assert_rows_equal(
        alerts_df.select("transaction_id", "fraud_reason"),
        [("a", "amount > 99.5"), ("a", travel_reason), ("b", travel_reason)],
    )


def test_policy_rejects_zero_length_travel_window():
    with pytest.raises(ValueError):
        Policy(travel_minutes=0)
