"""Tests of iterative queries against the pure-Python reference implementations in `by_hand`."""

import random

import pytest

from tests import by_hand
from tests.builders import (
    TICK,
    at_minute,
    delivery,
    create_df,
    read_table_rows,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_column
from txrisk.functions.clock import MINUTE
from txrisk.operators.journeys import with_trip_id
from txrisk.plans.catalog import QUERIES
from txrisk.schemas import HISTORY_SCHEMA

_REFERENCE_IMPLEMENTATIONS = {
    "travel_decline_replay": lambda history, _: by_hand.declined_transactions(history),
    "fraud_rings": lambda history, _: by_hand.fraud_rings(history),
    "ring_distance_to_fraud": by_hand.ring_distances,
    "category_amount_limits": lambda history, _: by_hand.trimmed_limits(history),
    "excess_refunds": lambda history, _: by_hand.uncovered_refunds(history),
}


def check(spark, query_name: str, data_dir: str) -> list[tuple]:
    expected = _REFERENCE_IMPLEMENTATIONS[query_name](
        read_table_rows(data_dir, "tx_history"),
        read_table_rows(data_dir, "fraud_labels"),
    )
    assert_rows_equal(QUERIES[query_name](spark, data_dir), expected)
    return expected


@pytest.mark.parametrize("name", _REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_sample_tables(spark, sample_dir, name):
    assert check(spark, name, sample_dir)


@pytest.mark.parametrize("name", _REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_edge_case_tables_with_split_keys(
    spark, awkward_dir, as_if_large, name
):
    assert check(spark, name, awkward_dir)


def test_declined_payment_does_not_update_cardholder_location(spark, tmp_path):
    history = [
        delivery("home", 0, "UK"),
        delivery("too soon", 5, "Peru"),
        delivery("on the limit", 10, "Peru"),
        delivery("just after", location="Peru", event_time=at_minute(10) + TICK),
        delivery("back", 11, "UK"),
    ]
    declined = check(
        spark, "travel_decline_replay", write_tables(tmp_path, tx_history=history)
    )
    assert {row[0]: row[4] for row in declined} == {
        "too soon": "home",
        "on the limit": "home",
        "back": "just after",
    }


def test_declines_match_reference_on_long_overlapping_stays(
    spark, as_if_large, tmp_path
):
    rng = random.Random(2)
    history = [
        delivery(
            f"t{i}",
            rng.randrange(1500),
            rng.choice("AABC"),
            user_id=rng.choice(["U1", "U1", "U2"]),
        )
        for i in range(900)
    ]
    assert (
        len(
            check(
                spark,
                "travel_decline_replay",
                write_tables(tmp_path, tx_history=history),
            )
        )
        > 200
    )


def test_new_trip_starts_only_when_gap_exceeds_limit(spark):
    event_times = [
        at_minute(0),
        at_minute(10),
        at_minute(19),
        at_minute(29),
        at_minute(39) + TICK,
        at_minute(40),
        at_minute(900),
    ]
    payments_df = create_df(
        spark,
        [delivery("t", event_time=event_time) for event_time in event_times],
        HISTORY_SCHEMA,
    )
    trips_df = with_trip_id(
        payments_df.selectExpr("*", "unix_micros(event_time) AS at"), 10 * MINUTE
    )
    assert collect_column(trips_df.groupBy("trip").count(), "count") == [1, 2, 4]


def _make_user_chain(users: list[str]) -> list[dict]:
    """Build charges that link each user to the next through a shared amount."""
    return [
        delivery(f"{user}/{i}", user_id=user, amount=6000.0 + i)
        for i in range(len(users) - 1)
        for user in users[i : i + 2]
    ]


def test_long_shuffled_chain_forms_single_ring(spark, tmp_path):
    users = [f"U{i}" for i in random.Random(3).sample(range(200), 200)]
    rings = check(
        spark, "fraud_rings", write_tables(tmp_path, tx_history=_make_user_chain(users))
    )
    assert {row[1:] for row in rings} == {("U0", 200)}


def test_ring_distance_ties_resolve_to_smallest_confirmed_user_id(spark, tmp_path):
    fraud_rows = [
        delivery(f"{user} fraud {i}", user_id=user) for user in "ZA" for i in range(2)
    ]
    labels = [
        {"transaction_id": row["transaction_id"], "is_fraud": True}
        for row in fraud_rows
    ]
    data_dir = write_tables(
        tmp_path,
        tx_history=_make_user_chain(list("ZbcdmefgA")) + fraud_rows,
        fraud_labels=labels,
    )
    assert ("m", 4, "A") in check(spark, "ring_distance_to_fraud", data_dir)


def test_outlier_trimming_stops_when_remaining_amounts_are_equal(spark, tmp_path):
    amounts = [0.1] * 40 + [1e3, 1e30, 1e300]
    history = [delivery(f"t{i}", amount=amount) for i, amount in enumerate(amounts)]
    [limit_row] = check(
        spark, "category_amount_limits", write_tables(tmp_path, tx_history=history)
    )
    assert limit_row[1:4] == (43, 3, 40)


def test_uncovered_refund_does_not_carry_over_to_later_refunds(spark, tmp_path):
    amounts = [30.0, -100.0, 20.0, -20.0, -5.0]
    history = [
        delivery(f"t{minute}", minute, amount=amount)
        for minute, amount in enumerate(amounts)
    ]
    refunds = check(spark, "excess_refunds", write_tables(tmp_path, tx_history=history))
    assert {row[0]: row[-1] for row in refunds} == {"t1": 70.0, "t4": 5.0}
