"""Pure Python reference implementations of the queries that SQL cannot express, written for clarity over speed."""

import itertools
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.builders import to_epoch_micros


def round_to_cents(amount: float | None) -> Decimal | None:
    if amount is None or not abs(amount) < 1e11:
        return None
    rounded = Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**10 else None


def first_deliveries(history: list[dict], *required_columns: str) -> list[dict]:
    first_by_id = {}
    for row in sorted(history, key=lambda row: (row["arrived_at"], row["message_id"])):
        first_by_id.setdefault(row["transaction_id"], row)
    return [
        row
        for row in first_by_id.values()
        if all(row[name] is not None for name in ("transaction_id", *required_columns))
    ]


def resolve_labels(labels: list[dict]) -> dict[str, bool]:
    def recency_key(label: dict) -> tuple:
        return (
            to_epoch_micros(label["decided_at"]) if label["decided_at"] else -math.inf,
            label["is_fraud"],
        )

    decided_labels = sorted(
        (label for label in labels if label["is_fraud"] is not None), key=recency_key
    )
    return {label["transaction_id"]: label["is_fraud"] for label in decided_labels}


def declined_transactions(history: list[dict]) -> list[tuple]:
    payments = first_deliveries(history, "user_id", "location")
    last_accepted, result = {}, []
    for row in sorted(payments, key=lambda row: (row["event_time"], row["message_id"])):
        previous = last_accepted.get(row["user_id"], row)
        if previous["location"] != row["location"] and row["event_time"] - previous[
            "event_time"
        ] <= timedelta(minutes=10):
            declined_values = (
                row[name]
                for name in ("transaction_id", "user_id", "event_time", "location")
            )
            result.append(
                (*declined_values, previous["transaction_id"], previous["location"])
            )
        else:
            last_accepted[row["user_id"]] = row
    return result


def links(history: list[dict]) -> dict[str, set[str]]:
    users_by_charge = defaultdict(set)
    for row in first_deliveries(
        history, "user_id", "merchant_category", "location", "amount"
    ):
        if 5000 < row["amount"] < math.inf:
            window = to_epoch_micros(row["event_time"]) // 600_000_000
            users_by_charge[
                row["amount"], row["merchant_category"], row["location"], window
            ].add(row["user_id"])
    neighbours = defaultdict(set)
    for users in users_by_charge.values():
        for user, other in itertools.permutations(users, 2):
            neighbours[user].add(other)
    return neighbours


def _hop_distances(user: str, neighbours: dict[str, set[str]]) -> dict[str, int]:
    hops, queue = {user: 0}, [user]
    for current in queue:
        for neighbour in neighbours[current] - hops.keys():
            hops[neighbour] = hops[current] + 1
            queue.append(neighbour)
    return hops


def fraud_rings(history: list[dict]) -> list[tuple]:
    neighbours = links(history)
    reachable_by_user = {user: _hop_distances(user, neighbours) for user in neighbours}
    return [
        (user, min(members), len(members))
        for user, members in reachable_by_user.items()
    ]


def ring_distances(history: list[dict], labels: list[dict]) -> list[tuple]:
    is_fraud = resolve_labels(labels)
    neighbours = links(history)
    result = []
    fraud_counts = Counter(
        row["user_id"]
        for row in first_deliveries(history)
        if is_fraud.get(row["transaction_id"])
    )
    for user in neighbours:
        confirmed_distances = [
            (hops, other)
            for other, hops in _hop_distances(user, neighbours).items()
            if fraud_counts[other] >= 2
        ]
        result.append((user, *min(confirmed_distances, default=(None, None))))
    return result


def trimmed_limits(history: list[dict]) -> list[tuple]:
    log_amounts, result = defaultdict(list), []
    for row in first_deliveries(history, "merchant_category", "amount"):
        if 0 < row["amount"] < math.inf:
            log_amounts[row["merchant_category"]].append(math.log(row["amount"]))
    for category, values in log_amounts.items():
        initial_count = len(values)
        for trim_rounds in itertools.count():
            mean, max_deviation = statistics.mean(values), 3 * statistics.pstdev(values)
            inliers = [value for value in values if abs(value - mean) <= max_deviation]
            if inliers == values:
                break
            values = inliers
        if initial_count >= 20:
            result.append(
                (
                    category,
                    initial_count,
                    trim_rounds,
                    len(values),
                    math.exp(mean),
                    math.exp(mean + max_deviation),
                )
            )
    return result


def uncovered_refunds(history: list[dict]) -> list[tuple]:
    transactions = [
        row
        for row in first_deliveries(history, "user_id", "merchant_category")
        if round_to_cents(row["amount"])
    ]
    balances, result = defaultdict(Decimal), []
    for row in sorted(
        transactions,
        key=lambda row: (row["event_time"], row["amount"] < 0, row["transaction_id"]),
    ):
        account = (row["user_id"], row["merchant_category"])
        amount = round_to_cents(row["amount"])
        balances[account] += amount
        if balances[account] < 0:
            uncovered_amount = float(-balances.pop(account))
            result.append(
                (
                    row["transaction_id"],
                    *account,
                    row["event_time"],
                    float(amount),
                    uncovered_amount,
                )
            )
    return result


def area_under_curve(scored_rows: list[dict]) -> float:
    positive_scores, negative_scores = (
        [row["score"] for row in scored_rows if row["is_fraud"] is label]
        for label in (True, False)
    )
    return statistics.fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
