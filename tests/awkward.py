"""Generate small tables with many edge cases. All data, including the corrupt payloads, is synthetic.

Keys are skewed: one cardholder accounts for a third of the payments and one transaction id is heavily duplicated.
Timestamps fall on whole minutes plus or minus a microsecond, to produce ties and hit every boundary exactly.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.builders import TICK, at_minute
from tests.by_hand import round_to_cents
from txrisk.sources.replay import BATCH_BYTES_CONF_KEY

# Force the large-input code paths on these small tables: key splitting, shuffle joins and multiple batches.
LARGE_INPUT_CONF = {
    BATCH_BYTES_CONF_KEY: "14000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# The last two values sort in opposite order by code point and by UTF-16 code unit.
_EDGE_CASE_TEXTS = [None, "", " ", "x" * 255, "x" * 256, "\U0001f600" * 255, "～"]
_EDGE_CASE_USERS = ["u2", "U2 ", "Zoë", "Zoë", *_EDGE_CASE_TEXTS]
_EDGE_CASE_IDS = ["T1", "t1 ", *_EDGE_CASE_TEXTS]
_COUNTRIES = ["UK", "India", "Türkiye", "Peru"]
_EDGE_CASE_COUNTRIES = ["uk", " UK ", "Türkiye", "Turkiye", *_EDGE_CASE_TEXTS]
_EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.005,
    2.675,
    1e10,
    -1e10,
    9999999999.995,
    9999999999.99,
]
_AMOUNTS_NEAR_LIMITS = [
    500.0,
    4999.999,
    5000.0,
    5000.001,
    7000.0,
    7000.0,
    7000.0,
    12000.0,
    12000.5,
]
_DELAYS = [timedelta(minutes=minutes) for minutes in (-600, -9, 29, 30, 60, 400)] + [
    timedelta(minutes=30) + TICK
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"12",
    b'{"transaction_id": "t1", "user',
    b'{"user_id": "\xff"}',
    b"{} {}",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    1772928000,
    "10:00:00",
    "2026-02-30T10:00:00Z",
    "08/03/2026",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives: list, alternative_rate: float = 0.15):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def moment(self) -> datetime:
        peak_hour = self.choice([0, 0, 0, 5.5, 24, 25, 24 * 9])
        return (
            at_minute(60 * peak_hour + self.randrange(60))
            + self.mostly(0, [-1, 1]) * TICK
        )

    def delivery(self, message_id: int, ids: int) -> dict:
        user = self.mostly(self.randrange(2, 30), [1], 0.4)
        amount = self.mostly(
            round(self.lognormvariate(4, 1), 2), _AMOUNTS_NEAR_LIMITS, 0.25
        )
        event_time = self.moment()
        return {
            "message_id": message_id,
            "transaction_id": self.mostly(
                self.mostly(f"t{self.randrange(ids)}", ["t1"]), _EDGE_CASE_IDS, 0.05
            ),
            "user_id": self.mostly(f"U{user}", _EDGE_CASE_USERS),
            "event_time": event_time,
            "merchant_category": self.mostly(
                self.choice(["Fuel", "Fuel", "fuel", "Travel"]), _EDGE_CASE_TEXTS, 0.1
            ),
            "amount": self.mostly(amount, _EDGE_CASE_AMOUNTS, 0.1),
            "location": self.mostly(
                _COUNTRIES[user % 3],
                _COUNTRIES + _EDGE_CASE_COUNTRIES,
                0.08 if user == 1 else 0.3,
            ),
            "arrived_at": event_time + self.mostly(timedelta(0), _DELAYS, 0.25),
        }

    def merchant_payment(self, message_id: int) -> dict:
        charge_id = self.delivery(message_id, 900)["transaction_id"]
        refund = {
            "amount": -self.choice([0.004, 1.0, 30.0, 500.0]),
            "refund_of": charge_id,
        }
        merchant_id = self.mostly(self.mostly(1, range(12), 0.4), [None])
        return {
            **self.delivery(message_id, 900),
            "merchant_id": merchant_id,
            **self.mostly({}, [refund], 0.3),
        }

    def message(self, payment: dict, **tags) -> dict:
        event_time = payment["event_time"]
        timestamp_variants = [
            event_time.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
            event_time.replace(tzinfo=None).isoformat(" "),
            f"{event_time:%Y-%m-%dT%H:%M}",
            f"{event_time:%Y-%m-%dT%H:%M:%S.%f}999Z",
        ]
        fields = {
            name: payment[name]
            for name in ("transaction_id", "user_id", "merchant_category", "location")
        }
        fields["timestamp"] = self.mostly(
            self.mostly(event_time.isoformat(), timestamp_variants),
            _INVALID_TIMESTAMPS,
            0.05,
        )
        fields["amount"] = self.mostly(
            payment["amount"],
            ["12.5", "NaN", "-Infinity", True, [1], {"usd": 1}, 7],
            0.05,
        )
        extra_fields = self.mostly(
            {},
            [
                {"Amount": 9000},
                {"card": {"amount": 9000}},
                {"transaction_id": 17},
                {"": None},
            ],
        )
        return {**fields, **tags, **extra_fields}

    def alert_tags(self) -> dict:
        fraud_type = self.mostly(
            self.choice(["HIGH_VALUE", "IMPOSSIBLE_TRAVEL"]),
            [None, "", "high_value", "y" * 101],
        )
        return {
            "fraud_type": fraud_type,
            "fraud_reason": self.choice([None, "made up"]),
        }


def _generate_topic_records(
    rng: _RandomDataGenerator,
    num_records: int,
    ids: int,
    alerts: bool = False,
    redelivered: int = 0,
) -> list[dict]:
    records, offsets = [], [5, 100, 0]
    for message_id in rng.sample(range(num_records), num_records):
        payment = rng.delivery(message_id, ids)
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.mostly(1, [2, 9], 0.05)
        message = rng.message(payment, **(rng.alert_tags() if alerts else {}))
        message_json = json.dumps(
            message, ensure_ascii=rng.random() < 0.5, indent=rng.mostly(None, [1])
        )
        records.append(
            {
                "message_id": message_id,
                "topic_partition": partition,
                "topic_offset": offsets[partition],
                "arrived_at": payment["arrived_at"],
                "payload": rng.mostly(
                    message_json.encode(),
                    [*_MALFORMED_PAYLOADS, f"[{message_json}]".encode()],
                    0.05,
                ),
            }
        )
    return records + rng.choices(records, k=redelivered)


def _generate_landed_rows(
    rng: _RandomDataGenerator, payments: list[dict]
) -> list[dict]:
    rows_by_id = {}
    for payment in payments:
        truncated_fields = {
            name: value[:255]
            for name, value in payment.items()
            if isinstance(value, str)
        }
        tags = {name: value and value[:100] for name, value in rng.alert_tags().items()}
        rows_by_id[truncated_fields.get("transaction_id")] = {
            **payment,
            **truncated_fields,
            **tags,
            "event_time": rng.mostly(payment["event_time"], [None], 0.05),
            "amount": round_to_cents(payment["amount"]),
            "raw_json": rng.mostly(
                json.dumps(rng.message(payment)), [None, "[]", "{"], 0.05
            ),
            "created_at": rng.mostly(payment["arrived_at"], [None], 0.05),
        }
    return [
        row for transaction_id, row in rows_by_id.items() if transaction_id is not None
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all standard tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    history = [rng.delivery(message_id, ids=2000) for message_id in range(1000)]
    orphan_payments = [
        {**rng.delivery(message_id, ids=1), "transaction_id": f"stray{message_id}"}
        for message_id in range(20)
    ]
    window_ends = [
        at_minute(30),
        at_minute(360),
        at_minute(360),
        at_minute(360) + TICK,
        at_minute(365),
        at_minute(1200),
        at_minute(1470),
        at_minute(1800),
        at_minute(13_000),
    ]
    return {
        "tx_messages": _generate_topic_records(rng, 600, ids=600),
        "alert_messages": _generate_topic_records(
            rng, 250, ids=150, alerts=True, redelivered=30
        ),
        "valid_messages": _generate_topic_records(rng, 300, ids=150, redelivered=30),
        "tx_history": history,
        "valid_transactions": _generate_landed_rows(
            rng, rng.sample(history + orphan_payments, 600)
        ),
        "fraud_transactions": _generate_landed_rows(
            rng, rng.sample(history + orphan_payments, 200)
        ),
        "fraud_labels": [
            {
                "transaction_id": payment["transaction_id"],
                "is_fraud": rng.choice([True, False, False, False, False, False, None]),
                "decided_at": rng.choice([None, at_minute(0), at_minute(1)]),
            }
            for payment in rng.choices(history + orphan_payments, k=400)
        ],
        "reconciliation_runs": [
            {"run_id": run_id, "window_end": window_end, "attempt": 1}
            for run_id, window_end in enumerate(window_ends)
        ],
        "merchant_payments": [
            rng.merchant_payment(message_id) for message_id in range(600)
        ],
    }
