"""DuckDB SQL fragments shared by the query definitions."""

PAYMENT_COLUMNS = (
    "transaction_id, user_id, event_time, merchant_category, amount, location"
)
DELIVERY_COLUMNS = f"message_id, {PAYMENT_COLUMNS}"
MESSAGE_COLUMNS = (
    'transaction_id, user_id, "timestamp", merchant_category, amount, location'
)

HIGH_VALUE_TAG = "'HIGH_VALUE' AS fraud_type, 'amount > 5000' AS fraud_reason"
TRAVEL_TAG = (
    "'IMPOSSIBLE_TRAVEL' AS fraud_type, '2 countries within 10 minutes' AS fraud_reason"
)
IS_ON_TIME = "arrived_at <= event_time + INTERVAL 30 MINUTE"
IS_FIRST_ARRIVAL = "row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, message_id) = 1"
DECIMAL_AMOUNT = (
    "try_cast(try_cast(amount::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL(12, 2))"
)
EXCEEDS_MAX_LENGTH = "greatest(length(transaction_id), length(user_id), length(merchant_category), length(location), 0) > 255"

FIRST_DELIVERIES = f"(SELECT * FROM tx_history WHERE transaction_id IS NOT NULL QUALIFY {IS_FIRST_ARRIVAL})"
ON_TIME_HISTORY = f"(SELECT * FROM tx_history WHERE {IS_ON_TIME})"

LATEST_LABELS = """(
    SELECT transaction_id, is_fraud FROM fraud_labels WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC NULLS LAST, is_fraud DESC) = 1
)"""

LANDED_ROWS = """(
    SELECT 'valid_transactions' AS source, * FROM valid_transactions
    UNION ALL BY NAME
    SELECT 'fraud_transactions' AS source, * FROM fraud_transactions
)"""

VALID_COUNT = "count(*) FILTER (source = 'valid_transactions')"
FRAUD_COUNT = "count(*) FILTER (source = 'fraud_transactions')"
VALID_AMOUNT = "coalesce(sum(amount) FILTER (source = 'valid_transactions'), 0)::DOUBLE"
FRAUD_AMOUNT = "coalesce(sum(amount) FILTER (source = 'fraud_transactions'), 0)::DOUBLE"
TOTAL_AMOUNT = "coalesce(sum(amount), 0)::DOUBLE"
FRAUD_RATE = (
    f"CASE WHEN sum(amount) > 0 THEN {FRAUD_AMOUNT} / {TOTAL_AMOUNT} * 100 ELSE 0 END"
)
ROUTE_TOTAL_AGGREGATES = f"""
    {VALID_COUNT} AS valid_count, {VALID_AMOUNT} AS valid_amount,
    {FRAUD_COUNT} AS fraud_count, {FRAUD_AMOUNT} AS fraud_amount
"""
METRIC_AGGREGATES = f"""
    {VALID_COUNT} AS valid_count, {FRAUD_COUNT} AS fraud_count, count(source) AS total_count,
    {VALID_AMOUNT} AS valid_amount, {FRAUD_AMOUNT} AS fraud_amount, {TOTAL_AMOUNT} AS total_amount,
    CASE WHEN sum(amount) > 0 THEN {VALID_AMOUNT} / {TOTAL_AMOUNT} * 100 ELSE 0 END AS validation_rate,
    {FRAUD_RATE} AS fraud_rate
"""


def time_bucket(time_expr: str, interval: str = "6 HOUR") -> str:
    return f"time_bucket(INTERVAL {interval}, {time_expr}, 'UTC')"


def utc_day(time_expr: str) -> str:
    return f"timezone('UTC', {time_expr})::DATE"


def seconds_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


TRAVEL_WINDOW = time_bucket("event_time", "10 MINUTE")
IS_TUMBLING_HIT = f"(user_id IS NOT NULL AND count(DISTINCT location) OVER (PARTITION BY user_id, {TRAVEL_WINDOW}) > 1)"


def travel_pair_condition(minutes: str = "10") -> str:
    """Build the join condition for rows `a` and `b`: same user, different location, at most `minutes` apart."""
    gap_seconds = f"abs({seconds_between('a.event_time', 'b.event_time')})"
    return f"a.user_id = b.user_id AND a.location <> b.location AND {gap_seconds} <= 60 * {minutes}"


def parse_records(relation: str) -> str:
    """Build a subquery that parses each JSON payload into `raw`, `is_object`, the message fields and `event_time`."""
    string_fields = (
        "transaction_id",
        "user_id",
        "timestamp",
        "merchant_category",
        "location",
        "fraud_type",
        "fraud_reason",
    )
    return rf"""(
        WITH utf8 AS (SELECT *, try(decode(payload)) AS raw FROM {relation}),
        objects AS (
            SELECT *, CASE WHEN json_valid(raw) AND regexp_matches(raw, '^\s*\{{') THEN raw END AS doc FROM utf8
        ),
        fields AS (
            SELECT *, doc IS NOT NULL AS is_object,
                {", ".join(f'''(doc ->> '{name}') AS "{name}"''' for name in string_fields)},
                CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    OR (doc ->> 'amount') IN ('NaN', 'Infinity', '-Infinity')
                    THEN try_cast(doc ->> 'amount' AS DOUBLE) END AS amount
            FROM objects
        ),
        clocks AS (
            SELECT *, regexp_extract(
                "timestamp",
                '^(\d{{4}}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)'
                    || '(?:(:[0-5]\d)(?:(\.\d{{1,6}})\d*)?(Z|[+-]\d\d:\d\d)?)?)?$',
                ['day', 'minute', 'second', 'fraction', 'zone']) AS t
            FROM fields
        )
        SELECT * EXCLUDE (t), try_cast(
            t.day || ' ' || coalesce(nullif(t.minute, ''), '00:00') || coalesce(nullif(t.second, ''), ':00')
                || t.fraction || coalesce(nullif(t.zone, ''), 'Z') AS TIMESTAMPTZ) AS event_time
        FROM clocks
    )"""


DECODED_MESSAGES = (
    f"(SELECT * FROM {parse_records('tx_messages')} WHERE event_time IS NOT NULL)"
)


def validate_records(topic: str) -> str:
    """Build a subquery that parses an output topic and sets `reject_reason` on records that fail validation."""
    type_too_long = "length(fraud_type) > 100" if topic == "alert_messages" else "false"
    return f"""(
        SELECT *, CASE
            WHEN NOT is_object THEN 'bad_json'
            WHEN transaction_id IS NULL THEN 'null_transaction_id'
            WHEN amount IS NOT NULL AND {DECIMAL_AMOUNT} IS NULL THEN 'amount_out_of_range'
            WHEN {EXCEEDS_MAX_LENGTH} OR {type_too_long} THEN 'too_long' END AS reject_reason
        FROM {parse_records(topic)}
    )"""


def generate_periods(relation: str) -> str:
    """Build a subquery of six-hour windows (`window_start`, `window_end`) spanning a relation's `created_at` range."""
    return f"""(
        SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end FROM (
            SELECT unnest(generate_series({time_bucket("min(created_at)")}, max(created_at), INTERVAL 6 HOUR))
                AS window_start
            FROM {relation})
    )"""
