"""Message-level queries: decoding, encoding and topic data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from txrisk.operators import deliveries, drift, messages, quality, rules
from txrisk.plans import sql_parts as sql
from txrisk.schemas import DECODED_SCHEMA
from txrisk.sources.tables import read_table
from txrisk.storage import write_and_reload

DECODE_TRANSACTIONS_SQL = (
    f"SELECT message_id, {sql.MESSAGE_COLUMNS}, event_time FROM {sql.DECODED_MESSAGES}"
)


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payment topic's JSON into typed columns, deriving `event_time` from `timestamp`.

    A message only has to be a JSON object with a parseable timestamp. Other missing or invalid fields become
    null, and duplicates are kept. See `decode_rejects` for the rejected messages.
    """
    return messages.decode_payments(read_table(spark, data_dir, "tx_messages")).select(
        "message_id", *DECODED_SCHEMA.names
    )


DECODE_REJECTS_SQL = f"""
SELECT message_id, arrived_at, transaction_id, if(is_object, 'bad_timestamp', 'bad_json') AS reject_reason
FROM {sql.parse_records("tx_messages")} WHERE event_time IS NULL
"""


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable messages with their raw payloads, so that they can be fixed and replayed.

    `reject_reason` is 'bad_json' or 'bad_timestamp'.
    """
    rejected = messages.get_undecodable_records(
        read_table(spark, data_dir, "tx_messages")
    )
    return write_and_reload(rejected, "quarantine").drop("payload")


def encode_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the history table as alert and valid messages, routed by amount, then write and parse them back.

    Used to backfill the output topics. `timestamp` keeps microsecond precision, `event_time` is truncated to
    milliseconds, and null fields are omitted.
    """
    payments = messages.with_wire_timestamp(read_table(spark, data_dir, "tx_history"))
    alerts = rules.detect_high_value_alerts(payments).withColumn("route", lit("alert"))
    valid = rules.filter_within_limit(payments).withColumn("route", lit("valid"))
    routed = alerts.unionByName(valid, allowMissingColumns=True)
    encoded = routed.select(
        "message_id", "route", messages.to_json_message(routed).alias("value")
    )

    parsed_value = from_json(
        "value", "timestamp string, event_time string, amount double, location string"
    )
    return (
        write_and_reload(encoded, "routes", divided_by="route")
        .withColumn("read", parsed_value)
        .selectExpr(
            "message_id",
            "route",
            "value",
            "array_join(json_object_keys(value), ',') AS field_names",
            "read.timestamp AS timestamp_text",
            "read.event_time AS event_time_text",
            "read.amount",
            "read.location",
        )
    )


QUALITY_PROFILE_SQL = f"""
WITH checked AS (
    SELECT *, event_time IS NOT NULL AS ok,
        row_number() OVER (PARTITION BY transaction_id, event_time IS NULL ORDER BY arrived_at, message_id) AS nth
    FROM {sql.parse_records("tx_messages")}
)
SELECT {sql.time_bucket("arrived_at")} AS window_start,
    count(*) AS messages,
    count(*) FILTER (NOT is_object) AS bad_json,
    count(*) FILTER (is_object AND NOT ok) AS bad_timestamp,
    count(*) FILTER (ok) AS decoded,
    count(*) FILTER (ok AND transaction_id IS NULL) AS null_transaction_id,
    count(*) FILTER (ok AND user_id IS NULL) AS null_user_id,
    count(*) FILTER (ok AND location IS NULL) AS null_location,
    count(*) FILTER (ok AND amount IS NULL) AS null_amount,
    count(*) FILTER (ok AND amount IS NOT NULL AND {sql.DECIMAL_AMOUNT} IS NULL) AS amount_out_of_range,
    count(*) FILTER (ok AND {sql.EXCEEDS_MAX_LENGTH}) AS too_long,
    count(*) FILTER (ok AND transaction_id IS NOT NULL AND nth > 1) AS repeated,
    count(*) FILTER (NOT {sql.IS_ON_TIME}) AS late
FROM checked GROUP BY 1
"""


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues on the payment topic by type and six-hour arrival window, to spot a faulty producer.

    Each message is exactly one of `bad_json`, `bad_timestamp` or `decoded`. The remaining counts cover decoded
    messages and can overlap.
    """
    return quality.count_defects(read_table(spark, data_dir, "tx_messages"))


MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
    SELECT arrived_at, field.key AS field_name, CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(field.type) END AS json_type
    FROM {sql.parse_records("tx_messages")} message, json_each(message.doc) field
)
SELECT field_name, json_type, count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    (field_name = 'amount' AND json_type IN ('number', 'null'))
    OR (field_name IN ('transaction_id', 'user_id', 'timestamp', 'merchant_category', 'location')
        AND json_type IN ('string', 'null')) AS declared
FROM fields GROUP BY field_name, json_type
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level field names and JSON types on the payment topic to detect schema drift.

    Rows where `declared` is false are fields that decoding silently drops or coerces; `first_seen` shows when
    the drift began.
    """
    return quality.profile_json_fields(read_table(spark, data_dir, "tx_messages"))


_TOPICS = ("tx_messages", "alert_messages", "valid_messages")

TOPIC_OFFSET_GAPS_SQL = f"""
WITH offsets AS (
    SELECT source, topic_partition, topic_offset, min(arrived_at) AS arrived_at
    FROM ({" UNION ALL ".join(f"SELECT '{topic}' AS source, * FROM {topic}" for topic in _TOPICS)})
    GROUP BY ALL
)
SELECT source, topic_partition, lag(topic_offset) OVER w + 1 AS first_missing, topic_offset - 1 AS last_missing,
    topic_offset - first_missing AS missing_count, lag(arrived_at) OVER w AS before_at, arrived_at AS after_at
FROM offsets WINDOW w AS (PARTITION BY source, topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges in each partition of the three topics.

    The jobs skip lost records without failing, so this is the only place where data loss is visible.
    """
    return quality.find_offset_gaps(
        {topic: read_table(spark, data_dir, topic) for topic in _TOPICS}
    )


DEDUPE_TRANSACTIONS_SQL = f"""
SELECT {sql.PAYMENT_COLUMNS}, message_id, arrived_at, last_arrived_at, deliveries, versions
FROM {sql.FIRST_DELIVERIES} JOIN (
    SELECT transaction_id, max(arrived_at) AS last_arrived_at, count(*) AS deliveries,
        count(DISTINCT (user_id, event_time, merchant_category, amount, location)) AS versions
    FROM tx_history GROUP BY 1
) USING (transaction_id)
"""


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history table to each transaction's first delivery, with delivery and version counts.

    More than one version means that a producer reused the transaction ID for different content.
    """
    return deliveries.summarize_deliveries(read_table(spark, data_dir, "tx_history"))


LATENESS_PROFILE_SQL = """
WITH ordered AS (
    SELECT *, max(event_time) OVER (
        ORDER BY arrived_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM tx_history
)
SELECT allowance_minutes, count(message_id) AS total_rows,
    count(*) FILTER (newest > event_time + to_minutes(allowance_minutes)) AS lagging_rows,
    count(*) FILTER (arrived_at > event_time + to_minutes(allowance_minutes)) AS delayed_rows,
    lagging_rows / greatest(total_rows, 1) AS lagging_share
FROM (SELECT unnest([0, 1, 5, 10, 30, 60, 360, 1440]) AS allowance_minutes) LEFT JOIN ordered ON true
GROUP BY 1
"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that would be dropped at each of several allowed-lateness thresholds.

    A higher threshold detects more impossible travel but increases streaming state; use these counts to tune it.
    """
    return quality.count_late_by_threshold(read_table(spark, data_dir, "tx_history"))


TRAFFIC_DRIFT_SQL = f"""
WITH ranked AS (
    SELECT amount, count(*) OVER (ORDER BY amount) AS reached, count(*) OVER () AS total
    FROM tx_history WHERE isfinite(amount)
),
deciles AS (
    SELECT coalesce(list(cut), []) AS cuts
    FROM (SELECT min(amount) AS cut FROM ranked JOIN range(1, 10) ON 10 * reached >= range * total GROUP BY range)
),
binned AS (
    SELECT day, unnest(['merchant_category', 'location', 'hour', 'amount']) AS feature,
        unnest([merchant_category, location, hour(timezone('UTC', event_time))::VARCHAR,
            CASE WHEN isfinite(amount) THEN len([cut FOR cut IN cuts IF cut < amount])::VARCHAR
                WHEN amount IS NOT NULL THEN 'not finite' END]) AS bin
    FROM (FROM tx_history UNION ALL BY NAME SELECT {sql.utc_day("arrived_at")} AS day, * FROM {sql.DECODED_MESSAGES}), deciles
),
counted AS (
    SELECT arrival_date, feature, count(day) AS today, count(*) - count(day) AS archived
    FROM (SELECT DISTINCT day AS arrival_date FROM binned) JOIN binned ON coalesce(day, arrival_date) = arrival_date
    GROUP BY arrival_date, feature, bin
),
shares AS (
    SELECT *, (today + 0.5) / sum(today + 0.5) OVER w AS p, (archived + 0.5) / sum(archived + 0.5) OVER w AS q
    FROM counted WINDOW w AS (PARTITION BY arrival_date, feature)
)
SELECT arrival_date, feature, sum(today)::BIGINT AS messages, sum(if(archived = 0, today, 0))::BIGINT AS unseen,
    sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY ALL
"""


def traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of the topic's category, country, hour and amount distributions from the history table.

    `stability_index` is the population stability index (PSI): below 0.1 usually means no drift, and above 0.25
    warrants retuning limits and retraining models. Amounts are binned by historical deciles; `unseen` counts
    values that never occur in the history table.
    """
    payments = messages.decode_payments(read_table(spark, data_dir, "tx_messages"))
    return drift.compute_daily_drift(
        read_table(spark, data_dir, "tx_history"), payments
    )
