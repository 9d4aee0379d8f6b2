"""Queries that each run one streaming job over stored tables and return its output."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import casework
from txrisk.operators.messages import decode_payments
from txrisk.operators.reconcile import union_landed_tables
from txrisk.plans import sql_parts as sql
from txrisk.schemas import LONG_TYPE, TIMESTAMP_TYPE, schema
from txrisk.sinks.batches import BatchFolders
from txrisk.sources.replay import estimate_batch_count
from txrisk.sources.tables import read_table, replay_table, stream_table, table_path
from txrisk.storage import new_scratch_path
from txrisk.streaming import live_tables, monitors, recalls, users
from txrisk.streaming.monitors import run_once
from txrisk.streaming.run import StreamRun, await_jobs

STREAM_TRAVEL_WINDOWS_SQL = f"""
SELECT user_id, {sql.TRAVEL_WINDOW} AS window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(DISTINCT location) AS distinct_locations, count(*) AS row_count
FROM {sql.ON_TIME_HISTORY} WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING distinct_locations > 1
"""


def stream_travel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and emit each tumbling window with multiple countries once it closes.

    A window closes 30 minutes after its end. Deliveries that arrive more than 30 minutes late are dropped.
    """
    return run_once(
        monitors.travel_windows,
        replay_table(spark, data_dir, "tx_history", end_mark=True),
    )


STREAM_VELOCITY_WINDOWS_SQL = f"""
SELECT user_id, {sql.time_bucket("event_time", "5 MINUTE")} - to_minutes(earlier) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end, count(DISTINCT transaction_id) AS transactions,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (SELECT *, unnest([0, 5]) AS earlier FROM {sql.ON_TIME_HISTORY})
WHERE user_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY 1, 2 HAVING transactions >= 5
"""


def stream_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and emit windows with five or more transactions by one user, a sign of card testing.

    Uses ten-minute windows that slide every five minutes. Retries of a transaction count once.
    """
    return run_once(
        monitors.bursts, replay_table(spark, data_dir, "tx_history", end_mark=True)
    )


STREAM_TRAVEL_PAIRWISE_SQL = f"""
SELECT {sql.DELIVERY_COLUMNS} FROM {sql.ON_TIME_HISTORY} a SEMI JOIN {sql.ON_TIME_HISTORY} b ON {sql.travel_pair_condition()}
"""


def stream_travel_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and flag both payments of an impossible-travel pair in the micro-batch that completes it.

    Applies the same rule as `flag_travel_pairwise`, but excludes late deliveries.
    """
    return run_once(monitors.pair_alerts, replay_table(spark, data_dir, "tx_history"))


STREAM_VALID_STRICT_SQL = f"""
SELECT {sql.DELIVERY_COLUMNS} FROM {sql.ON_TIME_HISTORY} a ANTI JOIN {sql.ON_TIME_HISTORY} b ON {sql.travel_pair_condition()}
WHERE amount <= 5000 AND NOT isnan(amount)
"""


def stream_valid_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and emit a valid payment only once no conflicting payment can still arrive on time.

    This adds 40 minutes of latency, but emitted payments never have to be recalled.
    """
    return run_once(
        monitors.strict_release,
        replay_table(spark, data_dir, "tx_history", end_mark=True),
    )


STREAM_DEDUPE_SQL = """
SELECT * FROM tx_history WINDOW w AS (PARTITION BY transaction_id ORDER BY arrived_at, message_id)
QUALIFY transaction_id IS NULL OR coalesce(arrived_at > lag(arrived_at) OVER w + INTERVAL 30 MINUTE, true)
"""


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and drop deliveries whose transaction ID was seen in the previous 30 minutes.

    The time limit keeps the state small, but a duplicate that arrives after a longer gap is emitted again.
    """
    return run_once(monitors.retry_filter, replay_table(spark, data_dir, "tx_history"))


STREAM_ROUTE_OVERLAP_SQL = f"""
SELECT a.message_id, transaction_id, a.fraud_type, a.arrived_at AS alert_arrived_at,
    min(v.arrived_at) AS first_valid_arrived_at, count(DISTINCT v.message_id) AS match_count
FROM {sql.parse_records("alert_messages")} a JOIN {sql.parse_records("valid_messages")} v USING (transaction_id)
WHERE abs({sql.seconds_between("a.arrived_at", "v.arrived_at")}) <= 3600 GROUP BY ALL
"""


def stream_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both output topics and return the alerts whose transaction was also routed as valid within an hour.

    Downstream consumers that acted on the valid message must be notified.
    """
    scratch_dir = new_scratch_path(spark, "recalls")
    recall_sink = BatchFolders(spark, f"{scratch_dir}/recalls", recalls.RECALL_SCHEMA)
    topics = ("alert_messages", "valid_messages")
    # Use the same batch count for both topics so they advance together and neither is buffered in state for long.
    num_batches = estimate_batch_count(
        spark, *(table_path(data_dir, topic) for topic in topics)
    )
    alert_replay, valid_replay = (
        replay_table(spark, data_dir, topic, num_batches, end_mark=True)
        for topic in topics
    )
    await_jobs(
        recalls.start_recalls(
            alert_replay,
            valid_replay,
            recall_sink,
            StreamRun(f"{scratch_dir}/checkpoint"),
        )
    )
    return recall_sink.read()


STREAM_RUNNING_TOTALS_SQL = f"""
SELECT {sql.time_bucket("event_time")} AS window_start, merchant_category, {sql.ROUTE_TOTAL_AGGREGATES}, {sql.FRAUD_RATE} AS fraud_rate
FROM {sql.LANDED_ROWS} GROUP BY 1, 2
"""


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both landed tables into a table of running totals per six-hour event-time window and merchant category.

    Late rows are never dropped; they update the window that contains their event time.
    """
    valid_df, fraud_df = (
        stream_table(spark, data_dir, name)
        for name in ("valid_transactions", "fraud_transactions")
    )
    totals_df = live_tables.compute_category_totals(
        union_landed_tables(valid_df, fraud_df)
    )
    return run_once(monitors.kept_current, totals_df, live_tables.TOTALS_KEY)


STREAM_USER_LAST_SEEN_SQL = f"""
SELECT user_id, event_time AS last_event_time, location AS last_location, transaction_id AS last_transaction_id,
    count(*) OVER (PARTITION BY user_id) AS messages
FROM {sql.DECODED_MESSAGES} WHERE user_id IS NOT NULL AND location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, message_id DESC) = 1
"""


def stream_user_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment topic into a table of each user's latest payment time and location.

    Payments are ordered by event time, so a late message does not overwrite a more recent payment.
    """
    return run_once(
        monitors.last_seen,
        decode_payments(stream_table(spark, data_dir, "tx_messages")),
    )


STREAM_WATCHLIST_HITS_SQL = f"""
SELECT message_id, transaction_id, user_id, event_time, amount, stored_alerts, last_alert_at
FROM {sql.DECODED_MESSAGES} JOIN (
    SELECT user_id, count(*) AS stored_alerts, max(created_at) AS last_alert_at
    FROM fraud_transactions GROUP BY 1 HAVING stored_alerts >= 3
) USING (user_id)
"""


def stream_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment topic and return the payments of users with three or more stored alerts.

    The watchlist is built once at job startup and is not refreshed.
    """
    scratch_dir = new_scratch_path(spark, "watchlist")
    payments_df = decode_payments(stream_table(spark, data_dir, "tx_messages")).select(
        "message_id", "transaction_id", "user_id", "event_time", "amount"
    )
    watchlist_df = casework.build_watchlist(
        read_table(spark, data_dir, "fraud_transactions")
    )
    hits_sink = BatchFolders(
        spark,
        f"{scratch_dir}/hits",
        schema(
            payments_df.schema, stored_alerts=LONG_TYPE, last_alert_at=TIMESTAMP_TYPE
        ),
    )
    await_jobs(
        users.start_watchlist_hits(
            payments_df, watchlist_df, hits_sink, StreamRun(f"{scratch_dir}/checkpoint")
        )
    )
    return hits_sink.read()


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and find heavy-hitter users with a sketch of 2,000 counters.

    Returns every user with at least 0.4% of the rows and none below 0.3%. These hot keys cause skew in other jobs.
    """
    return run_once(monitors.heavy_users, stream_table(spark, data_dir, "tx_history"))
