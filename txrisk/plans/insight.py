"""Reporting queries on fraud and spending."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import fraud_reports, journeys, sketches, velocity
from txrisk.operators.reconcile import union_landed_tables
from txrisk.plans import sql_parts as sql
from txrisk.sources.tables import read_landed, read_table
from txrisk.storage import write_and_reload

FRAUD_BY_MERCHANT_SQL = f"""
SELECT merchant_category, fraud_type, count(*) AS alerts, count(DISTINCT user_id) AS users,
    {sql.TOTAL_AMOUNT} AS total_amount, avg(amount) AS mean_amount, max(amount) AS max_amount,
    alerts / (SELECT count(*) FROM fraud_transactions) AS alert_share
FROM fraud_transactions GROUP BY 1, 2
"""


def fraud_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fraud table's alerts, cardholders and amounts by merchant category and fraud type."""
    return fraud_reports.summarize_by_merchant_category(
        read_table(spark, data_dir, "fraud_transactions")
    )


FRAUD_RATE_ROLLUP_SQL = f"""
SELECT ['category_location', 'category', 'location', 'all'][1 + grouping(merchant_category, location)] AS grouped_by,
    merchant_category, location, count(*) AS transactions, {sql.FRAUD_COUNT} AS fraud_count,
    {sql.TOTAL_AMOUNT} AS total_amount, {sql.FRAUD_AMOUNT} AS fraud_amount, {sql.FRAUD_RATE} AS fraud_rate
FROM (SELECT * FROM {sql.LANDED_ROWS} QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source) = 1)
GROUP BY CUBE (merchant_category, location) HAVING count(*) > 0
"""


def fraud_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by amount over a cube of merchant category and country.

    A transaction in both tables counts once, as fraud. `grouped_by` identifies the grouping set, which
    distinguishes subtotal nulls from missing values.
    """
    return fraud_reports.compute_fraud_rate_rollup(*read_landed(spark, data_dir))


FRAUD_TREND_SQL = f"""
WITH counts AS (
    SELECT c.merchant_category, window_start, count(transaction_id) AS alerts, {sql.TOTAL_AMOUNT} AS amount
    FROM (SELECT DISTINCT merchant_category FROM fraud_transactions WHERE created_at IS NOT NULL) c
    JOIN {sql.generate_periods("fraud_transactions")} ON true
    LEFT JOIN fraud_transactions f
        ON f.merchant_category IS NOT DISTINCT FROM c.merchant_category AND {sql.time_bucket("created_at")} = window_start
    GROUP BY 1, 2
)
SELECT *, lag(alerts, 4) OVER w AS alerts_day_before,
    avg(alerts) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline,
    coalesce(alerts >= 5 AND alerts > 3 * baseline, false) AS spike
FROM counts WINDOW w AS (PARTITION BY merchant_category ORDER BY window_start)
"""


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per merchant category and six-hour window, with the prior day's count and a two-day baseline.

    `spike` is true if a window has at least five alerts and more than three times the baseline.
    """
    return fraud_reports.compute_alert_trend(
        read_table(spark, data_dir, "fraud_transactions")
    )


TOP_ALERTED_USERS_SQL = f"""
SELECT {sql.utc_day("created_at")} AS landing_date,
    row_number() OVER (PARTITION BY landing_date ORDER BY coalesce(sum(amount), 0) DESC, user_id)::INT AS user_rank,
    user_id, count(*) AS alerts, count(DISTINCT fraud_type) AS fraud_types, {sql.TOTAL_AMOUNT} AS amount
FROM fraud_transactions WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY landing_date, user_id QUALIFY user_rank <= 10
"""


def top_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cardholders by blocked amount for each landing date, breaking ties by user ID."""
    return fraud_reports.rank_top_users(
        read_table(spark, data_dir, "fraud_transactions")
    )


TRAVEL_CORRIDORS_SQL = f"""
WITH steps AS (
    SELECT user_id, lag(location) OVER w AS from_location, location AS to_location,
        {sql.seconds_between("lag(event_time) OVER w", "event_time")} AS gap
    FROM {sql.FIRST_DELIVERIES} WHERE user_id IS NOT NULL AND location IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, message_id)
)
SELECT from_location, to_location, count(*) AS hops, count(*) FILTER (gap <= 600) AS impossible_hops,
    count(DISTINCT user_id) FILTER (gap <= 600) AS impossible_users, min(gap) AS min_gap_seconds
FROM steps WHERE from_location <> to_location GROUP BY 1, 2
"""


def travel_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cardholder hops per origin and destination country, in total and within the impossible-travel threshold.

    A corridor in which most hops are impossible indicates where stolen cards are used.
    """
    return journeys.summarize_corridors(read_table(spark, data_dir, "tx_history"))


VELOCITY_FEATURES_SQL = f"""
WITH payments AS (SELECT *, {sql.DECIMAL_AMOUNT} AS cents FROM {sql.FIRST_DELIVERIES} WHERE user_id IS NOT NULL),
pasts AS (
    SELECT a.transaction_id, a.user_id, a.event_time, a.location, b.location AS past_location, b.cents,
        {sql.seconds_between("b.event_time", "a.event_time")} AS age
    FROM payments a LEFT JOIN payments b ON a.user_id = b.user_id AND b.event_time < a.event_time
)
SELECT transaction_id, user_id, event_time,
    count(*) FILTER (age <= 600) AS count_10m,
    count(*) FILTER (age <= 86400) AS count_24h,
    count(DISTINCT past_location) FILTER (age <= 86400) AS locations_24h,
    coalesce(sum(cents) FILTER (age <= 86400), 0)::DOUBLE AS amount_24h,
    min(age) AS seconds_since_previous,
    location IS NOT NULL AND count(*) FILTER (past_location = location) = 0 AS new_location
FROM pasts GROUP BY transaction_id, user_id, event_time, location
"""


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-transaction velocity features: the card's 10-minute count and 24-hour count, countries and spend.

    Only strictly earlier payments are included, so the features do not leak future data into a rule or model.
    """
    return velocity.compute_velocity_features(read_table(spark, data_dir, "tx_history"))


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a sketch per table and six-hour window; estimate distinct cardholders per window, per day and overall.

    Distinct counts are not additive, but sketches are mergeable, so longer periods need no rescan of the tables.
    """
    user_sketches = write_and_reload(
        sketches.build_user_sketches(
            union_landed_tables(*read_landed(spark, data_dir))
        ),
        "user-sketches",
    )
    return sketches.estimate_distinct_users(user_sketches)


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of finite amounts per merchant category.

    Together with `above_limit`, they show where the global amount limit is too strict or too lenient.
    """
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, "tx_history"))
