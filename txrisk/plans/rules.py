"""Batch queries that apply the fraud rules to the transaction archive."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import journeys, rules, travel_pairs
from txrisk.operators import travel_windows as windows
from txrisk.plans import sql_parts as sql
from txrisk.sources.tables import read_table

FLAG_HIGH_VALUE_SQL = f"""
SELECT {sql.DELIVERY_COLUMNS}, {sql.HIGH_VALUE_TAG} FROM tx_history WHERE amount > 5000 OR isnan(amount)
"""


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every delivery whose amount is strictly above the limit or NaN, without deduplicating."""
    return rules.detect_high_value_alerts(
        read_table(spark, data_dir, "tx_history")
    ).drop("arrived_at")


VALID_BY_AMOUNT_SQL = f"SELECT {sql.DELIVERY_COLUMNS} FROM tx_history WHERE amount <= 5000 AND NOT isnan(amount)"


def valid_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries within the amount limit, matching the detector's routing.

    Refunds, duplicates and impossible-travel hits are all included. A delivery with a null amount is neither
    valid nor high-value.
    """
    return rules.filter_within_limit(read_table(spark, data_dir, "tx_history")).drop(
        "arrived_at"
    )


TRAVEL_WINDOWS_SQL = f"""
SELECT user_id, {sql.TRAVEL_WINDOW} AS window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(DISTINCT location) AS distinct_locations, count(*) AS row_count
FROM tx_history WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING distinct_locations > 1
"""


def travel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute tumbling windows in which a user paid in multiple countries, with exact counts."""
    return windows.find_travel_windows(read_table(spark, data_dir, "tx_history"))


def travel_windows_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same windows as `travel_windows`, using an approximate country count to save one shuffle."""
    return windows.find_travel_windows(
        read_table(spark, data_dir, "tx_history"), exact=False
    )


FLAG_TRAVEL_TUMBLING_SQL = f"SELECT {sql.DELIVERY_COLUMNS}, {sql.TRAVEL_TAG} FROM tx_history QUALIFY {sql.IS_TUMBLING_HIT}"


def flag_travel_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every delivery in a tumbling window with multiple countries, including late arrivals.

    Payments at 10:09 and 10:11 fall into different windows; `flag_travel_pairwise` detects those.
    """
    return rules.detect_travel_alerts(
        read_table(spark, data_dir, "tx_history").drop("arrived_at")
    )


FLAG_TRAVEL_PAIRWISE_SQL = f"""
SELECT a.* EXCLUDE (arrived_at), b.location AS other_location,
    abs({sql.seconds_between("a.event_time", "b.event_time")}) AS gap_seconds
FROM tx_history a JOIN tx_history b ON {sql.travel_pair_condition()}
QUALIFY row_number() OVER (PARTITION BY a.message_id ORDER BY gap_seconds, other_location) = 1
"""


def flag_travel_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose user also paid in another country at most ten minutes before or after.

    Returns one row per flagged delivery, with the country and time gap of the nearest conflicting payment.
    """
    return travel_pairs.find_travel_pairs(
        read_table(spark, data_dir, "tx_history").drop("arrived_at")
    )


UNION_ALERTS_SQL = f"""
SELECT alert.* FROM ({FLAG_HIGH_VALUE_SQL} UNION ALL ({FLAG_TRAVEL_TUMBLING_SQL})) alert
JOIN (SELECT message_id, arrived_at FROM tx_history) USING (message_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id, fraud_type ORDER BY arrived_at, message_id) = 1
"""


def union_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the alerts from both rules over the archive, deduplicated by transaction and fraud type.

    Keeps the first delivery that violates each rule. Unlike the detector, this includes late rows.
    """
    return rules.detect_all_alerts(read_table(spark, data_dir, "tx_history")).drop(
        "arrived_at"
    )


VALID_STRICT_SQL = f"""
WITH flagged AS ({FLAG_HIGH_VALUE_SQL} UNION ALL ({FLAG_TRAVEL_TUMBLING_SQL}))
SELECT * FROM ({VALID_BY_AMOUNT_SQL}) ANTI JOIN flagged a USING (message_id) ANTI JOIN flagged b USING (transaction_id)
"""


def valid_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries within the amount limit whose transaction has no alert on any delivery.

    Use this instead of `valid_by_amount` when valid and flagged transactions must be disjoint.
    """
    return rules.filter_unflagged(
        read_table(spark, data_dir, "tx_history").drop("arrived_at")
    )


LATE_TRAVEL_REPAIR_SQL = f"""
SELECT *, if({sql.IS_ON_TIME}, 'late_evidence', 'late_row') AS cause
FROM (SELECT * FROM tx_history QUALIFY {sql.IS_TUMBLING_HIT})
ANTI JOIN (SELECT * FROM {sql.ON_TIME_HISTORY} QUALIFY {sql.IS_TUMBLING_HIT}) USING (message_id)
"""


def late_travel_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel hits that only appear when late deliveries are included, to backfill streaming alerts.

    `cause` indicates whether the row itself or the conflicting delivery arrived late.
    """
    return windows.find_late_travel_hits(read_table(spark, data_dir, "tx_history"))


TRAVEL_SPELLING_ALERTS_SQL = f"""
SELECT user_id, {sql.TRAVEL_WINDOW} AS window_start, count(DISTINCT location) AS raw_locations,
    count(DISTINCT nullif(nfc_normalize(lower(trim(location, ' '))), '')) AS clean_locations, count(*) AS row_count
FROM tx_history WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING raw_locations > 1 AND clean_locations < 2
"""


def travel_spelling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel windows that are false positives caused by spelling variants of one country name.

    The comparison ignores case, leading and trailing spaces, and Unicode normalisation form, but not accents.
    """
    return windows.find_spelling_variant_windows(
        read_table(spark, data_dir, "tx_history")
    )


def travel_decline_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that would be declined if the travel rule blocked instead of alerting.

    Each payment is compared with the user's last accepted payment, which the result identifies. Declined
    payments do not update the user's location, so fraud abroad does not block legitimate payments at home.
    """
    return journeys.find_declined_payments(read_table(spark, data_dir, "tx_history"))
