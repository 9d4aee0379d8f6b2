"""Queries that support fraud investigations."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import casework, merchants, patterns, rings
from txrisk.operators.reconcile import cast_amounts_to_double
from txrisk.plans import sql_parts as sql
from txrisk.sources.tables import read_landed, read_table

ALERT_CASES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM fraud_transactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS case_number FROM marked)
SELECT user_id, min(event_time) AS opened_at, max(event_time) AS closed_at, count(*) AS alerts,
    count(DISTINCT location) AS locations, count(DISTINCT fraud_type) AS fraud_types, {sql.TOTAL_AMOUNT} AS amount
FROM numbered GROUP BY user_id, case_number
"""


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cardholder's alerts into cases, so that each incident is investigated once.

    A gap of more than 30 minutes starts a new case.
    """
    return casework.group_alerts_into_cases(
        read_table(spark, data_dir, "fraud_transactions")
    )


ALERT_CONTEXT_SQL = f"""
SELECT a.transaction_id, a.user_id, a.event_time, a.location,
    b.transaction_id AS previous_transaction_id, b.location AS previous_location, b.amount AS previous_amount,
    {sql.seconds_between("b.event_time", "a.event_time")} AS gap_seconds
FROM fraud_transactions a
LEFT JOIN (SELECT * FROM valid_transactions ANTI JOIN fraud_transactions USING (transaction_id)) b
    ON a.user_id = b.user_id AND b.event_time < a.event_time
QUALIFY row_number() OVER (PARTITION BY a.transaction_id ORDER BY b.event_time DESC, b.transaction_id DESC) = 1
"""


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each alert to the cardholder's latest earlier payment that never raised an alert.

    This shows an investigator where the cardholder probably was. Unmatched alerts are kept, with nulls.
    """
    return casework.with_last_clean_payment(*read_landed(spark, data_dir))


AMOUNT_OUTLIERS_SQL = """
WITH centred AS (
    SELECT transaction_id, user_id, amount, (amount * 100)::BIGINT AS cents, median(cents) OVER w AS centre
    FROM valid_transactions WHERE user_id IS NOT NULL AND amount > 0
    WINDOW w AS (PARTITION BY user_id) QUALIFY count(*) OVER w >= 5
),
measured AS (SELECT *, median(abs(cents - centre)) OVER (PARTITION BY user_id) AS spread FROM centred)
SELECT transaction_id, user_id, amount, centre / 100 AS median_amount, spread / 100 AS median_deviation
FROM measured WHERE spread > 0 AND cents - centre > 10 * spread
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid payments more than ten median absolute deviations (MAD) above their cardholder's median.

    The fixed amount limit misses these. Cardholders with fewer than five charges or a MAD of zero are skipped.
    """
    return casework.find_amount_outliers(
        read_table(spark, data_dir, "valid_transactions")
    )


_SPENDING_SQL = f"""(
    SELECT *, {sql.DECIMAL_AMOUNT} AS cents FROM {sql.FIRST_DELIVERIES}
    WHERE user_id IS NOT NULL AND merchant_category IS NOT NULL
)"""

SPLIT_PAYMENTS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM {_SPENDING_SQL} WHERE amount <= 5000 AND cents > 0
    WINDOW w AS (PARTITION BY user_id, merchant_category ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id, merchant_category ORDER BY event_time) AS run FROM marked
)
SELECT user_id, merchant_category, min(event_time) AS opened_at, max(event_time) AS closed_at,
    count(*) AS payments, sum(cents)::DOUBLE AS amount
FROM numbered GROUP BY user_id, merchant_category, run HAVING payments > 1 AND sum(cents) > 5000
"""


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that appear to be split into several charges to stay within the amount limit.

    Each row is a session of charges on one card in one merchant category, with gaps of at most 30 minutes,
    whose total exceeds the limit.
    """
    return cast_amounts_to_double(
        patterns.find_split_purchases(read_table(spark, data_dir, "tx_history"))
    )


def excess_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds that exceed the card's prior spend in the same merchant category.

    No detection rule checks negative amounts. Charges that predate the history table are unknown, so
    `uncovered_amount` is overstated for its earliest days.
    """
    return cast_amounts_to_double(
        patterns.find_uncovered_refunds(read_table(spark, data_dir, "tx_history"))
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty valid transactions per landing date and merchant category to review for missed fraud.

    The stratified sample is deterministic. Multiply findings by `weight` to extrapolate to the whole table.
    """
    return casework.sample_for_review(read_table(spark, data_dir, "valid_transactions"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards that were charged the same high amount in the same category, country and window.

    Such charges suggest a single actor using many stolen cards. Each ring is a connected component of linked
    cards, identified by its smallest user ID.
    """
    return rings.find_fraud_rings(
        rings.find_shared_charges(read_table(spark, data_dir, "tx_history"))
    )


def ring_distance_to_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each ring member to the nearest cardholder with two or more confirmed frauds.

    Investigate members with the lowest `hops` first. `hops` is null in rings without such a cardholder.
    """
    history = read_table(spark, data_dir, "tx_history")
    labels = read_table(spark, data_dir, "fraud_labels")
    return rings.compute_hop_distances(
        rings.find_shared_charges(history),
        rings.get_confirmed_fraud_users(history, labels),
    )


COMPROMISED_MERCHANTS_SQL = f"""
WITH defrauded AS (
    SELECT user_id, min(event_time) AS defrauded_at
    FROM {sql.FIRST_DELIVERIES} JOIN {sql.LATEST_LABELS} USING (transaction_id) WHERE is_fraud GROUP BY 1
),
visited AS (
    SELECT merchant_id, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (defrauded_at <= event_time + INTERVAL 168 HOUR) AS defrauded_users
    FROM (SELECT * FROM merchant_payments WHERE transaction_id IS NOT NULL QUALIFY {sql.IS_FIRST_ARRIVAL})
    LEFT JOIN defrauded USING (user_id)
    WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND coalesce(event_time < defrauded_at, true) GROUP BY 1
)
SELECT *, users * (sum(defrauded_users) OVER () / sum(users) OVER ()) AS expected_users,
    defrauded_users / nullif(expected_users, 0) AS lift
FROM visited
"""


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's actual and expected cardholders who paid in the week before their first confirmed fraud.

    A `lift` well above 1 across many `users` suggests a point of compromise, such as card skimming.
    """
    history, labels = (
        read_table(spark, data_dir, name) for name in ("tx_history", "fraud_labels")
    )
    payments = read_table(spark, data_dir, "merchant_payments")
    return merchants.find_points_of_compromise(
        payments, merchants.get_first_fraud_times(history, labels)
    )


REFUND_AUDIT_SQL = f"""
WITH transactions AS (
    SELECT * REPLACE ({sql.DECIMAL_AMOUNT} AS amount) FROM merchant_payments
    WHERE transaction_id IS NOT NULL QUALIFY {sql.IS_FIRST_ARRIVAL}
),
refunds AS (
    SELECT *, sum(-amount) OVER (PARTITION BY refund_of ORDER BY event_time, transaction_id) AS repaid
    FROM transactions WHERE amount < 0
)
SELECT r.transaction_id, r.user_id, r.merchant_id, r.event_time, -r.amount::DOUBLE AS amount, r.refund_of,
    CASE WHEN r.refund_of IS NULL THEN 'unlinked' WHEN c.amount IS NULL THEN 'no_such_charge'
        WHEN r.user_id <> c.user_id THEN 'other_card' WHEN r.merchant_id <> c.merchant_id THEN 'other_merchant'
        WHEN r.event_time < c.event_time THEN 'before_charge' WHEN repaid > c.amount THEN 'exceeds_charge'
    END AS finding,
    if(c.amount > 0, least(-r.amount, greatest(repaid - c.amount, 0)), NULL)::DOUBLE AS excess_amount
FROM refunds r LEFT JOIN transactions c ON c.transaction_id = r.refund_of AND c.amount > 0 WHERE finding IS NOT NULL
"""


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each refund against the charge it references and return the refunds that fail.

    `finding` is the first match among 'unlinked', 'no_such_charge', 'other_card', 'other_merchant', 'before_charge'
    and 'exceeds_charge'. `amount` is the refunded amount, and `excess_amount` is the part not covered by the charge.
    """
    return cast_amounts_to_double(
        merchants.find_irregular_refunds(
            read_table(spark, data_dir, "merchant_payments")
        )
    )
