"""Queries for evaluating the fraud rules and tuning their thresholds."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import amount_limits, rule_review
from txrisk.plans import sql_parts as sql
from txrisk.sources.tables import read_table


def _rule_flags_sql(relation: str) -> str:
    return f"""(
        SELECT *, coalesce(amount > 5000, false) AS high_value, {sql.IS_TUMBLING_HIT} AS tumbling,
            EXISTS (SELECT 1 FROM {relation} b WHERE {sql.travel_pair_condition()}) AS pairwise
        FROM {relation} a
    )"""


RULE_OVERLAP_SQL = f"""
SELECT high_value, tumbling, pairwise, count(*) AS row_count,
    count(DISTINCT transaction_id) AS transactions, count(DISTINCT user_id) AS users
FROM {_rule_flags_sql("tx_history")} GROUP BY ALL
"""


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, transactions and users for each combination of rule flags.

    Shows which alerts would be gained or lost by switching the travel rule from tumbling windows to pairwise
    time gaps.
    """
    return rule_review.compute_rule_overlap(read_table(spark, data_dir, "tx_history"))


RULE_ACCURACY_SQL = f"""
WITH reviewed AS (SELECT * FROM {_rule_flags_sql(sql.FIRST_DELIVERIES)} JOIN {sql.LATEST_LABELS} USING (transaction_id)),
judged AS (
    SELECT rule_name, is_fraud, CASE rule_name
        WHEN 'high_value' THEN high_value
        WHEN 'travel_tumbling' THEN tumbling
        WHEN 'travel_pairwise' THEN pairwise
        ELSE high_value OR tumbling END AS flagged
    FROM (SELECT unnest(['high_value', 'travel_tumbling', 'travel_pairwise', 'deployed']) AS rule_name)
    LEFT JOIN reviewed ON true
)
SELECT rule_name,
    count(*) FILTER (flagged AND is_fraud) AS true_positives,
    count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT flagged AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM judged GROUP BY 1
"""


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall on labelled transactions.

    'deployed' is the combination the detector uses: the amount rule plus the tumbling-window travel rule.
    """
    return rule_review.compute_rule_accuracy(
        read_table(spark, data_dir, "tx_history"),
        read_table(spark, data_dir, "fraud_labels"),
    )


TRAVEL_WINDOW_SWEEP_SQL = f"""
WITH limits AS (SELECT unnest([1, 2, 5, 10, 15, 30, 60]) AS limit_minutes),
flagged AS (
    SELECT limit_minutes, a.message_id, a.user_id, bool_or(
        epoch_us(a.event_time) // 60000000 // limit_minutes = epoch_us(b.event_time) // 60000000 // limit_minutes
    ) AS tumbling
    FROM tx_history a JOIN tx_history b ON {sql.travel_pair_condition("60")} JOIN limits ON {sql.travel_pair_condition("limit_minutes")}
    GROUP BY ALL
)
SELECT limit_minutes, count(*) FILTER (tumbling) AS tumbling_rows, count(message_id) AS pairwise_rows,
    count(DISTINCT user_id) FILTER (tumbling) AS tumbling_users, count(DISTINCT user_id) AS pairwise_users
FROM limits LEFT JOIN flagged USING (limit_minutes) GROUP BY 1
"""


def travel_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and users flagged by the tumbling and pairwise travel rules at limits from 1 to 60 minutes."""
    return rule_review.sweep_travel_limits(read_table(spark, data_dir, "tx_history"))


THRESHOLD_SWEEP_SQL = f"""
SELECT threshold::INT AS threshold, count(*) FILTER (amount > threshold) AS flagged,
    count(*) FILTER (amount = threshold) AS at_threshold,
    count(DISTINCT user_id) FILTER (amount > threshold) AS flagged_users,
    flagged / greatest(count(amount), 1) AS flagged_share
FROM range(500, 12001, 500) steps(threshold) LEFT JOIN {sql.FIRST_DELIVERIES} ON true GROUP BY 1
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions the amount rule would flag at thresholds from 500 to 12000.

    `at_threshold` counts the additional transactions that would be flagged by using `>=` instead of `>`.
    """
    return amount_limits.sweep_thresholds(read_table(spark, data_dir, "tx_history"))


LEARNED_CATEGORY_THRESHOLDS_SQL = f"""
WITH options AS (
    SELECT merchant_category, count(*) AS reviewed, count(*) FILTER (is_fraud) AS frauds,
        threshold::INT AS threshold, count(*) FILTER (amount > threshold) AS flagged,
        2 * count(*) FILTER (amount > threshold AND is_fraud) / (flagged + frauds) AS f1
    FROM {sql.FIRST_DELIVERIES} JOIN {sql.LATEST_LABELS} USING (transaction_id), range(0, 12001, 50) steps(threshold)
    WHERE amount IS NOT NULL AND merchant_category IS NOT NULL
    GROUP BY merchant_category, threshold HAVING frauds > 0
)
SELECT *, max(f1) FILTER (threshold = 5000) OVER (PARTITION BY merchant_category) AS f1_at_5000 FROM options
QUALIFY row_number() OVER (PARTITION BY merchant_category ORDER BY f1 DESC, threshold DESC) = 1
"""


def learned_category_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amount threshold with the best F1 score on labelled transactions for each merchant category.

    Thresholds are evaluated in steps of 50. `f1_at_5000` is the baseline score at the current threshold.
    """
    history_df = read_table(spark, data_dir, "tx_history")
    labels_df = read_table(spark, data_dir, "fraud_labels")
    return amount_limits.find_best_thresholds(history_df, labels_df).withColumnRenamed(
        "f1_at_limit", "f1_at_5000"
    )


def category_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an amount limit for each merchant category from its amount distribution, without using labels.

    Uses iterative sigma clipping: log amounts beyond three standard deviations are removed until no outliers
    remain. The limit is three standard deviations above the mean of the remaining values.
    """
    return amount_limits.compute_trimmed_limits(
        read_table(spark, data_dir, "tx_history")
    )
