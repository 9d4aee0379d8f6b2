"""The high-value and impossible-travel rules, and the routing of payments to alerts and valid transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from txrisk.functions.predicates import all_not_null, is_high_value, is_within_limit
from txrisk.operators.keys import get_first_per_key
from txrisk.operators.skew import SaltedFrame
from txrisk.operators.travel_windows import filter_in_travel_windows
from txrisk.policy import DEFAULT_POLICY, HIGH_VALUE, IMPOSSIBLE_TRAVEL, Policy
from txrisk.schemas import ARRIVAL_ORDER
from txrisk.storage import materialize

ALERT_KEY = ("transaction_id", "fraud_type")


def tag_as_alerts(payments: DataFrame, fraud_type: str, policy: Policy) -> DataFrame:
    """Tag payments with a `fraud_type` and its `fraud_reason`."""
    return payments.withColumns(
        {"fraud_type": lit(fraud_type), "fraud_reason": lit(policy.reason(fraud_type))}
    )


def detect_high_value_alerts(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return an alert for each payment whose amount is above the limit or NaN. Supports streaming DataFrames."""
    return tag_as_alerts(payments.filter(is_high_value(policy)), HIGH_VALUE, policy)


def detect_travel_alerts(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return an alert for each payment in a tumbling window where the cardholder paid in multiple countries."""
    return tag_as_alerts(
        filter_in_travel_windows(payments, policy), IMPOSSIBLE_TRAVEL, policy
    )


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the first alert to arrive per transaction and fraud type. All null ids count as one transaction."""
    return get_first_per_key(alerts, ALERT_KEY, ARRIVAL_ORDER)


def detect_all_alerts(
    deliveries: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the alerts from both rules, deduplicated by transaction and fraud type."""
    return dedupe_alerts(
        detect_high_value_alerts(deliveries, policy).unionByName(
            detect_travel_alerts(deliveries, policy)
        )
    )


def filter_within_limit(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return payments for the valid route. Only the amount is checked, so a valid payment can also raise a travel alert."""
    return payments.filter(is_within_limit(policy))


def filter_unflagged(
    deliveries: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return deliveries within the limit, excluding transactions with any delivery flagged by a rule.

    Each delivery with a null transaction id is treated as a separate transaction.
    """
    fallback_id = when(~all_not_null("transaction_id"), col("message_id")).alias(
        "message_id"
    )
    keyed_df = deliveries.withColumn(
        "transaction", struct("transaction_id", fallback_id)
    )
    flagged_df = keyed_df.filter(is_high_value(policy)).unionByName(
        filter_in_travel_windows(keyed_df, policy)
    )
    candidates = SaltedFrame(
        filter_within_limit(keyed_df, policy), ["transaction"], "message_id"
    )
    return candidates.join(
        materialize(flagged_df.select("transaction").distinct()), "left_anti"
    ).drop("transaction")
