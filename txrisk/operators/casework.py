"""Datasets for fraud investigators: cases, alert context, amount outliers and review samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from txrisk.functions.clock import MINUTE, SECOND, elapsed_micros, utc_date
from txrisk.functions.money import exact_sum
from txrisk.functions.predicates import all_not_null
from txrisk.operators.keys import join_null_safe
from txrisk.operators.running import (
    max_before,
    compute_value_ranks,
    with_running_aggregates,
)
from txrisk.operators.sessions import sessionize
from txrisk.operators.skew import SaltedFrame
from txrisk.storage import materialize


def group_alerts_into_cases(fraud: DataFrame, max_gap: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each cardholder's alerts into cases, starting a new case after a gap longer than `max_gap`."""
    return (
        sessionize(fraud, ["user_id"], max_gap)
        .groupBy("user_id", "opened_at")
        .agg(
            F.max("event_time").alias("closed_at"),
            count("*").alias("alerts"),
            count_distinct("location").alias("locations"),
            count_distinct("fraud_type").alias("fraud_types"),
            exact_sum("amount").cast("double").alias("amount"),
        )
    )


def with_last_clean_payment(valid: DataFrame, fraud: DataFrame) -> DataFrame:
    """As-of join each alert to its cardholder's latest strictly earlier payment that was never flagged."""
    output_columns = ["transaction_id", "user_id", "event_time", "location"]
    has_join_keys = all_not_null("user_id", "event_time")
    clean_payments = valid.filter(has_join_keys).join(
        fraud, "transaction_id", "left_anti"
    )
    timeline = clean_payments.select(
        *output_columns, "amount", lit(True).alias("is_clean")
    ).unionByName(fraud.select(*output_columns, "amount", lit(False).alias("is_clean")))
    # An alert sorts before clean payments with the same timestamp, and before all of them if its timestamp is null.
    payment = when(
        col("is_clean"), struct("event_time", "transaction_id", "location", "amount")
    )
    order_by = ["event_time", "is_clean", "transaction_id"]
    matched = with_running_aggregates(
        materialize(timeline), ["user_id"], order_by, previous=max_before(payment)
    )
    return matched.filter("NOT is_clean").select(
        *output_columns,
        *(
            col(f"previous.{name}").alias(f"previous_{name}")
            for name in ("transaction_id", "location", "amount")
        ),
        (elapsed_micros("previous.event_time", "event_time") / SECOND).alias(
            "gap_seconds"
        ),
    )


def _compute_user_medians(
    payments: DataFrame, column: str, min_payments: int
) -> DataFrame:
    """Compute the exact median of a decimal column as `median_<column>`, for cardholders with enough payments."""
    middle_values = compute_value_ranks(payments, ["user_id"], column).filter(
        "2 * below <= total AND 2 * (below + copies) >= total"
    )
    median = ((F.min(column) + F.max(column)) / 2).cast("decimal(18,4)")
    return (
        middle_values.filter(col("total") >= min_payments)
        .groupBy("user_id")
        .agg(median.alias(f"median_{column}"))
    )


def find_amount_outliers(
    valid: DataFrame, mad_threshold: int = 10, min_payments: int = 5
) -> DataFrame:
    """Find payments more than `mad_threshold` median absolute deviations (MAD) above their cardholder's median."""
    charges = valid.filter(all_not_null("user_id") & (col("amount") > 0)).select(
        "transaction_id", "user_id", "amount"
    )
    deviations = materialize(
        SaltedFrame(charges, ["user_id"], "transaction_id")
        .join(_compute_user_medians(charges, "amount", min_payments))
        .withColumn(
            "deviation",
            F.abs(col("amount") - col("median_amount")).cast("decimal(18,4)"),
        )
    )
    median_deviations = _compute_user_medians(
        deviations, "deviation", min_payments
    ).filter("median_deviation > 0")
    return (
        SaltedFrame(
            deviations.filter("amount > median_amount"), ["user_id"], "transaction_id"
        )
        .join(median_deviations)
        .filter(col("deviation") > mad_threshold * col("median_deviation"))
        .select(
            *charges.columns,
            col("median_amount").cast("double"),
            col("median_deviation").cast("double"),
        )
    )


def sample_for_review(
    valid: DataFrame, rows_per_group: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample stratified by landing date and merchant category, with sampling weights.

    Rows are ranked by a hash of their id, so the same seed selects the same rows. Spark also applies
    the rank filter before the shuffle, so a large group is never sent to a single task in full.
    """
    keys = ["landing_date", "merchant_category"]
    population = valid.select(
        utc_date("created_at").alias("landing_date"),
        "merchant_category",
        "transaction_id",
        "amount",
    )
    sample_window = Window.partitionBy(*keys).orderBy(
        xxhash64(lit(seed), "transaction_id"), "transaction_id"
    )
    sampled = population.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= rows_per_group
    )
    group_sizes = population.groupBy(*keys).agg(count("*").alias("group_rows"))
    weight = col("group_rows") / least("group_rows", lit(rows_per_group))
    return join_null_safe(sampled, group_sizes, keys, "inner").select(
        *keys, "draw", "transaction_id", "amount", "group_rows", weight.alias("weight")
    )


def build_watchlist(fraud: DataFrame, min_alerts: int = 3) -> DataFrame:
    """Return cardholders with at least `min_alerts` stored alerts, and the landing time of their latest alert."""
    return (
        fraud.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("stored_alerts"),
            F.max("created_at").alias("last_alert_at"),
        )
        .filter(col("stored_alerts") >= min_alerts)
    )
