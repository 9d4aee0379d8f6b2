"""Audit the landed tables for completeness, consistency with their source messages, and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from txrisk.functions.clock import REPORT_PERIOD, SECOND, elapsed_micros, window_start
from txrisk.functions.money import exact_sum, to_money
from txrisk.functions.predicates import all_not_null
from txrisk.operators.messages import parse_payloads
from txrisk.operators.reconcile import cast_amounts_to_double
from txrisk.operators.rules import detect_all_alerts
from txrisk.operators.running import compute_value_ranks
from txrisk.policy import DEFAULT_POLICY, FRAUD_TYPES, Policy
from txrisk.schemas import ARRIVAL_ORDER, STORED_PAYMENT_SCHEMA


def _join_transaction_sources(
    history: DataFrame, valid: DataFrame, fraud: DataFrame
) -> DataFrame:
    """Return one row per transaction id with `deliveries` and the nullable structs `ingress`, `valid` and `fraud`."""
    ingress_rows = (
        history.filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, "amount")).alias("ingress"),
            count("*").alias("deliveries"),
        )
    )
    valid_rows = valid.select(
        "transaction_id", struct("created_at", "amount").alias("valid")
    )
    fraud_rows = fraud.select(
        "transaction_id", struct("created_at", "amount", "fraud_type").alias("fraud")
    )
    return (
        ingress_rows.join(valid_rows, "transaction_id", "full")
        .join(fraud_rows, "transaction_id", "full")
        .fillna(0, ["deliveries"])
    )


def build_audit_trail(
    history: DataFrame, valid: DataFrame, fraud: DataFrame
) -> DataFrame:
    """Return one record per transaction with its delivery count, destination table and landing time."""
    status = (
        when(all_not_null("valid", "fraud"), "both")
        .when(all_not_null("valid"), "valid")
        .when(all_not_null("fraud"), "fraud")
        .otherwise("not_landed")
    )
    return _join_transaction_sources(history, valid, fraud).select(
        "transaction_id",
        status.alias("status"),
        "deliveries",
        col("ingress.arrived_at").alias("first_arrived_at"),
        col("valid.created_at").alias("valid_created_at"),
        col("fraud.created_at").alias("fraud_created_at"),
        "fraud.fraud_type",
        when(all_not_null("fraud"), col("fraud.amount"))
        .otherwise(col("valid.amount"))
        .alias("landed_amount"),
    )


def check_balance(
    history: DataFrame, valid: DataFrame, fraud: DataFrame, period: int = REPORT_PERIOD
) -> DataFrame:
    """Reconcile ingested transactions against landed transactions, per period.

    The reconciliation report defines its total as the sum of both tables, so it always balances. Here a
    period is `balanced` only if every transaction landed exactly once and the amounts match. A transaction
    belongs to the period of its first arrival or, if it has none, of its first landing.
    """
    first_seen_at = coalesce(
        "ingress.arrived_at", least("valid.created_at", "fraud.created_at")
    )
    by_period = _join_transaction_sources(history, valid, fraud).groupBy(
        window_start(first_seen_at, period).alias("window_start")
    )
    totals = by_period.agg(
        *(
            count(source).alias(f"{source}_count")
            for source in ("ingress", "valid", "fraud")
        ),
        count_if(all_not_null("valid", "fraud")).alias("overlap_count"),
        count_if(~all_not_null("valid") & ~all_not_null("fraud")).alias(
            "missing_count"
        ),
        count_if(~all_not_null("ingress")).alias("unsourced_count"),
        exact_sum(to_money(col("ingress.amount"))).alias("ingress_amount"),
        (exact_sum("valid.amount") + exact_sum("fraud.amount")).alias("landed_amount"),
    )
    is_balanced = expr(
        "ingress_amount = landed_amount AND overlap_count + missing_count + unsourced_count = 0"
    )
    return cast_amounts_to_double(totals.withColumn("balanced", is_balanced))


def find_rule_mismatches(
    history: DataFrame,
    valid: DataFrame,
    fraud: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find archived, landed transactions that are classified differently when the rules rerun on the full archive.

    The `finding` is 'missed_alert' if a transaction is stored only as valid but a rule flags it, 'unfounded_alert'
    if it is stored as fraud but no rule flags it, and 'other_type' if its stored fraud type is not among those raised.
    """
    rule_flags = (
        detect_all_alerts(history, policy)
        .groupBy("transaction_id")
        .agg(
            *(
                bool_or(col("fraud_type") == fraud_type).alias(fraud_type.lower())
                for fraud_type in FRAUD_TYPES
            )
        )
    )
    is_flagged = all_not_null("high_value")
    type_matches = greatest(
        *(
            col(fraud_type.lower()) & col("stored_type").eqNullSafe(fraud_type)
            for fraud_type in FRAUD_TYPES
        )
    )
    finding = (
        when(is_flagged & ~all_not_null("fraud"), "missed_alert")
        .when(~is_flagged & all_not_null("fraud"), "unfounded_alert")
        .when(is_flagged & ~type_matches, "other_type")
    )
    return (
        _join_transaction_sources(history, valid, fraud)
        .filter(
            all_not_null("ingress") & (all_not_null("valid") | all_not_null("fraud"))
        )
        .withColumn("stored_type", col("fraud.fraud_type"))
        .join(rule_flags, "transaction_id", "left")
        .select(*rule_flags.columns, "stored_type", finding.alias("finding"))
        .filter(all_not_null("finding"))
        .fillna(False)
    )


def find_modified_columns(landed: DataFrame) -> DataFrame:
    """Return one row per stored value that differs from its `raw_json`, or a single row if the JSON is unparseable."""
    records = landed.select(
        "source",
        "created_at",
        struct(*STORED_PAYMENT_SCHEMA.names).alias("stored"),
        col("raw_json").alias("payload"),
    )
    expected = parse_payloads(records).withColumn("amount", to_money(col("amount")))
    mismatches = [
        when(~col(name).eqNullSafe(col(f"stored.{name}")), name)
        for name in STORED_PAYMENT_SCHEMA.names
    ]
    findings = when(col("is_object"), array(*mismatches)).otherwise(
        array(lit("raw_json"))
    )
    exploded = expected.select(
        "source",
        "stored.transaction_id",
        explode(findings).alias("column_name"),
        "created_at",
    )
    return exploded.filter(all_not_null("column_name"))


def restate_by_event_time(landed: DataFrame, period: int = REPORT_PERIOD) -> DataFrame:
    """Aggregate totals by event window and landing window, with the lag between them as `windows_late`."""
    return (
        landed.withColumns(
            {
                "event_window": window_start("event_time", period),
                "landing_window": window_start("created_at", period),
            }
        )
        .withColumn(
            "windows_late",
            (elapsed_micros("event_window", "landing_window") / period).cast("long"),
        )
        .groupBy("source", "event_window", "landing_window", "windows_late")
        .agg(
            count("*").alias("row_count"),
            exact_sum("amount").cast("double").alias("amount"),
        )
    )


def compute_latency_percentiles(
    landed: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of the latency from event time to landing, per table and fraud type."""
    keys = ["source", "fraud_type"]
    latencies = landed.filter(all_not_null("event_time", "created_at")).withColumn(
        "latency", elapsed_micros("event_time", "created_at")
    )
    seconds = col("latency") / SECOND
    reaches_percentile = {
        percentile: expr(f"(below + copies) * 100 >= total * {percentile}")
        for percentile in percentiles
    }
    return (
        compute_value_ranks(latencies, keys, "latency")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(when(seconds < 1, col("copies")).otherwise(0)).alias(
                "under_one_second"
            ),
            *(
                F.min(when(reaches_percentile[percentile], seconds)).alias(
                    f"p{percentile}_seconds"
                )
                for percentile in percentiles
            ),
            F.max(seconds).alias("max_seconds"),
        )
    )
