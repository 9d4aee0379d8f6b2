"""Fraud rule evaluation: overlap between rules, time limit sweeps and accuracy against review labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from txrisk.functions.clock import MINUTE
from txrisk.functions.predicates import all_not_null, is_high_value
from txrisk.operators.deliveries import get_first_deliveries, get_latest_labels
from txrisk.operators.travel_pairs import with_country_gaps
from txrisk.operators.travel_windows import flag_travel_windows
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.storage import materialize

TRAVEL_LIMIT_MINUTES = (1, 2, 5, 10, 15, 30, 60)

_RULE_INPUT_COLUMNS = ("message_id", "user_id", "event_time", "amount", "location")


def _travel_rule_conditions(limit_micros: int) -> dict[str, Column]:
    """Return the tumbling and pairwise travel rule conditions for the output of `with_country_gaps`.

    A window contains a payment from another country if and only if it contains the nearest earlier or later one.
    """
    window_offset = f"pmod(unix_micros(event_time), {limit_micros})"
    return {
        "tumbling": expr(
            f"(earlier_gap <= {window_offset} OR {window_offset} + later_gap < {limit_micros}) IS TRUE"
        ),
        "pairwise": expr(f"(gap <= {limit_micros}) IS TRUE"),
    }


def with_rule_flags(payments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the non-null boolean flags `high_value`, `tumbling` and `pairwise`."""
    complete_df = with_country_gaps(payments).withColumns(
        _travel_rule_conditions(policy.travel_span)
    )
    incomplete_df = flag_travel_windows(
        payments.filter(~all_not_null("user_id", "location")), policy, evidence=payments
    )
    incomplete_df = materialize(incomplete_df).withColumn("pairwise", lit(False))
    return (
        complete_df.select(*incomplete_df.columns)
        .union(incomplete_df)
        .withColumn("high_value", is_high_value(policy))
    )


def compute_rule_overlap(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count deliveries, transactions and cardholders for each combination of the three flags."""
    return (
        with_rule_flags(history.select("transaction_id", *_RULE_INPUT_COLUMNS), policy)
        .groupBy("high_value", "tumbling", "pairwise")
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("transactions"),
            count_distinct("user_id").alias("users"),
        )
    )


def compute_rule_accuracy(
    history: DataFrame, labels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall on labelled transactions. Rules run on all transactions."""
    rules = {
        "high_value": col("high_value"),
        "travel_tumbling": col("tumbling"),
        "travel_pairwise": col("pairwise"),
        "deployed": col("high_value") | col("tumbling"),
    }
    is_fraud = col("is_fraud")
    confusion_matrices = [
        struct(
            lit(name).alias("rule_name"),
            count_if(is_flagged & is_fraud).alias("true_positives"),
            count_if(is_flagged & ~is_fraud).alias("false_positives"),
            count_if(~is_flagged & is_fraud).alias("false_negatives"),
            count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
        )
        for name, is_flagged in rules.items()
    ]
    flags_df = with_rule_flags(
        materialize(get_first_deliveries(history, *_RULE_INPUT_COLUMNS)), policy
    )
    labelled_df = flags_df.join(get_latest_labels(labels), "transaction_id")
    return (
        labelled_df.agg(array(*confusion_matrices).alias("matrices"))
        .select(inline("matrices"))
        .withColumn(
            "precision_rate",
            expr("try_divide(true_positives, true_positives + false_positives)"),
        )
        .withColumn(
            "recall_rate",
            expr("try_divide(true_positives, true_positives + false_negatives)"),
        )
    )


def sweep_travel_limits(
    history: DataFrame, limits: Sequence[int] = TRAVEL_LIMIT_MINUTES
) -> DataFrame:
    """Count the rows and cardholders flagged by each travel rule variant at each limit, in a single pass."""
    country_gaps = with_country_gaps(
        history.select("message_id", "user_id", "event_time", "location")
    )
    user_counts = country_gaps.groupBy("user_id").agg(
        *(
            count_if(condition).alias(f"{rule}_{minutes}")
            for minutes in limits
            for rule, condition in _travel_rule_conditions(minutes * MINUTE).items()
        )
    )
    rules = ("tumbling", "pairwise")
    limit_stats = [
        struct(
            lit(minutes).alias("limit_minutes"),
            *(
                zeroifnull(F.sum(f"{rule}_{minutes}")).alias(f"{rule}_rows")
                for rule in rules
            ),
            *(
                count_if(col(f"{rule}_{minutes}") > 0).alias(f"{rule}_users")
                for rule in rules
            ),
        )
        for minutes in limits
    ]
    return user_counts.agg(array(*limit_stats).alias("lines")).select(inline("lines"))
