"""Fraud reports by merchant category, country, time period and cardholder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lag,
    lit,
    row_number,
    try_divide,
)

from txrisk.functions.clock import (
    DAY,
    REPORT_PERIOD,
    utc_date,
    window_start,
    window_starts,
)
from txrisk.functions.money import exact_sum
from txrisk.functions.predicates import all_not_null
from txrisk.operators.keys import join_null_safe
from txrisk.operators.reconcile import (
    ROUTE_TOTAL_COLUMNS,
    cast_amounts_to_double,
    union_landed_tables,
    route_total_aggregates,
    with_rates,
)
from txrisk.storage import materialize


def summarize_by_merchant_category(fraud: DataFrame) -> DataFrame:
    """Aggregate alerts, cardholders and amounts per merchant category and fraud type, with the share of all alerts."""
    total_amount = exact_sum("amount").cast("double")
    summary = fraud.groupBy("merchant_category", "fraud_type").agg(
        count("*").alias("alerts"),
        count_distinct("user_id").alias("users"),
        total_amount.alias("total_amount"),
        try_divide(total_amount, count("amount")).alias("mean_amount"),
        F.max("amount").alias("max_amount"),
    )
    return summary.withColumn(
        "alert_share", col("alerts") / fraud.select(count("*")).scalar()
    )


def compute_fraud_rate_rollup(valid: DataFrame, fraud: DataFrame) -> DataFrame:
    """Compute fraud rates over a cube of category and country. A transaction in both tables counts as fraud."""
    dimensions = ["merchant_category", "location"]
    deduplicated = union_landed_tables(
        valid.join(fraud, "transaction_id", "left_anti"), fraud
    )
    base_totals = deduplicated.groupBy(*dimensions).agg(*route_total_aggregates())
    grouping_level = lit(["category_location", "category", "location", "all"])[
        grouping_id().cast("int")
    ]
    cube_totals = base_totals.cube(*dimensions).agg(
        grouping_level.alias("grouped_by"),
        *(F.sum(name).alias(name) for name in ROUTE_TOTAL_COLUMNS),
    )
    return cast_amounts_to_double(with_rates(cube_totals)).select(
        "grouped_by",
        *dimensions,
        col("total_count").alias("transactions"),
        "fraud_count",
        "total_amount",
        "fraud_amount",
        "fraud_rate",
    )


def compute_alert_trend(
    fraud: DataFrame,
    baseline_periods: int = 8,
    spike_factor: int = 3,
    min_spike_alerts: int = 5,
) -> DataFrame:
    """Count alerts per category and report period, compared with the previous day and a trailing mean.

    A period is a `spike` if it has at least `min_spike_alerts` alerts and more than `spike_factor` times that mean (`baseline`).
    """
    keys = ["merchant_category", "window_start"]
    windowed = fraud.filter(all_not_null("created_at")).withColumn(
        "window_start", window_start("created_at", REPORT_PERIOD)
    )
    counts = materialize(
        windowed.groupBy(*keys).agg(
            count("*").alias("alerts"),
            exact_sum("amount").cast("double").alias("amount"),
        )
    )
    periods = counts.select(
        window_starts(F.min("window_start"), F.max("window_start"), REPORT_PERIOD)
    ).scalar()
    categories = (
        counts.select("merchant_category").distinct().withColumn("periods", periods)
    )
    calendar = categories.select(
        "merchant_category", explode("periods").alias("window_start")
    )

    # There is one row per period, so a category's partition grows with the time range, not the alert volume.
    category_window = Window.partitionBy("merchant_category").orderBy("window_start")
    alerts = col("alerts")
    is_spike = (alerts >= min_spike_alerts) & (alerts > spike_factor * col("baseline"))
    return (
        join_null_safe(calendar, counts, keys, "left")
        .fillna(0, ["alerts", "amount"])
        .withColumn(
            "alerts_day_before", lag(alerts, DAY // REPORT_PERIOD).over(category_window)
        )
        .withColumn(
            "baseline",
            avg(alerts).over(category_window.rowsBetween(-baseline_periods, -1)),
        )
        .withColumn("spike", all_not_null("baseline") & is_spike)
    )


def rank_top_users(fraud: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cardholders by blocked amount for each landing date.

    Spark also applies the rank filter before the shuffle, so each task sends at most `top_n` rows per date.
    """
    user_totals = (
        fraud.filter(all_not_null("user_id", "created_at"))
        .groupBy(utc_date("created_at").alias("landing_date"), "user_id")
        .agg(
            count("*").alias("alerts"),
            count_distinct("fraud_type").alias("fraud_types"),
            exact_sum("amount").alias("amount"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("landing_date").orderBy(desc("amount"), "user_id")
    )
    top_users = user_totals.withColumn("user_rank", rank).filter(
        col("user_rank") <= top_n
    )
    return cast_amounts_to_double(top_users).select(
        "landing_date", "user_rank", "user_id", "alerts", "fraud_types", "amount"
    )
