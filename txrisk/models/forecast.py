"""Transaction volume forecasts per merchant category and report period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    try_divide,
    weekday,
    zeroifnull,
)

from txrisk.functions.clock import (
    DAY,
    REPORT_PERIOD,
    elapsed_micros,
    timestamp_lit,
    utc_date,
    utc_hour,
    window_start,
    window_starts,
)
from txrisk.functions.predicates import all_not_null
from txrisk.operators.deliveries import get_first_deliveries
from txrisk.storage import materialize

# Transaction count at which a category's own daily seasonality gets the same weight as the overall seasonality.
_PRIOR_TRANSACTIONS = 200


def count_volumes(history: DataFrame) -> DataFrame:
    """Count transactions (`actual`) per category and event-time period. Empty periods are omitted."""
    return (
        get_first_deliveries(history, "merchant_category", "event_time")
        .filter(all_not_null("merchant_category"))
        .groupBy(
            "merchant_category",
            window_start("event_time", REPORT_PERIOD).alias("window_start"),
        )
        .agg(count("*").alias("actual"))
    )


def _with_seasons(periods: DataFrame) -> DataFrame:
    return periods.withColumns(
        {"weekday": weekday(utc_date("window_start")), "hour": utc_hour("window_start")}
    )


def _explode_periods(start: Column, end: int) -> Column:
    return explode(window_starts(start, timestamp_lit(end - 1), REPORT_PERIOD)).alias(
        "window_start"
    )


def _overall_volumes(past: DataFrame, end: int) -> DataFrame:
    """Sum volumes across categories for every period from the earliest up to `end`, filling gaps with zero."""
    calendar = past.agg(F.min("window_start").alias("first")).select(
        _explode_periods(col("first"), end)
    )
    by_period = calendar.unionByName(past, allowMissingColumns=True).groupBy(
        "window_start"
    )
    return _with_seasons(by_period.agg(zeroifnull(F.sum("actual")).alias("actual")))


def _weighted_volume() -> Column:
    return F.sum(col("actual") * col("weight"))


def _seasonal_factors(overall: DataFrame, season_col: str) -> DataFrame:
    """Return the total period weight and the mean volume relative to the overall mean, per weekday or hour."""
    weighted_mean = _weighted_volume() / F.sum("weight")
    season_stats = overall.groupBy(season_col).agg(
        F.sum("weight").alias(f"{season_col}_periods"), weighted_mean.alias("mean")
    )
    return season_stats.withColumn(
        f"{season_col}_factor",
        try_divide("mean", overall.select(weighted_mean).scalar()),
    ).drop("mean")


def forecast_volumes(
    actuals: DataFrame, start: int, end: int, half_life_days: float = 56
) -> DataFrame:
    """Return `forecast` and `actual` volumes for every period from `start` to `end`, for previously seen categories.

    The forecast is the category's mean volume times weekday and time-of-day seasonal factors. All are estimated
    from the full history before `start`, with period weights that decay with a half-life of `half_life_days`.
    Low-volume categories are shrunk towards the overall daily seasonality.
    """
    actuals = materialize(actuals)
    weight = F.pow(
        0.5,
        elapsed_micros("window_start", timestamp_lit(start)) / (half_life_days * DAY),
    )
    past = actuals.filter(col("window_start") < timestamp_lit(start)).withColumn(
        "weight", weight
    )

    overall = materialize(_overall_volumes(past, start).withColumn("weight", weight))
    by_hour = (
        _with_seasons(past)
        .groupBy("merchant_category", "hour")
        .agg(_weighted_volume().alias("at_hour"))
    )
    by_category = past.groupBy("merchant_category").agg(
        _weighted_volume().alias("in_all")
    )
    grid = by_category.select("*", _explode_periods(timestamp_lit(start), end))
    joined = (
        _with_seasons(grid)
        .join(by_hour, ["merchant_category", "hour"], "left")
        .join(actuals, ["merchant_category", "window_start"], "left")
        .join(_seasonal_factors(overall, "weekday"), "weekday", "left")
        .join(_seasonal_factors(overall, "hour"), "hour", "left")
        .fillna({"at_hour": 0, "actual": 0, "weekday_factor": 1, "hour_factor": 1})
    )
    category_weight = col("in_all") / (col("in_all") + _PRIOR_TRANSACTIONS)
    pooled_estimate = (
        col("in_all") / overall.select(F.sum("weight")).scalar() * col("hour_factor")
    )
    category_estimate = coalesce(col("at_hour") / col("hour_periods"), pooled_estimate)
    forecast = (
        category_weight * category_estimate + (1 - category_weight) * pooled_estimate
    ) * col("weekday_factor")
    return joined.select(
        "merchant_category", "window_start", "actual", forecast.alias("forecast")
    )
