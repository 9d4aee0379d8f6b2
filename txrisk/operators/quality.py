"""Data quality checks for topics: defects, schema drift, offset gaps and late arrivals."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from txrisk.functions.clock import MINUTE, REPORT_PERIOD, elapsed_micros, window_start
from txrisk.functions.predicates import all_not_null, is_late
from txrisk.operators.constraints import amount_out_of_range, too_long
from txrisk.operators.messages import parse_payloads, with_parsed_json
from txrisk.operators.running import max_before, with_running_aggregates
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.schemas import ARRIVAL_ORDER, PAYMENT_FIELDS
from txrisk.storage import materialize

ALLOWED_LATENESS_MINUTES = (0, 1, 5, 10, 30, 60, 360, 1440)


def count_defects(
    records: DataFrame, policy: Policy = DEFAULT_POLICY, period: int = REPORT_PERIOD
) -> DataFrame:
    """Count each defect type per arrival period. A decoded message may have several defects.

    The duplicate count is the number of messages with an id minus the number of ids first seen in the
    period. Grouping sets on period and id compute both while parsing each payload only once.
    """
    is_decoded = all_not_null("event_time")
    checks = {
        "messages": lit(True),
        "bad_json": ~col("is_object"),
        "bad_timestamp": col("is_object") & ~is_decoded,
        "decoded": is_decoded,
        **{
            f"null_{name}": is_decoded & ~all_not_null(name)
            for name in ("transaction_id", "user_id", "location", "amount")
        },
        "amount_out_of_range": is_decoded & amount_out_of_range(),
        "too_long": is_decoded & too_long(PAYMENT_FIELDS),
        "repeated": is_decoded & all_not_null("transaction_id"),
        "late": is_decoded & is_late(policy),
    }
    check_results = parse_payloads(records).select(
        window_start("arrived_at", period).alias("period"),
        when(is_decoded, col("transaction_id")).alias("id"),
        "arrived_at",
        *(check.alias(name) for name, check in checks.items()),
    )
    grouped_counts = check_results.groupingSets(
        [["period"], ["id"]], "period", "id"
    ).agg(
        F.min("arrived_at").alias("first_seen"),
        *(count_if(name).alias(name) for name in checks),
    )
    totals = {name: F.sum(when(all_not_null("period"), col(name))) for name in checks}
    totals["repeated"] -= count("id")
    return grouped_counts.groupBy(
        window_start("first_seen", period).alias("window_start")
    ).agg(*(total.alias(name) for name, total in totals.items()))


def _json_type(variant_type: Column) -> Column:
    json_type = when(variant_type.isNull() | (variant_type == "VOID"), "null")
    for name in ("string", "boolean", "object", "array"):
        json_type = json_type.when(variant_type == name.upper(), name)
    return json_type.otherwise("number")


def profile_json_fields(records: DataFrame) -> DataFrame:
    """List each top-level field name and JSON type on a payment topic, and whether the schema declares it."""
    parsed = with_parsed_json(records, "map<string, variant>")
    fields = parsed.select(
        "arrived_at", explode("message").alias("field_name", "value")
    )
    typed_fields = fields.withColumn(
        "variant_type", substring_index(schema_of_variant("value"), "<", 1)
    )
    expected_type = when(col("field_name") == "amount", "number").otherwise("string")
    is_declared = col("field_name").isin(*PAYMENT_FIELDS) & col("json_type").isin(
        expected_type, lit("null")
    )
    return (
        typed_fields.groupBy(
            "field_name", _json_type(col("variant_type")).alias("json_type")
        )
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("declared", is_declared)
    )


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of missing offsets between consecutive records in each partition of each topic."""
    topic_dfs = [
        records.withColumn("source", lit(name)) for name, records in topics.items()
    ]
    partition_keys = ["source", "topic_partition"]
    by_offset = reduce(DataFrame.unionByName, topic_dfs).groupBy(
        *partition_keys, "topic_offset"
    )
    distinct_offsets = materialize(
        by_offset.agg(F.min("arrived_at").alias("arrived_at"))
    )
    offset_pairs = with_running_aggregates(
        distinct_offsets,
        partition_keys,
        ["topic_offset"],
        lower=max_before(struct("topic_offset", "arrived_at")),
    )
    return offset_pairs.filter("topic_offset > lower.topic_offset + 1").selectExpr(
        *partition_keys,
        "lower.topic_offset + 1 AS first_missing",
        "topic_offset - 1 AS last_missing",
        "topic_offset - lower.topic_offset - 1 AS missing_count",
        "lower.arrived_at AS before_at",
        "arrived_at AS after_at",
    )


def count_late_by_threshold(
    deliveries: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count the deliveries that would be dropped at each allowed-lateness threshold, given in minutes.

    `lagging_rows` trail the maximum event time seen before them by more than the threshold, which is the
    criterion a watermark uses. `delayed_rows` took longer than the threshold to arrive.
    """
    event_times = deliveries.select(*ARRIVAL_ORDER, "event_time")
    lateness = with_running_aggregates(
        event_times, [], ARRIVAL_ORDER, newest=max_before("event_time")
    ).select(
        elapsed_micros("event_time", "newest").alias("lag"),
        elapsed_micros("event_time", "arrived_at").alias("delay"),
    )
    threshold_stats = [
        struct(
            lit(minutes).alias("allowance_minutes"),
            count("*").alias("total_rows"),
            count_if(col("lag") > minutes * MINUTE).alias("lagging_rows"),
            count_if(col("delay") > minutes * MINUTE).alias("delayed_rows"),
        )
        for minutes in thresholds
    ]
    profile = lateness.agg(array(*threshold_stats).alias("lines")).select(
        inline("lines")
    )
    return profile.withColumn(
        "lagging_share", zeroifnull(try_divide("lagging_rows", "total_rows"))
    )
