"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    spark_partition_id,
    struct,
    unix_micros,
    zeroifnull,
)

from tests.builders import settings
from tests.compare import assert_rows_equal, collect_tuples
from txrisk.operators.running import (
    max_before,
    min_before,
    sum_before,
    sum_overall,
    with_running_aggregates,
)
from txrisk.operators.skew import SLICE_COLUMN, SaltedFrame, slice_hot_keys


def create_skewed_df(spark, num_rows: int, hot_key: str = "'busy'"):
    """Create a DataFrame in which a third of the rows share one key, most of them with the same timestamp."""
    return spark.range(num_rows).selectExpr(
        "id",
        f"if(id % 3 = 0, {hot_key}, string(id % 1009)) AS key",
        "timestamp_micros(if(id % 5 = 0, hash(id), 0)) AS time",
        "nullif(hash(id, 1) % 100, 7) AS value",
    )


def test_default_config_splits_hot_key_into_ordered_slices(spark):
    sliced = slice_hot_keys(create_skewed_df(spark, 300_000), ["key"], ["time", "id"])
    sort_key = struct(unix_micros("time"), "id")
    slice_stats_df = (
        sliced.rows.filter("key = 'busy'")
        .groupBy(SLICE_COLUMN)
        .agg(count("*"), F.min(sort_key), F.max(sort_key))
    )
    _, sizes, min_keys, max_keys = zip(*sorted(slice_stats_df.collect()))
    assert max(sizes) < 300_000 / 8
    assert all(
        prev_max < next_min for prev_max, next_min in zip(max_keys, min_keys[1:])
    )


def test_unskewed_keys_are_not_sliced(spark):
    assert slice_hot_keys(spark.range(300_000), ["id"], ["id"]).busy is None


@pytest.mark.parametrize(
    ("keys", "busy_key"), [(["key"], "'busy'"), (["key"], "NULL"), ([], "NULL")]
)
@pytest.mark.parametrize("partitions", [3, 100])
def test_running_aggregates_match_window_functions(
    spark, as_if_large, keys, busy_key, partitions
):
    df = create_skewed_df(spark, 3000, busy_key)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        zeroifnull(F.sum("value").over(preceding_window)),
        F.min("value").over(preceding_window),
        F.max("value").over(preceding_window),
        F.sum("value").over(Window.partitionBy(*keys)),
    )
    aggregates = {
        agg_func.__name__: agg_func("value")
        for agg_func in (sum_before, min_before, max_before, sum_overall)
    }
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        actual_df = with_running_aggregates(df, keys, ["time", "id"], **aggregates)
    assert_rows_equal(actual_df, collect_tuples(expected_df))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = create_skewed_df(spark, 3000)
    lookup_df = df.filter("key > '5'").groupBy("key").count()
    assert_rows_equal(
        SaltedFrame(df, ["key"], "id").join(lookup_df, how),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = create_skewed_df(spark, 3000)
    joined_df = SaltedFrame(df, ["key"], "id").join(df.groupBy("key").count())
    partition_ids = {
        partition_id
        for key, partition_id, _ in joined_df.select(
            "key", spark_partition_id(), "count"
        ).collect()
        if key == "busy"
    }
    assert len(partition_ids) == 3
