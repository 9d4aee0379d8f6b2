"""Tests that the library runs in a caller-owned SparkSession and leaves its state unchanged."""

from contextlib import ExitStack

import pytest

from txrisk.plans.detection import detect_fraud_job
from txrisk.session import concurrently, session_defaults


def test_job_does_not_leak_config_cache_or_active_streams(spark, awkward_dir):
    spark.catalog.clearCache()
    conf_before = spark.conf.getAll
    detect_fraud_job(spark, awkward_dir)
    assert spark.conf.getAll == conf_before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert spark.streams.active == []


def test_caller_config_takes_precedence_over_defaults(spark):
    caller_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with session_defaults(
        spark,
        {
            "spark.sql.shuffle.partitions": "77",
            "spark.sql.files.maxRecordsPerFile": "5",
        },
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == caller_partitions
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"


def test_default_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with session_defaults(spark, {key: "5"}):
            stack.enter_context(session_defaults(spark, {key: "5"}))
        assert spark.conf.get(key, None) == "5"
    assert spark.conf.get(key, None) is None


def test_concurrent_failure_is_raised_only_after_other_steps_finish(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(5).count())
        )
    assert row_counts == [5]
