"""Tests for physical plan properties that query results on small tables cannot reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from txrisk.plans.catalog import QUERIES

# Queries logically defined by a non-equi join or a cross join with a list of values.
_JOIN_QUERIES = [
    "alert_context",
    "flag_travel_pairwise",
    "fraud_by_merchant",
    "fraud_trend",
    "lateness_profile",
    "learned_category_thresholds",
    "reconcile_backfill",
    "run_coverage",
    "threshold_sweep",
    "travel_window_sweep",
    "velocity_features",
]


@pytest.fixture
def plan_of(spark, awkward_dir, as_if_large, capsys, monkeypatch):
    """Return a function that captures a named query's plan, preceded by the plans of its intermediate writes."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain("formatted")
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    def explain_query(name: str) -> str:
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", _JOIN_QUERIES)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["decode_transactions", "flag_high_value", "valid_by_amount", "raw_json_audit"],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert count_operators(plan_of(name), "Exchange") == 0


@pytest.mark.parametrize(
    "name", ["decode_transactions", "quality_profile", "message_schema_drift"]
)
def test_each_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize("name", ["review_sample", "top_alerted_users"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_backfill",
        "run_coverage",
        "transaction_audit_trail",
        "fraud_rate_rollup",
    ],
)
def test_unused_raw_json_column_is_pruned(plan_of, name):
    assert "raw_json" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("valid_by_amount", "LessThanOrEqual(amount,5000.0)"),
        ("extract_window", "GreaterThanOrEqual(created_at,"),
        ("reconciliation_reports", "GreaterThanOrEqual(created_at,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)
