"""Tests that evaluate models on held-out data and check for data leakage."""

import math
from collections import Counter
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from tests import by_hand
from tests.builders import (
    TICK,
    at_minute,
    delivery,
    landed_row,
    read_table_rows,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from txrisk.models.classifier import score_latest_week
from txrisk.plans import models
from txrisk.plans.messages import decode_transactions
from txrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def history(sample_dir) -> list[dict]:
    return read_table_rows(sample_dir, "tx_history")


@pytest.fixture(scope="module")
def labels(sample_dir) -> list[dict]:
    return read_table_rows(sample_dir, "fraud_labels")


def start_of_latest_week(history: list[dict]):
    return max(row["arrived_at"] for row in history).replace(
        hour=0, minute=0, second=0, microsecond=0
    ) - timedelta(6)


def scores(rows: list[dict]) -> dict[str, float]:
    return {row["transaction_id"]: row["score"] for row in rows}


def test_classifier_ranks_holdout_week_without_label_leakage(
    spark, sample_dir, history, labels, tmp_path
):
    tables = (
        read_table(spark, sample_dir, name) for name in ("tx_history", "fraud_labels")
    )
    scored = collect_dicts(score_latest_week(*tables, str(tmp_path)))

    holdout_start = start_of_latest_week(history)
    resolved_labels = by_hand.resolve_labels(labels)
    holdout_rows = [
        row
        for row in by_hand.first_deliveries(history)
        if holdout_start <= row["event_time"] < holdout_start + timedelta(7)
    ]
    holdout_labels = {
        row["transaction_id"]: resolved_labels.get(row["transaction_id"])
        for row in holdout_rows
    }
    assert {row["transaction_id"]: row["is_fraud"] for row in scored} == holdout_labels

    labeled_rows = [row for row in scored if row["is_fraud"] is not None]
    auc = by_hand.area_under_curve(scored)
    assert auc >= 0.8
    assert abs(fmean(row["score"] - row["is_fraud"] for row in labeled_rows)) <= 0.08
    assert spark.read.parquet(str(tmp_path / "quality")).first().auc == pytest.approx(
        auc, abs=1e-3
    )

    flipped_labels = [
        (
            {**row, "is_fraud": not row["is_fraud"]}
            if row["transaction_id"] in holdout_labels
            else row
        )
        for row in labels
    ]
    rerun_df = models.fraud_classifier(
        spark,
        write_tables(
            tmp_path / "flipped", tx_history=history, fraud_labels=flipped_labels
        ),
    )
    assert scores(collect_dicts(rerun_df)) == pytest.approx(scores(scored), abs=2e-6)


def test_anomaly_scores_detect_fraud_without_labels(
    spark, sample_dir, history, tmp_path
):
    scored = collect_dicts(models.anomaly_scores(spark, sample_dir))
    assert len(scored) == len(by_hand.first_deliveries(history))
    assert by_hand.area_under_curve(scored) >= 0.75
    assert scores(
        collect_dicts(
            models.anomaly_scores(spark, write_tables(tmp_path, tx_history=history))
        )
    ) == scores(scored)


def test_saved_model_scores_high_value_messages_higher(spark, sample_dir):
    scored = collect_dicts(models.stream_model_scoring(spark, sample_dir))
    high_value_mean, other_mean = (
        fmean(row["score"] for row in scored if row["high_value"] is flag)
        for flag in (True, False)
    )
    assert high_value_mean > other_mean


def test_identical_features_get_identical_scores_on_edge_case_messages(
    spark, awkward_dir, as_if_large
):
    feature_cols = ("amount", "merchant_category", "location", "event_time")
    messages = collect_dicts(decode_transactions(spark, awkward_dir))
    scores_by_id = {
        row["message_id"]: row["score"]
        for row in collect_dicts(models.stream_model_scoring(spark, awkward_dir))
    }
    assert len(scores_by_id) == len(messages) and all(
        0 <= score <= 1 for score in scores_by_id.values()
    )
    feature_score_pairs = {
        (repr([row[name] for name in feature_cols]), scores_by_id[row["message_id"]])
        for row in messages
    }
    assert len(feature_score_pairs) == len(dict(feature_score_pairs))


def test_every_edge_case_transaction_is_scored(
    spark, awkward_tables, awkward_dir, as_if_large
):
    anomalies = collect_dicts(models.anomaly_scores(spark, awkward_dir))
    assert len(anomalies) == len(by_hand.first_deliveries(awkward_tables["tx_history"]))
    assert all(math.isfinite(row["score"]) for row in anomalies)
    probabilities = scores(
        collect_dicts(models.fraud_classifier(spark, awkward_dir))
    ).values()
    assert probabilities and all(0 <= score <= 1 for score in probabilities)


def test_segments_are_compact_and_deterministic(spark, sample_dir):
    users = collect_tuples(models.user_segments(spark, sample_dir))
    charge_counts = Counter(
        row["user_id"]
        for row in read_table_rows(sample_dir, "valid_transactions")
        if row["user_id"] is not None and row["event_time"] and (row["amount"] or 0) > 0
    )
    assert {row[0]: row[1] for row in users} == {
        user: count for user, count in charge_counts.items() if count >= 3
    }

    features = np.array(
        [
            (math.log(count), mean_log_amount, night_share)
            for _, count, mean_log_amount, night_share, _ in users
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[-1] for row in users])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (features**2).sum()
    assert_rows_equal(models.user_segments(spark, sample_dir), users)


def test_forecast_beats_mean_baseline_without_holdout_leakage(
    spark, sample_dir, history, tmp_path
):
    holdout_start = start_of_latest_week(history)
    period = timedelta(hours=6)
    transactions = by_hand.first_deliveries(history, "merchant_category")
    volumes = Counter(
        (row["merchant_category"], (row["event_time"] - holdout_start) // period)
        for row in transactions
    )
    train_counts = Counter(
        row["merchant_category"]
        for row in transactions
        if row["event_time"] < holdout_start
    )
    num_train_periods = -min(i for _, i in volumes)

    forecasts = collect_tuples(models.window_volume_forecast(spark, sample_dir))
    expected = [
        (category, holdout_start + i * period, volumes[category, i])
        for category in train_counts
        for i in range(28)
    ]
    assert sorted(row[:3] for row in forecasts) == sorted(expected)
    baseline_error = sum(
        abs(actual - train_counts[category] / num_train_periods)
        for category, _, actual, _ in forecasts
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
        <= 0.9 * baseline_error
    )

    masked_history = [
        (
            {**row, "merchant_category": None}
            if row["event_time"] >= holdout_start
            else row
        )
        for row in history
    ]
    rerun_df = models.window_volume_forecast(
        spark, write_tables(tmp_path, tx_history=masked_history)
    )
    assert_rows_equal(
        rerun_df,
        [
            (category, window, 0, forecast)
            for category, window, _, forecast in forecasts
        ],
    )


def test_forecasts_and_segments_handle_edge_case_tables(spark, awkward_dir):
    forecasts = [
        row["forecast"]
        for row in collect_dicts(models.window_volume_forecast(spark, awkward_dir))
    ]
    assert forecasts and all(0 <= forecast < math.inf for forecast in forecasts)
    assert {
        row["segment"]
        for row in collect_dicts(models.user_segments(spark, awkward_dir))
    } == {0, 1, 2, 3}


def test_forecast_applies_exponential_decay_to_old_history(spark, tmp_path):
    history = [
        delivery(
            f"{category} {hour}", 60 * hour + 1440 * day, merchant_category=category
        )
        for category, day in (("old", 0), ("recent", 80))
        for hour in range(240)
    ]
    data_dir = write_tables(
        tmp_path, tx_history=[*history, delivery("latest", 1440 * 100)]
    )
    weekly_totals = dict(
        collect_tuples(
            models.window_volume_forecast(spark, data_dir)
            .groupBy("merchant_category")
            .sum("forecast")
        )
    )
    assert (
        weekly_totals["old"]
        == pytest.approx(weekly_totals["recent"] * 0.5 ** (80 / 56), rel=0.01)
        and weekly_totals["old"] > 5
    )


def test_user_profile_has_mean_log_amount_and_share_before_6am(spark, tmp_path):
    charges = [
        landed_row("a", 0, "1"),
        landed_row("b", 0, "10", event_time=at_minute(360) - TICK),
        landed_row("c", 360, "100"),
    ]
    excluded_rows = [
        landed_row("refund", 0, "-5"),
        landed_row("undated", 0, "7", event_time=None),
        landed_row("few", user_id="U2"),
    ]
    profiles_df = models.user_segments(
        spark, write_tables(tmp_path, valid_transactions=charges + excluded_rows)
    )
    assert_rows_equal(profiles_df, [("U1", 3, math.log(10), 2 / 3, 0)])


def test_each_user_gets_own_segment_when_fewer_users_than_segments(spark, tmp_path):
    charges = [
        landed_row(f"{amount}/{i}", amount=amount, user_id=amount)
        for amount in "19"
        for i in range(3)
    ]
    segments_df = models.user_segments(
        spark, write_tables(tmp_path, valid_transactions=charges)
    )
    assert len({row["segment"] for row in collect_dicts(segments_df)}) == 2
