"""Tests that sketches and samples stay within their stated error bounds."""

import math
import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests.builders import FileStreamFeed, delivery, read_table_rows
from tests.compare import assert_rows_equal, collect_dicts, run_sql, collect_tuples
from txrisk.operators import casework, sketches
from txrisk.plans import insight, rules, streams
from txrisk.plans.casework import review_sample
from txrisk.schemas import HISTORY_SCHEMA
from txrisk.sinks.batches import BatchFolders
from txrisk.sources.tables import read_table
from txrisk.streaming.run import StreamRun, await_jobs
from txrisk.streaming.users import start_user_counting


@pytest.fixture(params=["large sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return (
        awkward_dir
        if request.param == "awkward"
        else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )


def test_approx_travel_windows_match_exact_windows(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in collect_tuples(run_sql(rules.TRAVEL_WINDOWS_SQL, data_dir))
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_tuples(rules.travel_windows_approx(spark, data_dir))
    }
    assert {key: size for key, (_, size) in estimated.items()} == {
        key: size for key, (_, size) in exact.items()
    }
    within_tolerance = [
        abs(estimated[key][0] - countries) <= max(1, 0.15 * countries)
        for key, (countries, _) in exact.items()
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_approx_distinct_users_are_within_five_percent(spark, data_dir):
    user_ids = defaultdict(list)
    for source in ("valid_transactions", "fraud_transactions"):
        for row in read_table_rows(data_dir, source):
            if row["user_id"] is not None and (created_at := row["created_at"]):
                window_start = created_at.replace(
                    hour=created_at.hour // 6 * 6, minute=0, second=0, microsecond=0
                )
                for period in (
                    ("window", window_start),
                    ("day", window_start.replace(hour=0)),
                    ("all", None),
                ):
                    user_ids[source, *period].append(row["user_id"])

    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(insight.distinct_users_approx(spark, data_dir))
    }
    assert estimates == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in user_ids.items()
    }


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    amounts = defaultdict(list)
    for row in read_table_rows(data_dir, "tx_history"):
        if row["amount"] is not None and math.isfinite(row["amount"]):
            amounts[row["merchant_category"]].append(row["amount"])

    estimates = collect_tuples(insight.amount_quantiles_approx(spark, data_dir))
    assert len(estimates) == len(amounts) * len(sketches.QUANTILES)
    for category, quantile, size, above_limit, amount in estimates:
        sorted_amounts = sorted(amounts[category])
        assert (size, above_limit) == (
            len(sorted_amounts),
            len(sorted_amounts) - bisect_right(sorted_amounts, 5000),
        )
        assert amount in sorted_amounts
        assert bisect_left(sorted_amounts, amount) <= (quantile + 0.0005) * size + 1
        assert bisect_right(sorted_amounts, amount) >= (quantile - 0.0005) * size - 1


def test_heavy_hitters_include_frequent_users_and_exclude_infrequent_users(
    spark, data_dir
):
    counts = Counter(
        row["user_id"]
        for row in read_table_rows(data_dir, "tx_history")
        if row["user_id"] is not None
    )
    total = counts.total()
    heavy_hitters = collect_tuples(streams.heavy_users_approx(spark, data_dir))
    assert {user for user, count in counts.items() if count >= 0.004 * total} <= {
        row[0] for row in heavy_hitters
    }
    for user, estimate, reported_total in heavy_hitters:
        assert reported_total == total and counts[user] >= 0.003 * total
        assert abs(estimate - counts[user]) <= 0.001 * total


def test_user_counters_stay_within_capacity_as_new_users_arrive(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path / "in", HISTORY_SCHEMA)
    config = StreamRun(str(tmp_path / "checkpoint"))
    sink = BatchFolders(
        spark, str(tmp_path / "counters"), sketches.USER_COUNTERS_SCHEMA
    )
    for batch_id in range(3):
        users = ["busy"] * 30 + [f"U{batch_id}.{i % 35}" for i in range(70)]
        feed.send(*(delivery("t", user_id=user) for user in users))
        await_jobs(start_user_counting(feed.stream, sink, config, capacity=9))

    counters = dict(collect_tuples(sink.read([2])))
    assert counters.pop(None) == 300 and len(counters) <= 9
    assert 90 - 300 / 10 <= counters["busy"] <= 90


def test_stratified_sample_is_uniform_and_weighted_by_group_size(spark, data_dir):
    def get_group_key(row: dict) -> str:
        return repr(
            (row["created_at"] and row["created_at"].date(), row["merchant_category"])
        )

    valid_pdf = pd.DataFrame(
        {**row, "group": get_group_key(row)}
        for row in read_table_rows(data_dir, "valid_transactions")
    )
    groups = (
        valid_pdf.astype({"amount": float}).set_index("transaction_id").groupby("group")
    )
    sizes = groups.size()
    draws = defaultdict(list)
    sampled_rows = collect_dicts(review_sample(spark, data_dir))
    for row in sampled_rows:
        group = repr((row["landing_date"], row["merchant_category"]))
        draws[group].append(row["draw"])
        assert (row["group_rows"], row["weight"]) == (
            sizes[group],
            sizes[group] / min(20, sizes[group]),
        )
    assert all(
        sorted(draws[group]) == list(range(1, min(20, size) + 1))
        for group, size in sizes.items()
    )

    for column in ("amount", "created_at"):
        percentile_ranks = (groups[column].rank(na_option="top") - 0.5) / groups[
            "group"
        ].transform("size")
        assert abs(
            percentile_ranks[[row["transaction_id"] for row in sampled_rows]].mean()
            - 0.5
        ) <= 2 / math.sqrt(len(sampled_rows))


def test_sample_is_independent_of_row_order(spark, awkward_dir):
    valid_df = read_table(spark, awkward_dir, "valid_transactions")
    assert_rows_equal(
        casework.sample_for_review(valid_df.repartition(5)),
        collect_tuples(casework.sample_for_review(valid_df)),
    )
