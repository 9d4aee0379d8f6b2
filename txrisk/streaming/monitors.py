"""Streaming jobs that can run alongside the detector, each writing to its own output directory.

Each job takes a stream of deliveries in arrival order, read from the archive or decoded from the payment topic.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators import sketches
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.schemas import DELIVERY_SCHEMA, HISTORY_SCHEMA
from txrisk.sinks.batches import BatchFolders, KeyedTable
from txrisk.storage import new_scratch_path
from txrisk.streaming import live_tables, retries, travel_pairs, users, windows
from txrisk.streaming.run import StreamRun, await_jobs


class Monitor(NamedTuple):
    """A started streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        await_jobs(self.query)
        return self.read()


def run_once(
    start_monitor: Callable[..., Monitor], stream: DataFrame, *args: object
) -> DataFrame:
    """Run a job to completion on a bounded stream, in a new scratch directory, and return its output."""
    scratch_dir = new_scratch_path(stream.sparkSession, start_monitor.__name__)
    return start_monitor(
        stream, *args, f"{scratch_dir}/output", StreamRun(f"{scratch_dir}/checkpoint")
    ).result()


def appended(stream: DataFrame, folder: str, run: StreamRun) -> Monitor:
    """Append a stream's rows to a Parquet table."""
    reader = stream.sparkSession.read.schema(stream.schema)
    return Monitor(run.to_parquet(stream, folder), lambda: reader.parquet(folder))


def kept_current(
    aggregate: DataFrame, keys: Sequence[str], folder: str, run: StreamRun
) -> Monitor:
    """Materialize a streaming aggregate as a table by upserting the groups updated in each batch."""
    table = KeyedTable(aggregate.sparkSession, folder, aggregate.schema, keys)
    return Monitor(run.each_update(aggregate, table.upsert), table.read)


def travel_windows(
    deliveries: DataFrame, folder: str, run: StreamRun, policy: Policy = DEFAULT_POLICY
) -> Monitor:
    """Write tumbling windows that contain multiple countries, as each window closes."""
    return appended(
        windows.aggregate_travel_windows(deliveries, policy, run.disorder), folder, run
    )


def bursts(
    deliveries: DataFrame, folder: str, run: StreamRun, policy: Policy = DEFAULT_POLICY
) -> Monitor:
    """Write sliding windows that contain a burst of transactions on one card, as each window closes."""
    return appended(
        windows.aggregate_burst_windows(deliveries, policy, run.disorder), folder, run
    )


def pair_alerts(
    deliveries: DataFrame, folder: str, run: StreamRun, policy: Policy = DEFAULT_POLICY
) -> Monitor:
    """Write impossible-travel alerts based on the time between payments, as soon as a second country appears."""
    alerts_sink = BatchFolders(deliveries.sparkSession, folder, DELIVERY_SCHEMA)
    return Monitor(
        travel_pairs.start_travel_pair_alerts(deliveries, alerts_sink, run, policy),
        alerts_sink.read,
    )


def strict_release(
    deliveries: DataFrame, folder: str, run: StreamRun, policy: Policy = DEFAULT_POLICY
) -> Monitor:
    """Write payments to `released` once no rule can flag them, and route late payments to `late`."""
    released_sink = BatchFolders(
        deliveries.sparkSession, f"{folder}/released", DELIVERY_SCHEMA
    )
    late_sink = BatchFolders(deliveries.sparkSession, f"{folder}/late", HISTORY_SCHEMA)
    return Monitor(
        travel_pairs.start_strict_release(
            deliveries, released_sink, late_sink, run, policy
        ),
        released_sink.read,
    )


def retry_filter(deliveries: DataFrame, folder: str, run: StreamRun) -> Monitor:
    """Write deliveries with producer retries removed."""
    sink = BatchFolders(deliveries.sparkSession, folder, HISTORY_SCHEMA)
    return Monitor(retries.start_retry_filter(deliveries, sink, run), sink.read)


def last_seen(deliveries: DataFrame, folder: str, run: StreamRun) -> Monitor:
    """Maintain a table of each cardholder's last known country."""
    return kept_current(live_tables.get_last_seen(deliveries), ["user_id"], folder, run)


def heavy_users(deliveries: DataFrame, folder: str, run: StreamRun) -> Monitor:
    """Track the most frequent users (heavy hitters) in the stream."""
    counters_sink = BatchFolders(
        deliveries.sparkSession, folder, sketches.USER_COUNTERS_SCHEMA
    )
    query = users.start_user_counting(deliveries, counters_sink, run)
    return Monitor(
        query,
        lambda: sketches.find_heavy_hitters(
            counters_sink.read(counters_sink.numbers()[-1:])
        ),
    )
