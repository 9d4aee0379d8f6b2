"""Helpers for building small test inputs. All payments, cardholders and messages are synthetic."""

import itertools
import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from txrisk.sources.tables import TABLE_SCHEMAS, table_path
from txrisk.streaming.memory import ExpiringStateStore
from txrisk.streaming.run import MicroBatch, StreamRun

START = datetime(2026, 3, 8, 0, 0, tzinfo=UTC)
TICK = timedelta(microseconds=1)

_message_ids = itertools.count(1)


def at_minute(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after `START`."""
    return START + timedelta(minutes=minutes)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, UTC)) // TICK


def delivery(
    transaction_id: str | None,
    minute: float = 0,
    location: str | None = "UK",
    **overrides,
) -> dict:
    """Build a transaction history row whose arrival time defaults to its event time."""
    return {
        "message_id": next(_message_ids),
        "transaction_id": transaction_id,
        "user_id": "U1",
        "event_time": at_minute(minute),
        "merchant_category": "Fuel",
        "amount": 10.0,
        "location": location,
        "arrived_at": at_minute(minute),
        **overrides,
    }


def raw_record(payload: bytes | str | None, minute: float = 0) -> dict:
    payload = payload.encode() if isinstance(payload, str) else payload
    return {
        "message_id": next(_message_ids),
        "arrived_at": at_minute(minute),
        "payload": payload,
    }


def record(
    transaction_id: str | None,
    minute: float = 0,
    location: str | None = "UK",
    **overrides,
) -> dict:
    """Build a topic record with a `delivery` serialised as its JSON payload."""
    fields = delivery(transaction_id, minute, location, **overrides)
    envelope = {name: fields.pop(name) for name in ("message_id", "arrived_at")}
    fields.setdefault("timestamp", fields.pop("event_time").isoformat())
    return {**envelope, "payload": json.dumps(fields).encode()}


def landed_row(
    transaction_id: str, minute: float = 0, amount: str | None = "10", **overrides
) -> dict:
    """Build a landed-table row whose `created_at` defaults to its event time."""
    landed_fields = {
        "amount": amount and Decimal(amount),
        "created_at": at_minute(minute),
        **overrides,
    }
    return delivery(transaction_id, minute, **landed_fields)


def _table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_table(rows, schema), schema)


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all standard tables to `data_dir` and return its path. Tables not given in `rows` are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _table(rows.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(
        table_path(data_dir, table_name),
        schema=to_arrow_schema(TABLE_SCHEMAS[table_name]),
    ).to_pylist()


class FileStreamFeed:
    """A file stream source that tests append to one file at a time, so each job run reads just one new batch."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: StructType):
        source_dir.mkdir()
        self.folder, self._schema = source_dir, schema
        self.stream = spark.readStream.schema(schema).parquet(str(source_dir))

    def send(self, *rows: dict) -> None:
        pq.write_table(
            _table(rows, self._schema), self.folder / f"{next(_message_ids)}.parquet"
        )


def read_state_ids(spark: SparkSession, config: StreamRun) -> list[str]:
    """Return the sorted transaction ids that a stopped job holds in state for its next batch."""
    latest_batch_id = max(
        int(batch_dir.name.removeprefix("batch-"))
        for batch_dir in Path(config.checkpoint).glob("memory/batch-*")
    )
    state_df = ExpiringStateStore(
        spark, config, StructType().add("transaction_id", "string")
    ).recall(MicroBatch(latest_batch_id + 1, None, 0))
    return sorted(row.transaction_id for row in state_df.dropna().collect())


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Collect Spark job metrics for the block. The yielded object is populated on exit.

    `jobs` is the job count, `read` and `wrote` count file input and output rows, and `shuffled` counts shuffle write rows.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace(read=0, wrote=0, shuffled=0)
    scheduler = sc.dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, scheduler.numTotalJobs())
    job_infos = filter(
        None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    )
    for stage in map(
        sc.statusStore().lastStageAttempt,
        {stage_id for job in job_infos for stage_id in job.stageIds},
    ):
        metrics.read += stage.inputRecords()
        metrics.wrote += stage.outputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
    metrics.jobs = len(job_ids)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override the session configuration for the duration of the block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
