"""Readers for the standard tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txrisk import schemas
from txrisk.sources.replay import replay, stream_files
from txrisk.storage import new_scratch_path

TABLE_SCHEMAS = {
    "tx_messages": schemas.RECORD_SCHEMA,
    "alert_messages": schemas.RECORD_SCHEMA,
    "valid_messages": schemas.RECORD_SCHEMA,
    "tx_history": schemas.HISTORY_SCHEMA,
    "merchant_payments": schemas.MERCHANT_PAYMENTS_SCHEMA,
    "valid_transactions": schemas.VALID_TABLE_SCHEMA,
    "fraud_transactions": schemas.FRAUD_TABLE_SCHEMA,
    "fraud_labels": schemas.LABELS_SCHEMA,
    "reconciliation_runs": schemas.RUNS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table with its declared schema, from either a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table as a stream, for jobs whose result does not depend on row order."""
    return stream_files(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int | None = None,
    end_mark: bool = False,
) -> DataFrame:
    """Replay the table as a stream in arrival order; see `replay`."""
    replay_dir = new_scratch_path(spark, "replay")
    return replay(
        spark,
        table_path(data_dir, table_name),
        TABLE_SCHEMAS[table_name],
        replay_dir,
        num_batches,
        end_mark,
    )


def read_landed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the valid and fraud transaction tables."""
    return read_table(spark, data_dir, "valid_transactions"), read_table(
        spark, data_dir, "fraud_transactions"
    )
