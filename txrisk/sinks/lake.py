"""Parquet data lake of valid transactions, partitioned by window end time in UTC."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, extract, lit, lpad
from pyspark.sql.types import IntegerType
from pyspark.sql.pandas.types import to_arrow_schema

from txrisk.functions.clock import timestamp_lit, to_utc_ntz
from txrisk.schemas import EXTRACT_SCHEMA, schema
from txrisk.session import PARQUET_DEFAULTS, session_defaults
from txrisk.storage import SharedPath

PARTITION_COLUMNS = ("year", "month", "day", "hour")


def _partition_values(window_end: Column | str) -> dict[str, Column]:
    return {
        col_name: extract(lit(col_name), to_utc_ntz(window_end))
        for col_name in PARTITION_COLUMNS
    }


def _padded_partition_columns() -> list[Column]:
    return [
        lpad(value.cast("string"), 4 if col_name == "year" else 2, "0").alias(col_name)
        for col_name, value in _partition_values("window_end").items()
    ]


class Lake:
    """The folders `valid_transactions/year=YYYY/month=MM/day=DD/hour=HH` below `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self.path = f"{output_dir}/valid_transactions"

    def write(self, extracts_df: DataFrame) -> None:
        """Overwrite only the partitions matching the `window_end` values in `extracts_df`.

        The rebalance hint splits large windows across multiple files. Each file is sorted by event time.
        """
        sorted_df = (
            extracts_df.select(*_padded_partition_columns(), *EXTRACT_SCHEMA.names)
            .hint("rebalance", *PARTITION_COLUMNS)
            .sortWithinPartitions(*PARTITION_COLUMNS, asc_nulls_last("event_time"))
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        with session_defaults(self._spark, PARQUET_DEFAULTS):
            writer.partitionBy(*PARTITION_COLUMNS).parquet(self.path)

    def write_empty(self, windows_df: DataFrame) -> None:
        """Overwrite the partition for each `window_end` with an empty Parquet file, in a single job.

        Spark's Parquet writer does not create empty partitions. The text writer copies bytes verbatim, so a
        prebuilt Parquet file is written as one line per partition, with its last byte as the line separator.
        """
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_schema(EXTRACT_SCHEMA).empty_table(), buffer)
        parquet_bytes = buffer.getvalue().to_pybytes()
        lines_df = (
            windows_df.select(*_padded_partition_columns())
            .distinct()
            .withColumn("line", lit(parquet_bytes[:-1]).cast("string"))
        )
        writer = (
            lines_df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
        )
        writer.text(self.path, compression="none", lineSep=parquet_bytes[-1:].decode())
        for part_file in SharedPath(self._spark, self.path).glob(
            "year=*/*/*/*/part-*.txt"
        ):
            part_file.move_to(
                SharedPath(
                    self._spark, f"{part_file.path.removesuffix('.txt')}.parquet"
                )
            )

    def read(self) -> DataFrame:
        """Read all rows, with the partition columns first."""
        table_schema = schema(
            EXTRACT_SCHEMA, **dict.fromkeys(PARTITION_COLUMNS, IntegerType())
        )
        return (
            self._spark.read.schema(table_schema)
            .parquet(self.path)
            .select(*PARTITION_COLUMNS, *EXTRACT_SCHEMA.names)
        )

    def read_window(self, window_end: int) -> DataFrame:
        """Read the partition for `window_end`. Partition pruning skips all others."""
        df = self.read()
        for col_name, value in _partition_values(timestamp_lit(window_end)).items():
            df = df.where(col(col_name) == value)
        return df
