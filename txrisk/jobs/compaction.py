"""Compact the lake's overlapping extracts into one table partitioned by event date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import DateType

from txrisk.functions.clock import utc_date
from txrisk.functions.money import exact_sum
from txrisk.operators.keys import get_first_per_key, join_null_safe
from txrisk.schemas import EXTRACT_SCHEMA, schema
from txrisk.session import PARQUET_DEFAULTS, session_defaults
from txrisk.sinks.lake import PARTITION_COLUMNS, Lake

COMPACTED_SCHEMA = schema(EXTRACT_SCHEMA, event_date=DateType())


def compact_lake(lake: Lake, target_path: str) -> DataFrame:
    """Deduplicate transactions, write the version from the latest extract, and return statistics per date.

    The lake is not modified. Rerunning overwrites each date partition with the same rows.
    """
    lake_df = lake.read().withColumn("event_date", utc_date("event_time"))
    spark = lake_df.sparkSession
    deduped_df = get_first_per_key(
        lake_df, ["transaction_id"], [-col(name) for name in PARTITION_COLUMNS]
    )
    output_df = deduped_df.select(*COMPACTED_SCHEMA.names).hint(
        "rebalance", "event_date"
    )
    writer = output_df.sortWithinPartitions(
        "event_date", "event_time"
    ).write.partitionBy("event_date")
    with session_defaults(spark, PARQUET_DEFAULTS):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            target_path
        )

    lake_counts = lake_df.groupBy("event_date").agg(count("*").alias("lake_rows"))
    compacted_df = spark.read.schema(COMPACTED_SCHEMA).parquet(target_path)
    compacted_totals = compacted_df.groupBy("event_date").agg(
        count("*").alias("row_count"), exact_sum("amount").alias("amount")
    )
    return (
        join_null_safe(lake_counts, compacted_totals, ["event_date"], "left")
        .fillna(0)
        .selectExpr(
            "event_date",
            "lake_rows",
            "row_count",
            "lake_rows - row_count AS copies_removed",
            "double(amount)",
        )
    )
