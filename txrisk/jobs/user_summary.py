"""Per-cardholder summary table, updated incrementally with each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, zeroifnull
from pyspark.sql.types import DecimalType

from txrisk.functions.clock import timestamp_lit
from txrisk.functions.predicates import all_not_null
from txrisk.operators.reconcile import ROUTE_TOTAL_COLUMNS, route_total_aggregates
from txrisk.schemas import LONG_TYPE, TIMESTAMP_TYPE, STRING_TYPE, schema
from txrisk.sinks.batches import KeyedTable

_TOTAL_TYPE = DecimalType(28, 2)
SUMMARY_SCHEMA = schema(
    user_id=STRING_TYPE,
    valid_count=LONG_TYPE,
    valid_amount=_TOTAL_TYPE,
    fraud_count=LONG_TYPE,
    fraud_amount=_TOTAL_TYPE,
    first_event_time=TIMESTAMP_TYPE,
    last_event_time=TIMESTAMP_TYPE,
)


class UserSummary:
    """Counts, sums and first and last event times per cardholder, stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, SUMMARY_SCHEMA, ["user_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, load_number: int, landed_df: DataFrame) -> bool:
        """Merge a load of rows from `union_landed_tables` into the summary.

        Load numbers must increase; a repeated number is a no-op and returns False.
        Earlier loads are not reread, and only the cardholders in this load are upserted.
        """
        increment = landed_df.filter(all_not_null("user_id")).groupBy("user_id")
        increment = increment.agg(
            *route_total_aggregates(),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        existing_df = self._table.newest(
            self._table.written_rows().join(increment, "user_id", "left_semi")
        )
        merged_df = (
            existing_df.unionByName(increment)
            .groupBy("user_id")
            .agg(
                *(
                    F.sum(name).cast(SUMMARY_SCHEMA[name].dataType).alias(name)
                    for name in ROUTE_TOTAL_COLUMNS
                ),
                F.min("first_event_time").alias("first_event_time"),
                F.max("last_event_time").alias("last_event_time"),
            )
        )
        return self._table.upsert(load_number, merged_df)


def split_by_landing_time(landed_df: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split landed rows into `num_loads` equal time ranges. Rows with a null `created_at` go into the first."""
    micros = unix_micros("created_at")
    min_micros, max_micros = landed_df.agg(
        zeroifnull(F.min(micros)), zeroifnull(F.max(micros))
    ).first()
    bounds = [
        min_micros + (max_micros + 1 - min_micros) * i // num_loads
        for i in range(num_loads + 1)
    ]
    created_at = col("created_at")
    predicates = [
        (created_at >= timestamp_lit(start)) & (created_at < timestamp_lit(end))
        for start, end in zip(bounds, bounds[1:])
    ]
    predicates[0] |= created_at.isNull()
    return [landed_df.filter(predicate) for predicate in predicates]
