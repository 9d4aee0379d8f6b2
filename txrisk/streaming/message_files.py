"""Incrementally load daily JSON Lines dumps of the payment topic, processing each file once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import DateType
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.predicates import all_not_null, is_high_value
from txrisk.operators.messages import parse_payloads, decode_reject_reason
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.schemas import DECODED_SCHEMA, STRING_TYPE, schema
from txrisk.sinks.batches import BatchFolders
from txrisk.sources.replay import UNLIMITED_FILE_AGE
from txrisk.streaming.run import MicroBatch, StreamRun

_LINE_SCHEMA = schema(value=STRING_TYPE, arrival_date=DateType())
_LOADED_SCHEMA = schema(DECODED_SCHEMA, arrival_date=DateType())
_QUARANTINED_SCHEMA = schema(
    arrival_date=DateType(),
    file_name=STRING_TYPE,
    reject_reason=STRING_TYPE,
    payload=STRING_TYPE,
)


class MessageFileLoader:
    """Loads text files from folders `arrival_date=YYYY-MM-DD` into the tables `loaded` and `quarantined`."""

    def __init__(self, spark: SparkSession, dump_dir: str, output_dir: str):
        self._spark, self._dump_dir = spark, dump_dir
        self.loaded = BatchFolders(spark, f"{output_dir}/loaded", _LOADED_SCHEMA)
        self.quarantined = BatchFolders(
            spark, f"{output_dir}/quarantined", _QUARANTINED_SCHEMA
        )

    def start(self, config: StreamRun, files_per_batch: int = 10_000) -> StreamingQuery:
        """Start loading all files not yet processed under this checkpoint, regardless of file age."""
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        reader = self._spark.readStream.schema(_LINE_SCHEMA).options(**options)
        lines = reader.text(self._dump_dir).selectExpr(
            "arrival_date", "value AS payload", "_metadata.file_name"
        )

        def load_batch(batch: MicroBatch) -> None:
            self.loaded.write(
                batch.number,
                batch.rows.filter(all_not_null("event_time")).select(
                    *_LOADED_SCHEMA.names
                ),
            )
            rejected = batch.rows.filter(~all_not_null("event_time")).withColumn(
                "reject_reason", decode_reject_reason()
            )
            self.quarantined.write(
                batch.number, rejected.select(*_QUARANTINED_SCHEMA.names)
            )

        parsed = parse_payloads(lines)
        return config.each_batch(
            parsed.withColumn(
                "payload", when(~all_not_null("event_time"), col("payload"))
            ),
            load_batch,
        )

    def daily_counts(self, policy: Policy = DEFAULT_POLICY) -> DataFrame:
        """Return the total, loaded, quarantined and high-value line counts so far for each arrival date."""
        lines = self.loaded.read().unionByName(
            self.quarantined.read(), allowMissingColumns=True
        )
        return lines.groupBy("arrival_date").agg(
            count("*").alias("lines"),
            count("event_time").alias("loaded"),
            count("reject_reason").alias("quarantined"),
            count_if(is_high_value(policy)).alias("high_value"),
        )
