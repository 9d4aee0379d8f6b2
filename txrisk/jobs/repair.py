"""Repair the valid table from the archive: backfill missing rows and delete rows that are also in the fraud table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from txrisk.functions.money import to_money
from txrisk.operators.constraints import amount_out_of_range, too_long
from txrisk.operators.deliveries import CONTENT_COLUMNS, get_first_deliveries
from txrisk.operators.messages import to_json_message, with_wire_timestamp
from txrisk.operators.rules import filter_within_limit
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.schemas import (
    STORED_PAYMENT_SCHEMA,
    STRING_TYPE,
    VALID_TABLE_SCHEMA,
    schema,
)
from txrisk.sinks.landed import ParquetTable
from txrisk.storage import SharedPath, all_or_nothing

CHANGES_SCHEMA = schema(VALID_TABLE_SCHEMA, action=STRING_TYPE)


def compute_repair_changes(
    history_df: DataFrame,
    valid_df: DataFrame,
    fraud_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the change set for the valid table: full rows with `action` set to 'inserted' or 'deleted'."""
    landed_ids = valid_df.select("transaction_id").unionByName(
        fraud_df.select("transaction_id")
    )
    candidates_df = filter_within_limit(
        get_first_deliveries(history_df, *CONTENT_COLUMNS), policy
    )
    storable_df = candidates_df.filter(
        ~amount_out_of_range() & ~too_long(STORED_PAYMENT_SCHEMA.names)
    )
    missing_df = with_wire_timestamp(
        storable_df.join(landed_ids, "transaction_id", "left_anti")
    )
    inserts_df = missing_df.withColumns(
        {
            "raw_json": to_json_message(missing_df),
            "amount": to_money(col("amount")),
            "created_at": current_timestamp(),
            "action": lit("inserted"),
        }
    )
    deletes_df = valid_df.join(fraud_df, "transaction_id", "left_semi").withColumn(
        "action", lit("deleted")
    )
    return inserts_df.select(*CHANGES_SCHEMA.names).unionByName(
        deletes_df.select(*CHANGES_SCHEMA.names)
    )


class TableRepair:
    """A repaired copy of the valid table in `output_dir/table`, with its change set in `output_dir/changes`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._folder = spark, output_dir
        self.table = ParquetTable(spark, f"{output_dir}/table", VALID_TABLE_SCHEMA)

    def changes(self) -> DataFrame:
        return self._spark.read.schema(CHANGES_SCHEMA).parquet(
            f"{self._folder}/changes"
        )

    def merge(
        self,
        history_df: DataFrame,
        valid_df: DataFrame,
        fraud_df: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        """Write the repaired table and change set atomically, using a single rename. `valid_df` is only read."""
        with all_or_nothing(SharedPath(self._spark, self._folder)) as staging:
            staged = TableRepair(self._spark, staging.path)
            compute_repair_changes(
                history_df, valid_df, fraud_df, policy
            ).write.parquet(f"{staging.path}/changes")
            unchanged_df = valid_df.join(
                staged.changes().filter("action = 'deleted'"),
                "transaction_id",
                "left_anti",
            )
            inserts_df = staged.changes().filter("action = 'inserted'").drop("action")
            staged.table.create(
                unchanged_df.select(*VALID_TABLE_SCHEMA.names).unionByName(inserts_df)
            )

    def outcome(self) -> DataFrame:
        """Return every transaction in the original or repaired table, labelled 'kept', 'inserted' or 'deleted'."""
        changes_df = self.changes()
        unchanged_df = (
            self.table.read()
            .join(changes_df, "transaction_id", "left_anti")
            .withColumn("action", lit("kept"))
        )
        return unchanged_df.unionByName(changes_df).select(
            *STORED_PAYMENT_SCHEMA.names, "action"
        )
