"""Queries that audit, repair and summarise the two landed tables."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.repair import TableRepair
from txrisk.jobs.user_summary import UserSummary, split_by_landing_time
from txrisk.operators import audit
from txrisk.operators.reconcile import cast_amounts_to_double, union_landed_tables
from txrisk.plans import sql_parts as sql
from txrisk.schemas import STORED_PAYMENT_SCHEMA
from txrisk.sources.tables import read_landed, read_table
from txrisk.storage import new_scratch_path

RECONCILE_CHECK_SQL = f"""
WITH ingress AS (SELECT transaction_id, arrived_at, {sql.DECIMAL_AMOUNT} AS amount FROM {sql.FIRST_DELIVERIES}),
ids AS (SELECT transaction_id FROM ingress UNION SELECT transaction_id FROM {sql.LANDED_ROWS})
SELECT {sql.time_bucket("coalesce(i.arrived_at, least(v.created_at, f.created_at))")} AS window_start,
    count(i.transaction_id) AS ingress_count,
    count(v.transaction_id) AS valid_count,
    count(f.transaction_id) AS fraud_count,
    count(*) FILTER (v.transaction_id = f.transaction_id) AS overlap_count,
    count(*) FILTER (v.transaction_id IS NULL AND f.transaction_id IS NULL) AS missing_count,
    count(*) FILTER (i.transaction_id IS NULL) AS unsourced_count,
    coalesce(sum(i.amount), 0)::DOUBLE AS ingress_amount,
    (coalesce(sum(v.amount), 0) + coalesce(sum(f.amount), 0))::DOUBLE AS landed_amount,
    ingress_amount = landed_amount AND overlap_count + missing_count + unsourced_count = 0 AS balanced
FROM ids
LEFT JOIN ingress i ON i.transaction_id = ids.transaction_id
LEFT JOIN valid_transactions v ON v.transaction_id = ids.transaction_id
LEFT JOIN fraud_transactions f ON f.transaction_id = ids.transaction_id
GROUP BY 1
"""


def reconcile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transaction counts and amounts between the archive and the landed tables per six-hour window.

    A transaction is missing if it is only in the archive, unsourced if it landed but is not in the archive, and
    an overlap if it is in both landed tables. A window is `balanced` if it has none of these and the sums match.
    """
    return audit.check_balance(
        read_table(spark, data_dir, "tx_history"), *read_landed(spark, data_dir)
    )


TRANSACTION_AUDIT_TRAIL_SQL = f"""
WITH sightings AS (SELECT * FROM {sql.LANDED_ROWS} UNION ALL BY NAME SELECT transaction_id, arrived_at FROM tx_history)
SELECT transaction_id,
    ['not_landed', 'valid', 'fraud', 'both'][1 + {sql.VALID_COUNT} + 2 * {sql.FRAUD_COUNT}] AS status,
    count(arrived_at) AS deliveries,
    min(arrived_at) AS first_arrived_at,
    max(created_at) FILTER (source = 'valid_transactions') AS valid_created_at,
    max(created_at) FILTER (source = 'fraud_transactions') AS fraud_created_at,
    max(fraud_type) AS fraud_type,
    first(amount ORDER BY source NULLS LAST) AS landed_amount
FROM sightings WHERE transaction_id IS NOT NULL GROUP BY 1
"""


def transaction_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transaction from its deliveries to the tables it landed in.

    `status` is 'valid', 'fraud', 'both' or 'not_landed'. For 'both', the amount comes from the fraud table.
    """
    return audit.build_audit_trail(
        read_table(spark, data_dir, "tx_history"), *read_landed(spark, data_dir)
    )


MISROUTED_TRANSACTIONS_SQL = f"""
WITH judged AS (
    SELECT transaction_id, bool_or(coalesce(amount > 5000, false)) AS high_value, bool_or(hit) AS impossible_travel
    FROM (SELECT *, {sql.IS_TUMBLING_HIT} AS hit FROM tx_history) SEMI JOIN {sql.LANDED_ROWS} USING (transaction_id) GROUP BY 1
)
SELECT judged.*, fraud_type AS stored_type, CASE
    WHEN stored.transaction_id IS NULL THEN if(high_value OR impossible_travel, 'missed_alert', NULL)
    WHEN NOT high_value AND NOT impossible_travel THEN 'unfounded_alert'
    WHEN fraud_type = 'HIGH_VALUE' AND high_value THEN NULL
    WHEN fraud_type = 'IMPOSSIBLE_TRAVEL' AND impossible_travel THEN NULL
    ELSE 'other_type' END AS finding
FROM judged LEFT JOIN fraud_transactions stored ON stored.transaction_id = judged.transaction_id
WHERE finding IS NOT NULL
"""


def misrouted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed transactions whose table or fraud type disagrees with the current rules applied to the archive.

    `high_value` and `impossible_travel` are the recomputed rule flags; `stored_type` comes from the fraud table.
    Run this after changing a rule, or to validate a warehouse populated by another deployment.
    """
    return audit.find_rule_mismatches(
        read_table(spark, data_dir, "tx_history"), *read_landed(spark, data_dir)
    )


_STORED_ROWS_SQL = f"(SELECT source, created_at, stored, encode(raw_json) AS payload FROM {sql.LANDED_ROWS} stored)"
_DIFFERENCES_SQL = ", ".join(
    f"if({name} IS DISTINCT FROM stored.{name}, '{name}', NULL)"
    for name in STORED_PAYMENT_SCHEMA.names
)

RAW_JSON_AUDIT_SQL = f"""
SELECT * FROM (
    SELECT source, stored.transaction_id AS transaction_id,
        unnest(if(is_object, [{_DIFFERENCES_SQL}], ['raw_json'])) AS column_name, created_at
    FROM (SELECT * REPLACE ({sql.DECIMAL_AMOUNT} AS amount) FROM {sql.parse_records(_STORED_ROWS_SQL)})
) WHERE column_name IS NOT NULL
"""


def raw_json_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect modified landed rows by re-parsing `raw_json` and comparing it with the stored columns.

    Returns one row per mismatched column, or a single 'raw_json' row if the payload is not a JSON object.
    """
    return audit.find_modified_columns(
        union_landed_tables(*read_landed(spark, data_dir))
    )


LATE_LANDING_RESTATEMENT_SQL = f"""
SELECT source, {sql.time_bucket("event_time")} AS event_window, {sql.time_bucket("created_at")} AS landing_window,
    ({sql.seconds_between("event_window", "landing_window")} / 21600)::BIGINT AS windows_late,
    count(*) AS row_count, {sql.TOTAL_AMOUNT} AS amount
FROM {sql.LANDED_ROWS} GROUP BY 1, 2, 3
"""


def late_landing_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and amounts by table, event-time window and landing-time window.

    Reports are based on landing time, so rows with a non-zero `windows_late` were reported outside their
    event-time window.
    """
    return audit.restate_by_event_time(
        union_landed_tables(*read_landed(spark, data_dir))
    )


LANDING_LATENCY_SQL = f"""
WITH ranked AS (
    SELECT source, fraud_type, {sql.seconds_between("event_time", "created_at")} AS latency,
        100 * count(*) OVER (PARTITION BY source, fraud_type ORDER BY latency)
            // count(*) OVER (PARTITION BY source, fraud_type) AS reached
    FROM {sql.LANDED_ROWS} WHERE latency IS NOT NULL
)
SELECT source, fraud_type, count(*) AS row_count, count(*) FILTER (latency < 1) AS under_one_second,
    min(latency) FILTER (reached >= 50) AS p50_seconds, min(latency) FILTER (reached >= 95) AS p95_seconds,
    min(latency) FILTER (reached >= 99) AS p99_seconds, max(latency) AS max_seconds
FROM ranked GROUP BY 1, 2
"""


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of event-to-landing latency in seconds, per table and fraud type.

    `under_one_second` counts the rows that met the latency target. Future-dated payments have negative latency.
    """
    return audit.compute_latency_percentiles(
        union_landed_tables(*read_landed(spark, data_dir))
    )


WAREHOUSE_REPAIR_MERGE_SQL = f"""
SELECT {sql.PAYMENT_COLUMNS}, if(transaction_id IN (SELECT transaction_id FROM fraud_transactions), 'deleted', 'kept') AS action
FROM valid_transactions
UNION ALL
SELECT transaction_id, user_id, event_time, merchant_category, {sql.DECIMAL_AMOUNT}, location, 'inserted'
FROM {sql.FIRST_DELIVERIES} ANTI JOIN {sql.LANDED_ROWS} USING (transaction_id)
WHERE amount <= 5000 AND {sql.DECIMAL_AMOUNT} IS NOT NULL AND NOT {sql.EXCEEDS_MAX_LENGTH}
"""


def warehouse_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the valid table and return each row with its merge action: kept, inserted or deleted.

    Archived transactions within the amount limit that are missing from both tables are inserted. Rows that also
    exist in the fraud table are deleted to prevent double counting.
    """
    repair = TableRepair(spark, new_scratch_path(spark, "repair"))
    repair.merge(
        read_table(spark, data_dir, "tx_history"), *read_landed(spark, data_dir)
    )
    return repair.outcome()


USER_SUMMARY_UPSERT_SQL = f"""
SELECT user_id, {sql.ROUTE_TOTAL_AGGREGATES}, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM {sql.LANDED_ROWS} WHERE user_id IS NOT NULL GROUP BY 1
"""


def user_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-user totals from three incremental batches, replaying the second to exercise idempotency.

    The result matches a full recomputation, although no batch is re-read once it has been merged.
    """
    summary = UserSummary(spark, new_scratch_path(spark, "user-summary"))
    batches = split_by_landing_time(
        union_landed_tables(*read_landed(spark, data_dir)), 3
    )
    for batch_id in (0, 1, 1, 2):
        summary.merge(batch_id, batches[batch_id])
    return cast_amounts_to_double(summary.read())
