"""End-to-end pipeline: fraud detection, landing of both routes, lake extracts and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txrisk.jobs.reconciliation import reconcile_all
from txrisk.policy import DEFAULT_POLICY, HIGH_VALUE, Policy
from txrisk.schemas import ARRIVAL_ORDER
from txrisk.sinks.landed import ALERTS, VALID, ParquetTable, Route
from txrisk.sources.topics import FolderTopic
from txrisk.streaming.detector import start_detector
from txrisk.streaming.landing import reject_table, start_landing
from txrisk.streaming.run import Job, StreamRun, await_jobs


def run_pipeline(
    records: DataFrame, output_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run all stages on a stream of raw records and return the totals per aligned window.

    This is a backfill, so a row's landing time is the arrival time of its source message, and a transaction
    with both alert types is stored as high-value. Topics, tables, rejects, checkpoints, the lake and
    reports are all written under `output_dir`. Rerunning on the same records is idempotent.
    """
    spark = records.sparkSession

    def route_path(subdir: str, route: Route) -> str:
        return f"{output_dir}/{subdir}/{route.table_name}"

    topics = {
        route: FolderTopic(spark, route_path("topics", route))
        for route in (ALERTS, VALID)
    }
    tables = {
        route: ParquetTable(spark, route_path("tables", route), route.columns)
        for route in (ALERTS, VALID)
    }
    precedence = {
        ALERTS: [col("fraud_type") != HIGH_VALUE, *ARRIVAL_ORDER],
        VALID: ARRIVAL_ORDER,
    }

    def start_route_landing(route: Route) -> Job:
        config = StreamRun(route_path("checkpoints", route))
        messages = topics[route].subscribe("earliest", config.checkpoint)
        rejects = reject_table(spark, route_path("rejects", route))
        tables[route].create()
        return start_landing(
            messages,
            route,
            tables[route],
            rejects,
            config,
            col("arrived_at"),
            precedence[route],
        )

    detector_config = StreamRun(f"{output_dir}/checkpoints/detector")
    await_jobs(
        start_detector(records, topics[ALERTS], topics[VALID], detector_config, policy)
    )
    await_jobs(start_route_landing(ALERTS), start_route_landing(VALID))
    return reconcile_all(tables[VALID].read(), tables[ALERTS].read(), output_dir)
