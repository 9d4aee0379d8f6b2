"""Recovery drills: crash a streaming job at the worst moment, resume it and see what it left behind."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.money import exact_sum
from txrisk.sinks.landed import ParquetTable, Route
from txrisk.streaming.landing import reject_table, start_landing
from txrisk.streaming.run import Job, StreamRun, await_jobs


class PlannedCrash(RuntimeError):
    """Ends a streaming query on purpose."""


def crash_and_resume(
    start: Callable[[StreamRun], StreamingQuery | Job], checkpoint: str, batch: int = 0
) -> bool:
    """Let a job fail after it wrote `batch` but before it saved that progress, then run it to the end.

    Returns False if the input was too short for the job to reach that batch.
    """

    def crash(number: int) -> None:
        if number == batch:
            raise PlannedCrash(f"drill: stopping after the output of batch {number}")

    try:
        await_jobs(start(StreamRun(checkpoint, after_batch=crash)))
        return False
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
    await_jobs(start(StreamRun(checkpoint)))
    return True


def run_landing_recovery_drill(
    records: DataFrame, route: Route, stored: DataFrame, folder: str
) -> DataFrame:
    """Land `records` in a copy of `stored` across a crash, then feed them all again without saved progress.

    Returns one row of counts, in which `rows_added_by_replay` must be 0.
    """
    spark = stored.sparkSession
    table = ParquetTable(spark, f"{folder}/table", route.columns)
    rejects = reject_table(spark, f"{folder}/rejects")
    table.create(stored)
    rows_before = table.read().count()

    def start(run: StreamRun) -> Job:
        return start_landing(records, route, table, rejects, run)

    crash_and_resume(start, f"{folder}/checkpoint")
    resumed, size_resumed = table.read(), table.size()
    await_jobs(start(StreamRun(f"{folder}/new-checkpoint")))
    # `resumed` still names the files from before the replay. It needs a scan of its own only if there are more now.
    rows_resumed = count("*") if table.size() == size_resumed else lit(resumed.count())
    return table.read().agg(
        lit(route.table_name).alias("target"),
        lit(rows_before).cast("long").alias("rows_before"),
        count("*").alias("rows_after"),
        (count("*") - rows_resumed).alias("rows_added_by_replay"),
        lit(rejects.read().count()).cast("long").alias("refused_messages"),
        exact_sum("amount").cast("double").alias("amount_after"),
    )
