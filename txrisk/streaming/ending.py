"""Signal end of stream to a job so that it flushes its pending state."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from txrisk.sources.replay import create_end_marker_row, read_parquet_stream
from txrisk.storage import SharedPath, all_or_nothing


class StreamFinishedError(RuntimeError):
    """Raised when resuming from a checkpoint whose windows were all closed by the end marker."""


def run_with_end_marker[T](
    job: Callable[[DataFrame], T], stream: DataFrame, checkpoint: str, finish: bool
) -> T:
    """Run `job` on `stream`. If `finish` is set, drain the stream and then run `job` again on the end marker.

    The marker is read from a second source under the checkpoint directory, which is unioned with the stream
    from the first run onward.
    """
    spark = stream.sparkSession
    marker_dir = SharedPath(spark, checkpoint) / "ending"
    marker_df = create_end_marker_row(spark)
    marker_exists = (marker_dir / "mark").exists()
    if marker_exists and not finish:
        raise StreamFinishedError(
            f"the job at {checkpoint} was finished; further records need a new checkpoint"
        )
    marker_dir.make_folder()
    marker_stream = read_parquet_stream(
        spark, marker_dir.path, marker_df.schema, recursiveFileLookup=True
    )
    combined_stream = stream.unionByName(marker_stream, allowMissingColumns=True)
    if finish and not marker_exists:
        job(combined_stream)
        with all_or_nothing(marker_dir / "mark") as staging:
            marker_df.write.parquet(staging.path)
    return job(combined_stream)
