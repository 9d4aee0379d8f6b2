"""Helpers for creating a SparkSession and for using a caller-owned session without lasting side effects."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.types import StructType

# Unlike Spark's default INT96, microsecond timestamps have statistics that allow data skipping on time filters.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Number of active `session_defaults` contexts, across all threads, using each applied (session, config key) default.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


def build_session(
    app_name: str = "txrisk", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session for a CLI job. Set the master and resources through `spark-submit` or `conf`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Capturing the Python call site of each expression slows down the planning of every micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single detector micro-batch generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        **PARQUET_DEFAULTS,
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session.

    Defaults are reference-counted: when contexts overlap, as in concurrent steps, the last to exit unsets the key.
    """
    with _conf_ref_counts_lock:
        acquired_keys = [
            key
            for key in defaults
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _conf_ref_counts[spark, key]:
                spark.conf.set(key, defaults[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it can be optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    The actions inherit the caller's job group. All of them finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
