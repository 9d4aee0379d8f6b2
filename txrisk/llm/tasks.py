"""Helpers for running this package's vectorised code in Spark tasks, on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import txrisk
from txrisk.llm.arrays import lengths_to_offsets
from txrisk.storage import SharedPath, new_scratch_path

_ARCHIVE = "txrisk-sources.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    package_dir = Path(txrisk.__file__).parent
    # If the package is not a directory, it was submitted as an archive and the executors already have it.
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    archive_path = SharedPath(spark, new_scratch_path(spark, "code")) / _ARCHIVE
    archive_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.path)


def sanitise_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def chunk_slices(
    sizes: pa.Array, max_size: int, max_rows: int = 2**16
) -> Iterator[slice]:
    """Yield slices of consecutive rows within `max_size` and `max_rows`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(pc.fill_null(sizes, 0).to_numpy())
    start = 0
    while start < len(sizes):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = 2**18,
    max_rows: int = 2**16,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in chunks of whole texts sized to fit the CPU cache."""
    prepare_session(spark)

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(pc.binary_length(texts), max_bytes, max_rows)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return apply_in_chunks(sanitise_text())
