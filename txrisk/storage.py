"""Utilities for the cluster's shared file system: scratch space and atomic writes."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from txrisk.session import session_defaults

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SharedPath:
    """A file or directory path on any Hadoop-compatible file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(
            self.spark,
            self._file_system.makeQualified(self._handle).getParent().toString(),
        )

    @property
    def uri(self) -> str:
        return self._file_system.makeQualified(self._handle).toUri().toString()

    def _hadoop_class(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _handle(self):
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._handle).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def glob(self, pattern: str) -> list["SharedPath"]:
        """Return the paths matching `pattern` under this directory, or an empty list if it does not exist."""
        statuses = self._file_system.globStatus((self / pattern)._handle) or []
        return [
            SharedPath(self.spark, status.getPath().toString()) for status in statuses
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._file_system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, contents: bytes) -> None:
        """Write a small file, which must not exist yet."""
        with closing(self._file_system.create(self._handle, False)) as stream:
            stream.write(contents)

    def move_to(self, target: "SharedPath", replace: bool = False) -> None:
        """Rename to `target`, which must not exist unless it is a file and `replace` is True."""
        file_system = self._file_system
        if not target.exists():
            if not file_system.rename(self._handle, target._handle):
                raise OSError(f"could not move {self.path} to {target.path}")
        elif replace and not target.is_folder():
            rename_enum = self._hadoop_class("Options").Rename
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop_class("FileContext").getFileContext(
                file_system.getUri(), file_system.getConf()
            )
            file_context.rename(self._handle, target._handle, options)
        else:
            raise FileExistsError(target.path)


class OwnFolder(SharedPath):
    """A directory created by this process. This is the only path type that supports deletion."""

    @classmethod
    def inside(cls, parent: SharedPath, prefix: str) -> "OwnFolder":
        return cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        self._file_system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._handle)


@contextmanager
def staging_folder(parent: SharedPath) -> Iterator[OwnFolder]:
    """Yield a staging directory hidden from readers of `parent`. It is deleted with its contents on exit."""
    staging_dir = OwnFolder.inside(parent, "_staging")
    try:
        yield staging_dir
    finally:
        staging_dir.remove()


@contextmanager
def all_or_nothing(target: SharedPath) -> Iterator[OwnFolder]:
    """Yield a staging directory and, on success, commit it with a single rename to `target`, which must not exist."""
    if target.exists():
        raise FileExistsError(target.path)
    with staging_folder(target.parent) as staging_dir:
        yield staging_dir
        staging_dir.move_to(target)


@dataclass(frozen=True)
class JsonStateFile:
    """A small JSON state file with a single writer. Each write replaces the whole file."""

    file: SharedPath

    def read(self, max_attempts: int = 3) -> dict:
        """Return the stored state, or an empty dict if nothing has been written yet."""
        try:
            return json.loads(self.file.read_bytes()) if self.file.exists() else {}
        except Py4JJavaError:
            # File replacement is not atomic on some file systems, so a read can race with a write.
            if max_attempts == 1:
                raise
            return self.read(max_attempts - 1)

    def write(self, **values: object) -> None:
        with staging_folder(self.file.parent) as staging_dir:
            (staging_dir / "note").write_bytes(json.dumps(values).encode())
            (staging_dir / "note").move_to(self.file, replace=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The path of a new folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
        root_dir = sc.getCheckpointDir()
    return OwnFolder.inside(SharedPath(spark, root_dir), f"txrisk-{label}").path


class ScratchTable:
    """A DataFrame materialized to shared storage until it is removed or the application exits.

    The table survives executor loss, supports column pruning, and gives the planner accurate size statistics.
    As a context manager, it returns the materialized DataFrame and deletes the table on exit.
    """

    def __init__(self, rows: DataFrame, compression: str | None = None):
        spark = rows.sparkSession
        self._folder = OwnFolder(spark, new_scratch_path(spark, "step"))
        with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(self._folder.path, compression=compression)
        self._folder.remove_at_exit()
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def append(self, rows: DataFrame) -> None:
        rows.write.parquet(self._folder.path, mode="append")
        self.rows = rows.sparkSession.read.schema(self.rows.schema).parquet(
            self._folder.path
        )

    def remove(self) -> None:
        self._folder.remove()

    def replaced_by(self, rows: DataFrame) -> "ScratchTable":
        """Materialize `rows` as the next iteration's table, then delete this one. `rows` may depend on this table."""
        next_table = ScratchTable(rows)
        self.remove()
        return next_table

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a `ScratchTable` that is retained until the application exits."""
    return ScratchTable(rows).rows


def write_and_reload(
    rows: DataFrame, label: str, divided_by: str | None = None
) -> DataFrame:
    """Write `rows` to a new scratch directory and read them back. The directory is not deleted on exit."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    rows.write.parquet(scratch_dir, partitionBy=divided_by)
    return spark.read.schema(rows.schema).parquet(scratch_dir).select(*rows.columns)
