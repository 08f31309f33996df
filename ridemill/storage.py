"""Utilities for Hadoop-compatible file systems and the shared scratch directory."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

Job = Callable[..., DataFrame]

# Scratch paths created so far by this thread's innermost ``materialized`` job.
_job_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "stored_by_job"
)


class TableOwnershipError(RuntimeError):
    """Raised when a table is owned by another job whose state this job would corrupt."""


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def fingerprint(spark: SparkSession, paths: Sequence[str], settings: str = "") -> str:
    """Hash ``settings`` and the path, size and modification time of every file under ``paths``.

    The file listing is hashed on the executors; no files are opened.
    """
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    summary_df = files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))", "count(*)"
    )
    return hashlib.sha256(
        f"{tuple(summary_df.first())} {settings}".encode()
    ).hexdigest()[:32]


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file, returning ``False`` if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def claim(spark: SparkSession, root: str, table: str, job: str) -> None:
    """Register ``job`` as the owner of a table under ``root``, failing if another job owns it."""
    claims_path = f"{root}/_claims/{table}"
    for owner in list_names(spark, claims_path):
        if owner != job:
            raise TableOwnershipError(
                f"{table} in {root} is kept by {owner}; give {job} a new folder"
            )
    create_marker(spark, f"{claims_path}/{job}")


def is_local_mode(spark: SparkSession) -> bool:
    """Check whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which the whole cluster shares.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridemill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ridemill/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual data size instead of an estimate.
    """
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, purpose))


def materialized(purpose: str) -> Callable[[Job], Job]:
    """Decorate a job to materialize its result and clean up its intermediate scratch data."""

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(*args: object, **kwargs: object) -> DataFrame:
            scratch_paths: list[tuple[SparkSession, str]] = []
            token = _job_scratch_paths.set(scratch_paths)
            try:
                result = materialize(job(*args, **kwargs), purpose)
                result_entry = scratch_paths.pop()
            finally:
                _job_scratch_paths.reset(token)
                for spark, scratch_path in scratch_paths:
                    _delete_folder(spark, scratch_path)
            _job_scratch_paths.get([]).append(result_entry)
            return result

        return wrapper

    return decorator


@contextmanager
def temporary_table(
    frame: DataFrame, purpose: str, *partition_by: str
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block, then delete its files."""
    checkpoint = IterationCheckpoint(frame.sparkSession, purpose)
    try:
        yield checkpoint.advance(frame, *partition_by)
    finally:
        checkpoint.discard()


class IterationCheckpoint:
    """Checkpoint for state carried between iterations. Only the latest state is retained."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark, self._purpose = spark, purpose
        self._own_folders: list[str] = []

    def advance(self, frame: DataFrame, *partition_by: str) -> DataFrame:
        """Write the next checkpoint, then delete the previous one, which ``frame`` may read."""
        self._own_folders.append(new_scratch_path(self._spark, self._purpose))
        stored_df = _write_and_read(frame, self._own_folders[-1], *partition_by)
        self._keep_latest(1)
        return stored_df

    def discard(self) -> None:
        """Delete all checkpoints, including the latest."""
        self._keep_latest(0)

    def _keep_latest(self, count: int) -> None:
        while len(self._own_folders) > count:
            _delete_folder(self._spark, self._own_folders.pop(0))


def _write_and_read(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    _job_scratch_paths.get([]).append((frame.sparkSession, path))
    frame.write.parquet(path, partitionBy=list(partition_by))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)
