"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import RDD
from pyspark.sql import SparkSession

_scoped_temp_dirs: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of all paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(path) or []]


def require_safe_to_overwrite(spark: SparkSession, location: str) -> None:
    """Raise if ``location`` holds anything other than Spark output, so a mistyped path cannot cause data loss."""
    fs, path = _resolve_hadoop_path(spark, location)

    def count_matches(pattern: str) -> int:
        return len(
            fs.globStatus(_resolve_hadoop_path(spark, f"{location}/{pattern}")[1]) or []
        )

    if fs.exists(path) and (
        fs.getFileStatus(path).isFile()
        or count_matches("*") > count_matches("{part-,part=,_,.}*")
    ):
        raise FileExistsError(
            f"{location} holds something other than a table written by Spark; name another place"
        )


def read_bytes(spark: SparkSession, location: str) -> bytes:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a new file by writing and renaming a temporary file, so readers never see a partial write."""
    fs, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(spark, f"{location}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    if (temp_dirs := _scoped_temp_dirs.get()) is not None:
        temp_dirs.append((fs, path))
    return location


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """Track the temporary directories this thread creates inside a ``with`` block and delete them on exit."""
    temp_dirs: list = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for fs, path in temp_dirs:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def remove_checkpoint(rdd: RDD) -> None:
    """Delete the checkpoint files of an RDD that the caller has checkpointed and no longer needs."""
    fs, path = _resolve_hadoop_path(SparkSession.active(), rdd.getCheckpointFile())
    fs.delete(path, True)
