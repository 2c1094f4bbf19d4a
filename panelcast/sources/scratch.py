"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import is_local, session_options
from panelcast.sources.files import create_temp_dir

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A task that writes fewer partitions than this keeps one file open per partition instead of sorting its rows.
MAX_OPEN_PARTITIONS = 5
# Spark packs small files into read tasks by count, largest first, so skewed file sizes would leave most tasks idle.
ROWS_PER_PARTITION_FILE = 2**17

_partitioned_write_lock = Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, and set it on the SparkContext for MLlib if unset.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = create_temp_dir(
            spark, f"file://{tempfile.gettempdir()}", "panelcast"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a directory in shared storage that exists for the lifetime of the application."""
    return create_temp_dir(spark, ensure_checkpoint_dir(spark), name)


def materialize(
    df: DataFrame, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    Besides truncating the lineage, this gives the planner accurate size statistics and enables
    column pruning downstream. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, name)}/rows"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(df: DataFrame, name: str, partition_col: str) -> DataFrame:
    """Like :func:`materialize`, but partition by a low-cardinality string column to enable partition pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, name)}/rows"
    with open_parts(spark):
        df.write.option("maxRecordsPerFile", ROWS_PER_PARTITION_FILE).partitionBy(
            partition_col
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def open_parts(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so a partitioned write can avoid sorting its rows.

    A lock serializes these writes: the option is session-wide, and a write fails if another thread resets it.
    """
    with _partitioned_write_lock, session_options(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_PARTITIONS)}
    ):
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
