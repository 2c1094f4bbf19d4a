"""Parquet file stream sources and helpers for running streaming queries on them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelcast.session import session_options
from panelcast.sources.files import short_lived_folders
from panelcast.sources.schemas import Schema, to_ddl
from panelcast.sources.scratch import ensure_checkpoint_dir

# Unbounded state would exhaust the heap, so use RocksDB, with changelog checkpointing to upload only the changes.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, schema: Schema, max_batch_bytes: int = 2**36
) -> DataFrame:
    """Read a Parquet directory as a stream. A backlog is processed in micro-batches of bounded size."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def create_checkpointed_writer(
    stream_df: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from ``checkpoint_dir``.

    The query triggers every ``trigger_interval``, such as ``"1 minute"``. Without an interval, it
    processes all available data and stops, which suits scheduled jobs.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_update_stream(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes the changed rows of a streaming aggregation to ``write_batch``.

    So that the query can run indefinitely, ``STATE_STORE_OPTIONS`` apply unless the session overrides
    them, and scratch tables are deleted after each micro-batch.
    """
    spark = aggregated_df.sparkSession
    ensure_checkpoint_dir(spark)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived_folders():
            write_batch(batch_df)

    options = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_OPTIONS.items()
    }
    with session_options(spark, options):
        return (
            create_checkpointed_writer(aggregated_df, checkpoint_dir, trigger_interval)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def backfill(
    df: DataFrame,
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 2,
) -> None:
    """Replay a table through a streaming job in hash-partitioned batches, ignoring event-time order.

    The job stops after each batch and restarts from its checkpoint for the next.

    Args:
        start_query: Starts the job on a stream. The query must stop once it has processed all available data.
    """
    batch_bucket = pmod(xxhash64(*df.columns), lit(n_batches))
    for batch_index in range(n_batches):
        df.filter(batch_bucket == batch_index).write.mode("append").parquet(input_dir)
        start_query(
            read_file_stream(df.sparkSession, input_dir, dict(df.dtypes))
        ).awaitTermination()
