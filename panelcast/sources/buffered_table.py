"""A keyed table optimized for frequent small upserts that touch many partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.keyed_table import MONTH_PARTITIONS, KeyedTable
from panelcast.sources.schemas import Schema
from panelcast.sources.scratch import cached

# Flush the buffer to the main table once it exceeds this fraction of the main table's row count.
MAX_BUFFER_FRACTION = 0.05


class BufferedTable:
    """A merge-on-read table: a main table plus a small buffer of changed rows that override it by key.

    Upserts rewrite only the buffer until it exceeds the flush threshold. An interrupted flush leaves
    the same rows in both tables, so readers always see the state before or after a complete upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        keys: Sequence[str],
        partition_by: str,
        n_partitions: int = MONTH_PARTITIONS,
    ):
        self._main = KeyedTable(
            spark, location, schema, keys, partition_by, n_partitions
        )
        self._buffer = KeyedTable(
            spark, f"{location}/_buffer", schema, keys, partition_by, n_partitions=1
        )
        self._n_main_rows: int | None = None

    def exists(self) -> bool:
        return self._main.exists()

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        if df is None:
            self._main.create_if_absent()
        elif not self.exists():
            self._main.replace(df)

    def read(self) -> DataFrame:
        """Return the current rows, including buffered changes. The result is valid until the next upsert."""
        if not self._buffer.has_rows():
            return self._main.read()
        buffered = self._buffer.read()
        return buffered.unionByName(
            self._main.read().join(buffered, self._main.keys, "left_anti")
        )

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows by key. ``changes`` must contain at most one row per key."""
        if self._n_main_rows is None:
            self._n_main_rows = self._main.read().count()
        flush_threshold = MAX_BUFFER_FRACTION * self._n_main_rows
        with cached(changes):
            if not self._buffer.has_rows() and changes.count() > flush_threshold:
                return self._write_through(changes)
            self._buffer.create_if_absent()
            self._buffer.upsert(changes)
        if self._buffer.read().count() > flush_threshold:
            self._write_through(self._buffer.read())
            self._buffer.clear()

    def _write_through(self, changes: DataFrame) -> None:
        self._n_main_rows = None
        self._main.upsert(changes)
