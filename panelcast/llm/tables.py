"""Corpus table schemas and readers, and materialization of intermediate tables."""

from pyspark.sql import DataFrame

from panelcast.session import session_options
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import Tables, read_table

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
CONVERSATIONS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


class Corpus(Tables):
    """Reader for a directory that stores each corpus table as ``<name>.parquet``."""

    def documents(self) -> DataFrame:
        return read_table(self.spark, self.location("documents"), DOCUMENTS_SCHEMA)

    def labels(self) -> DataFrame:
        return read_table(self.spark, self.location("labels"), LABELS_SCHEMA)

    def benchmark(self) -> DataFrame:
        return read_table(self.spark, self.location("benchmark"), BENCHMARK_SCHEMA)

    def conversations(self) -> DataFrame:
        return read_table(
            self.spark, self.location("conversations"), CONVERSATIONS_SCHEMA
        )


def materialize_to_storage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and clean up its shuffle files, which can be larger than the corpus."""
    with session_options(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, name)
