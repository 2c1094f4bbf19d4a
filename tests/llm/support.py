"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.llm import tables
from tests.support import make_arrow_table, make_df

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
CORPUS_SCHEMAS = {
    "documents": tables.DOCUMENTS_SCHEMA,
    "labels": tables.LABELS_SCHEMA,
    "benchmark": tables.BENCHMARK_SCHEMA,
    "conversations": tables.CONVERSATIONS_SCHEMA,
}
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "ves", "da", "ni", "por", "sel", "é", "gu"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document line line_id place removed size set_id root key slot target taken source_size before name epoch "
    "score line_scores label draw matches secrets spans mentions sketch turns layout formatted loss_spans"
).split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words)).capitalize() + "."


def random_prose(rng: random.Random, n_lines: int = 4) -> str:
    return "\n".join(random_sentence(rng, rng.randint(10, 30)) for _ in range(n_lines))


def random_low_quality_text(rng: random.Random, n_lines: int = 4) -> str:
    """Generate prose and apply one of three corruptions, chosen at random."""
    corrupt_line = rng.choice(
        [
            lambda line: line.upper().replace(" ", "!! "),
            lambda line: line.replace(" ", " | "),
            lambda line: " ".join(line.split()[:1] * 30),
        ]
    )
    return "\n".join(map(corrupt_line, random_prose(rng, n_lines).split("\n")))


def texts(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, rows, TEXT_SCHEMA).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(corpus_dir: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def to_document_rows(rows: Sequence[tuple]) -> list[tuple]:
    return [(doc_id, text, None, None, None) for doc_id, text in rows]


def run_sql(query: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def normalize_rows(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)
