"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory, which
holds the labels and the benchmark. All stages but the last return exactly the ``documents`` schema.
Every stage accepts empty input, and long texts are never truncated before processing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from panelcast.llm.decontamination import drop_contaminated, expand_with_long_lines
from panelcast.llm.expressions import WORD_PATTERN
from panelcast.llm.jaccard_join import drop_near_duplicates
from panelcast.llm.line_dedup import remove_duplicate_lines
from panelcast.llm.mixing import apply_mix_plan, plan_mix
from panelcast.llm.quality import drop_low_quality
from panelcast.llm.queries import train_corpus_quality_model
from panelcast.llm.tables import DOCUMENTS_SCHEMA, Corpus, materialize_to_storage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using a classifier trained on the corpus's labelled documents.

    The filter depends only on the text, so duplicate rows get the same result. Without labels, only
    null and blank texts are dropped.
    """
    return drop_low_quality(
        docs.select(*DOCUMENTS_SCHEMA),
        train_corpus_quality_model(Corpus(spark, sf_dir)),
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars``, and drop documents left with no words as a result.

    Each line is kept in the document with the smallest id (nulls last). Null texts and duplicate rows pass through.
    """
    deduped_df = remove_duplicate_lines(docs.select(*DOCUMENTS_SCHEMA))
    is_changed = size("removed") > 0
    n_chars = when(is_changed, length("text").cast("long")).otherwise(col("n_chars"))
    return (
        deduped_df.filter(~is_changed | col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENTS_SCHEMA)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the smallest id per group. Null and blank texts are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENTS_SCHEMA))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item or one of its long lines. Null texts are kept.

    Matching on long lines catches items whose other lines have been removed.
    """
    return drop_contaminated(
        docs.select(*DOCUMENTS_SCHEMA),
        expand_with_long_lines(Corpus(spark, sf_dir).benchmark()),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per sampled document and ``epoch``, with the words used in ``taken``.

    A null source is treated as a separate source, duplicate rows count separately, and texts with no words are dropped.
    """
    mixed_df = apply_mix_plan(plan_mix(docs.select(*DOCUMENTS_SCHEMA)))
    return mixed_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENTS_SCHEMA, "epoch", "taken"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output to shared storage."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir), name)
    return docs
