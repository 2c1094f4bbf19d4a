"""Predefined queries that apply each operator to a whole corpus, with reference SQL for some of them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    avg,
    col,
    concat_ws,
    inline_outer,
    sha2,
    size,
    transform,
)

from panelcast.llm.chat_layouts import collect_ordered_turns
from panelcast.llm.chat_template import with_formatted_text
from panelcast.llm.decontamination import with_benchmark_matches
from panelcast.llm.fingerprints import BottomKConfig, with_sketch
from panelcast.llm.jaccard_join import jaccard_components
from panelcast.llm.learning import binary_labels, is_held_out
from panelcast.llm.line_dedup import remove_duplicate_lines
from panelcast.llm.mixing import plan_mix
from panelcast.llm.pii import SEED_RULES, detect_pii
from panelcast.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    with_quality_scores,
)
from panelcast.llm.secret_scan import SECRET_RULES, with_secrets
from panelcast.llm.tables import Corpus
from panelcast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    with_toxicity_score,
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by ``SEED_RULES``."""
    return _span_report(
        detect_pii(Corpus(spark, data_dir).documents()), col("spans"), SEED_RULES
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the spans matched by ``SECRET_RULES``."""
    return _span_report(
        with_secrets(Corpus(spark, data_dir).documents()), col("secrets"), SECRET_RULES
    )


def _span_report(df: DataFrame, spans: Column, base_kinds: Iterable[str]) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(selected_spans: Column) -> Column:
        items = transform(
            selected_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(items, ",")

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = sha2(serialize_spans(filter_by_kind(*base_kinds)), 256)
    return df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit per 16 characters of an earlier line, and report which line each duplicates."""
    return remove_duplicate_lines(
        Corpus(spark, data_dir).documents().select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        size("removed").cast("long").alias("n_removed"),
        size(array_remove("removed.edits", 0)).cast("long").alias("n_removed_inexact"),
        "removed",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Training excludes held-out documents; non-toxic labels only set the prior."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents()
    labels = binary_labels(corpus.labels().filter(~is_held_out()), "toxic")
    prior = labels.agg(avg("label")).first()[0] or 0.0
    model = fit_toxicity_model(
        documents.filter(~is_held_out()), labels.filter(col("label") == 1), prior
    )
    return with_toxicity_score(documents, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD)
    )


def train_corpus_quality_model(corpus: Corpus) -> QualityModel:
    """Train a quality model on the corpus labels, excluding the held-out set."""
    return fit_quality_model(corpus.documents(), corpus.labels().filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and count its lines that score below 0.5."""
    corpus = Corpus(spark, data_dir)
    return with_quality_scores(
        corpus.documents(), train_corpus_quality_model(corpus)
    ).select(
        *_prediction_columns(QUALITY_THRESHOLD),
        size("line_scores").cast("long").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5))
        .cast("long")
        .alias("n_bad_lines"),
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking at Jaccard >= 0.75 on five-word shingles."""
    return jaccard_components(Corpus(spark, data_dir).documents())


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS list FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(list[i : i + 4], ' ') FOR i IN range(1, greatest(len(list) - 3, 2))]) AS shingle
    FROM words WHERE len(list) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the span of the best-matching window."""
    corpus = Corpus(spark, data_dir)
    matches_df = with_benchmark_matches(corpus.documents(), corpus.benchmark())
    # With a plain inline, Spark would filter for matches first and so run the search twice.
    return matches_df.select("doc_id", inline_outer("matches")).dropna(
        subset="similarity"
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and estimated number of distinct shingles."""
    sketches_df = with_sketch(Corpus(spark, data_dir).documents())
    return sketches_df.select(
        "doc_id",
        "sketch",
        BottomKConfig().distinct_count(col("sketch")).alias("n_shingles"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss mask spans."""
    return with_formatted_text(
        collect_ordered_turns(Corpus(spark, data_dir).conversations())
    ).drop("turns")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, given source weights 3, 1, 2, a 150% budget and at most two repeats."""
    documents = Corpus(spark, data_dir).documents()
    return plan_mix(documents).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
