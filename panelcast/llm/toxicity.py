"""A toxicity classifier trained with positive-unlabelled (PU) learning, so it needs no negative labels.

Unlabelled text is a mixture of both classes. Given the class prior, the risk on non-toxic text is the
risk on unlabelled text minus the prior times the risk on the confirmed toxic examples. A flexible model
can overfit and push that estimate below zero, so training applies a correction whenever it is negative
(Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).

The model is linear in term densities, where terms are words and their prefixes (stems).
Weights are constrained to be non-negative, so benign words cannot offset toxic ones.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    desc,
    explode_outer,
    lit,
    log,
    when,
)

from panelcast.execution import ship_package
from panelcast.llm.arrays import HashSet, to_list_array, flatten_list_array, find_runs
from panelcast.llm.expressions import text_or_empty
from panelcast.llm.learning import minimize_adam, sample_texts, sigmoid
from panelcast.llm.tables import materialize_to_storage
from panelcast.llm.texts import Texts, TokenizedTexts, folded_alphabet, iter_text_chunks

TOXICITY_THRESHOLD = 0.7
STEM_LENGTHS = range(3, 9)
# Densities are counts per this many words, smoothed by adding the same number to the text's word count.
DENSITY_WORDS = 100
# Minimum log-likelihood ratio for a term to count as overrepresented in the toxic examples.
MIN_TERM_SIGNIFICANCE = 2.0
L1_PENALTY = 0.002


class ToxicityModel(NamedTuple):
    """Term hashes, their weights, and the bias (the log-odds of a text containing none of the terms)."""

    terms: HashSet
    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        text_indices, term_indices, densities = _term_density_matrix(texts, self.terms)
        return sigmoid(
            np.bincount(
                text_indices, densities * self.weights[term_indices], len(texts.starts)
            )
            + self.bias
        )


def fit_toxicity_model(
    documents: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    max_confirmed: int = 3_000,
    max_unlabelled: int = 12_000,
    max_terms: int = 2_048,
) -> ToxicityModel:
    """Train with the documents whose ``doc_id`` is in ``confirmed_df`` as positives and all documents as unlabelled.

    Both sets are sampled by hash, and texts are not truncated. Null ids are dropped and repeated ids are
    deduplicated. If there are no confirmed documents, the model scores every text as ``prior``.

    Args:
        prior: The fraction of all documents that are toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    ship_package(documents.sparkSession)

    def sample_documents(df: DataFrame, is_confirmed: bool, limit: int) -> DataFrame:
        ids_df = df.select("doc_id").dropna().distinct()
        return sample_texts(documents, ids_df, limit).withColumn(
            "is_confirmed", lit(is_confirmed)
        )

    sample_df = sample_documents(confirmed_df, True, max_confirmed).unionByName(
        sample_documents(documents, False, max_unlabelled)
    )
    sample_df = materialize_to_storage(sample_df, "toxicity-sample")
    sample_sizes = dict(sample_df.groupBy("is_confirmed").count().collect())
    bias = math.log(max(prior, 1e-12) / max(1 - prior, 1e-12))
    if len(sample_sizes) < 2:
        return ToxicityModel(HashSet(np.empty(0, dtype=np.int64)), np.empty(0), bias)
    terms = _select_discriminative_terms(
        sample_df, sample_sizes[True] / sample_sizes[False], max_terms
    )

    @arrow_udf("slots array<int>, densities array<float>")
    def featurize_udf(texts: pa.Array) -> pa.Array:
        def featurize_chunk(chunk: Texts) -> pa.StructArray:
            text_indices, term_indices, densities = _term_density_matrix(chunk, terms)
            counts = np.bincount(text_indices, minlength=len(chunk.starts))
            arrays = to_list_array(
                counts, term_indices.astype(np.int32)
            ), to_list_array(counts, densities.astype(np.float32))
            return pa.StructArray.from_arrays(arrays, ["slots", "densities"])

        return pa.concat_arrays(
            [featurize_chunk(chunk) for _, chunk in iter_text_chunks(texts)]
        )

    features_df = sample_df.withColumn("terms", featurize_udf(text_or_empty())).select(
        "is_confirmed", "draw", "terms.*"
    )
    examples = features_df.toArrow().sort_by(
        [("is_confirmed", "ascending"), ("draw", "ascending")]
    )
    coefficients = _minimize_risk(
        examples, prior, np.append(np.zeros(len(terms.hashes)), bias)
    )
    return ToxicityModel(terms, coefficients[:-1], coefficients[-1])


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with each text's toxicity, from 0 to 1.

    Null or empty text gets the model's minimum score. Each row is scored independently, using only
    its text and without truncation.
    """
    ship_package(documents.sparkSession)

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.scores(chunk) for _, chunk in iter_text_chunks(texts)]
            )
        )

    return documents.withColumn("score", score_udf(text_or_empty()))


def risk_gradients(
    margins: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under logistic loss with respect to each example's margin.

    If the estimated risk on non-toxic text is negative, return its negated gradient instead, so descent raises it.
    """
    positive_weights = prior * is_confirmed / is_confirmed.sum()
    negative_weights = ~is_confirmed / (~is_confirmed).sum() - positive_weights
    probabilities = sigmoid(margins)
    if negative_weights @ np.logaddexp(0, margins) < 0:
        return -negative_weights * probabilities
    return positive_weights * (probabilities - 1) + negative_weights * probabilities


def _minimize_risk(
    examples: pa.Table, prior: float, initial_weights: np.ndarray
) -> np.ndarray:
    """Minimize the L1-regularized PU risk and return the term weights followed by the bias."""
    is_confirmed = examples["is_confirmed"].to_numpy()
    (counts, term_indices), densities = (
        flatten_list_array(examples["slots"]),
        flatten_list_array(examples["densities"])[1],
    )
    text_indices = np.repeat(np.arange(len(counts)), counts)
    penalty = L1_PENALTY / math.sqrt(is_confirmed.sum())

    def gradient(weights: np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(text_indices, densities * weights[term_indices], len(counts))
            + weights[-1]
        )
        margin_grads = risk_gradients(margins, is_confirmed, prior)
        return np.append(
            np.bincount(
                term_indices, densities * margin_grads[text_indices], len(weights) - 1
            )
            + penalty,
            margin_grads.sum(),
        )

    return minimize_adam(
        gradient,
        initial_weights,
        steps=300,
        rate=0.3,
        floor=np.append(np.zeros(len(initial_weights) - 1), -np.inf),
    )


def _select_discriminative_terms(
    sample_df: DataFrame, confirmed_per_unlabelled: float, limit: int
) -> HashSet:
    """Select the terms that occur in more toxic examples than expected from their unlabelled document frequency."""
    observed = count_if("is_confirmed")
    expected = (count_if(~col("is_confirmed")) + 0.5) * confirmed_per_unlabelled
    log_likelihood_ratio = when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).alias("surprise")
    terms_df = sample_df.select(
        "is_confirmed", explode_outer(_distinct_terms(text_or_empty())).alias("term")
    ).dropna()
    significant_df = (
        terms_df.groupBy("term")
        .agg(log_likelihood_ratio)
        .filter(col("surprise") >= MIN_TERM_SIGNIFICANCE)
    )
    top_terms = significant_df.orderBy(desc("surprise"), "term").limit(limit).collect()
    return HashSet(np.array(sorted(row["term"] for row in top_terms), dtype=np.int64))


def _distinct_terms(text: Column) -> Column:
    def extract_distinct_terms(chunk: Texts) -> pa.ListArray:
        text_indices, terms, _ = _extract_terms(chunk)
        order = np.lexsort((terms, text_indices))
        distinct = order[find_runs(text_indices[order], terms[order])[0]]
        return to_list_array(
            np.bincount(text_indices[distinct], minlength=len(chunk.starts)),
            terms[distinct],
        )

    @arrow_udf("array<bigint>")
    def distinct_terms_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_distinct_terms(chunk) for _, chunk in iter_text_chunks(texts)]
        )

    return distinct_terms_udf(text)


def _extract_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, and the word count of each text."""
    words = TokenizedTexts(texts, folded_alphabet())
    word_to_text = np.repeat(np.arange(len(texts.starts)), words.per_text)
    starts = words.starts
    lengths = words.ends - words.starts
    text_indices = [word_to_text]
    terms = [words.hashes]
    for length in STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= length)
        word_to_text = word_to_text[long_enough]
        starts = starts[long_enough]
        lengths = lengths[long_enough]
        text_indices.append(word_to_text)
        terms.append(~words.substrings.of(starts, starts + length))
    return np.concatenate(text_indices), np.concatenate(terms), words.per_text


def _term_density_matrix(
    texts: Texts, vocabulary: HashSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse text-by-term matrix in COO format. Densities saturate so that no repeated term dominates."""
    text_indices, terms, n_words = _extract_terms(texts)
    match_positions, term_indices = vocabulary.find(terms)
    packed_indices, counts = np.unique(
        text_indices[match_positions] << 32 | term_indices, return_counts=True
    )
    text_indices, term_indices = np.divmod(packed_indices, 2**32)
    return (
        text_indices,
        term_indices,
        2 * np.tanh(counts * DENSITY_WORDS / (n_words[text_indices] + DENSITY_WORDS)),
    )
