"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own features and those of its neighbours. A document's
score is the length-weighted mean of its lines' marginal probabilities of being good.

Labels exist only for documents, so in training each line inherits its document's label. Each line is
used twice: in one sequence per document, and in sequences that cross document boundaries. Without the
latter the CRF would never see a label transition, and could not detect a bad passage in a good text.
"""

import math
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size, struct

from panelcast.execution import ship_package
from panelcast.llm.arrays import (
    to_list_array,
    flatten_list_array,
    offsets,
    run_start_mask,
)
from panelcast.llm.crf import LinearChainCRF, fit_crf
from panelcast.llm.expressions import text_or_empty
from panelcast.llm.learning import binary_labels, sample_texts
from panelcast.llm.tables import materialize_to_storage
from panelcast.llm.texts import (
    Texts,
    TokenizedTexts,
    all_characters,
    ascii_alphabet,
    iter_text_chunks,
)

QUALITY_THRESHOLD = 0.5
LINES_PER_CHAIN = 32
# Punctuation used in ordinary prose. Any other character that is not a letter, digit or space is a symbol.
PUNCTUATION = ".,;:?'\"()-–—…‘’“”«»¿¡。，、"
N_CHAR_CLASSES = 6
LETTER, CAPITAL, DIGIT, SPACE, MARK, SYMBOL = range(N_CHAR_CLASSES)
# Additive smoothing per character class, so that very short lines resemble prose instead of having extreme ratios.
PROSE_PSEUDOCOUNTS = [20, 0, 0, 3, 0, 0]
N_LINE_FEATURES = N_CHAR_CLASSES + 8


class LineFeatures(NamedTuple):
    """The non-blank lines of a batch of texts: their count per text, their lengths and their feature matrix."""

    per_text: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class QualityModel(NamedTuple):
    """The mean and standard deviation used to standardize line features, and the CRF fitted on them."""

    mean: np.ndarray
    spread: np.ndarray
    field: LinearChainCRF

    def judge(self, texts: Texts) -> pa.StructArray:
        lines = _lines(texts)
        features = _with_neighbour_features(
            (lines.features - self.mean) / self.spread, lines.per_text
        )
        p_good = self.field.marginals(features, lines.per_text)
        text_idx = np.repeat(np.arange(len(lines.per_text)), lines.per_text)
        good_chars, total_chars = (
            np.bincount(text_idx, lines.lengths * weight, len(lines.per_text))
            for weight in (p_good, 1)
        )
        scores = {
            "score": good_chars / np.maximum(total_chars, 1),
            "line_scores": to_list_array(lines.per_text, p_good),
        }
        return pa.record_batch(scores).to_struct_array()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Fit a model on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Whole documents are sampled by hash, up to ``max_documents`` documents and ``max_lines`` lines
    in total. Null and conflicting labels are ignored. If there are no labelled lines, the model
    gives every line a probability of 0.5.
    """
    ship_package(documents.sparkSession)

    @arrow_udf("array<double>")
    def extract_line_features(texts: pa.Array) -> pa.Array:
        line_chunks = (_lines(chunk) for _, chunk in iter_text_chunks(texts))
        return pa.concat_arrays(
            [
                to_list_array(lines.per_text * N_LINE_FEATURES, lines.features.ravel())
                for lines in line_chunks
            ]
        )

    sample = sample_texts(documents, binary_labels(labels, "quality"), max_documents)
    examples = materialize_to_storage(
        sample.select(
            "draw", "label", extract_line_features(text_or_empty()).alias("values")
        ),
        "quality-sample",
    )
    line_counts = examples.select(
        "draw", (size("values") / N_LINE_FEATURES).alias("n_lines")
    )
    cumulative_lines = F.sum("n_lines").over(Window.orderBy("draw"))
    selected = line_counts.filter(col("n_lines") <= max_lines).select(
        "draw", cumulative_lines.alias("so_far")
    )
    selected = selected.filter(col("so_far") <= max_lines)
    train_table = (
        examples.join(broadcast(selected), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )

    n_values, values = flatten_list_array(train_table["values"])
    return _fit(
        values.reshape(-1, N_LINE_FEATURES),
        train_table["label"].to_numpy(),
        n_values // N_LINE_FEATURES,
    )


def with_quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a document ``score`` from 0 to 1, and ``line_scores`` for the non-blank lines.

    Existing columns with these names are replaced. Null or blank text scores 0. Texts of any length
    are scored in full, and each row's score depends only on its own text.
    """
    ship_package(documents.sparkSession)

    @arrow_udf("score double, line_scores array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(chunk) for _, chunk in iter_text_chunks(texts)]
        )

    scores = score_texts(text_or_empty())
    return documents.withColumns(
        {"score": scores["score"], "line_scores": scores["line_scores"]}
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`with_quality_scores` scores at ``min_score`` or higher, with their original columns."""
    scored = with_quality_scores(
        documents.select(struct("*").alias("row"), "text"), model
    )
    return scored.filter(col("score") >= min_score).select("row.*")


def _fit(
    features: np.ndarray, labels: np.ndarray, lines_per_text: np.ndarray
) -> QualityModel:
    if not len(features):
        uniform_crf = LinearChainCRF(
            np.zeros(1 + 3 * N_LINE_FEATURES), np.zeros((2, 2))
        )
        return QualityModel(
            np.zeros(N_LINE_FEATURES), np.ones(N_LINE_FEATURES), uniform_crf
        )
    # Floor the standard deviation so that a feature that is nearly constant in the sample cannot blow up on new data.
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.1)
    segmentations = lines_per_text[lines_per_text > 0], np.bincount(
        np.arange(len(features)) // LINES_PER_CHAIN
    )
    inputs = np.vstack(
        [
            _with_neighbour_features((features - mean) / std, chain_lengths)
            for chain_lengths in segmentations
        ]
    )
    crf = fit_crf(
        inputs,
        np.tile(np.repeat(labels, lines_per_text), len(segmentations)),
        np.concatenate(segmentations),
    )
    return QualityModel(mean, std, crf)


def _lines(texts: Texts) -> LineFeatures:
    """Extract per-line features: character class ratios, lengths, word and line repetition, and final punctuation."""
    all_lines = Texts(
        texts.codes, np.append(0, np.flatnonzero(texts.codes == ord("\n")) + 1)
    )
    words = TokenizedTexts(all_lines, ascii_alphabet())
    n_lines = len(all_lines.starts)
    non_blank = np.flatnonzero(words.per_text)
    n_words = words.per_text[non_blank]
    lengths = all_lines.lengths[non_blank]

    classes = _character_classes().take(texts.codes, mode="wrap")
    bins = (
        np.repeat(np.arange(n_lines) * N_CHAR_CLASSES, all_lines.lengths + 1) + classes
    )
    class_counts = np.bincount(bins, minlength=n_lines * N_CHAR_CLASSES).reshape(
        -1, N_CHAR_CLASSES
    )[non_blank]

    word_line_idx = np.repeat(np.arange(n_lines), words.per_text)
    hash_bits = 63 - n_lines.bit_length()

    def word_fraction(line_idx: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx, minlength=n_lines)[non_blank] / n_words

    def duplicate_fraction(hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(word_line_idx << hash_bits | hashes & (2**hash_bits - 1))
        return word_fraction(sorted_keys[~run_start_mask(sorted_keys)] >> hash_bits)

    lines_per_text = np.diff(np.searchsorted(all_lines.starts[non_blank], texts.bounds))
    first_chars = words.starts[words.bounds[non_blank]]
    last_chars = words.ends[words.bounds[non_blank + 1] - 1] - 1
    line_keys = words.substrings.of(first_chars, last_chars + 1) + np.repeat(
        np.arange(len(lines_per_text)), lines_per_text
    )
    _, inverse, n_occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    columns = [
        *((class_counts + PROSE_PSEUDOCOUNTS).T / (lengths + sum(PROSE_PSEUDOCOUNTS))),
        np.log(lengths) / math.log(1000),
        np.log(lengths / n_words) / math.log(10),
        word_fraction(word_line_idx[words.ends - words.starts == 1]),
        word_fraction(word_line_idx[~run_start_mask(word_line_idx, words.hashes)]),
        duplicate_fraction(words.hashes),
        duplicate_fraction(words.shingles(2)),
        1 - 1 / n_occurrences[inverse],
        classes[last_chars] == MARK,
    ]
    return LineFeatures(lines_per_text, lengths, np.column_stack(columns))


def _with_neighbour_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Stack a bias term with the current, previous and next line's features, using edge padding at chain boundaries."""
    indices = np.arange(len(features))
    bounds = offsets(chain_lengths)
    prev_idx = np.maximum(indices - 1, np.repeat(bounds[:-1], chain_lengths))
    next_idx = np.minimum(indices + 1, np.repeat(bounds[1:], chain_lengths) - 1)
    return np.column_stack(
        [np.ones(len(features)), features, features[prev_idx], features[next_idx]]
    )


@cache
def _character_classes() -> np.ndarray:
    characters = all_characters()
    predicates = (
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isnumeric,
        np.strings.isspace,
    )
    classes = np.select(
        [predicate(characters) for predicate in predicates],
        [CAPITAL, LETTER, DIGIT, SPACE],
        SYMBOL,
    ).astype(np.uint8)
    classes[list(map(ord, PUNCTUATION))] = MARK
    return classes
