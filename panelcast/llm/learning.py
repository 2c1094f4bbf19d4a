"""Shared training utilities for the text classifiers: bounded sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from panelcast.settings import SEED


def is_held_out() -> Column:
    """Return a predicate that selects the third of the ids held out for evaluating accuracy."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(False)
    )


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for ids whose ``label_col`` is 0 or 1, excluding ids with conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg(label_col).alias("label"))
    return mean_labels.filter(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )


def sample_texts(documents: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of ``ids`` by a hash of ``doc_id``, adding ``text`` and the hash as ``draw``.

    The limit bounds the broadcast size, so the corpus is scanned without a shuffle. Duplicate ids use the minimum text.
    """
    sampled_ids = (
        ids.withColumn("draw", xxhash64(lit(SEED), "doc_id"))
        .orderBy("draw")
        .limit(limit)
    )
    sampled_texts = documents.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id"
    )
    return sampled_texts.groupBy(sampled_ids.columns).agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam (Kingma and Ba, ICLR 2015) and linear learning rate decay, clipping weights below at ``floor``."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - rate * (1 - (step - 1) / steps) * direction, floor
        )
    return weights
