"""Benchmark decontamination using SimHash over sliding windows (Charikar, STOC 2002).

A window is any word sequence with the same length as a benchmark item. It matches an item of that
length if their fingerprints are within a Hamming radius and the exact weighted Jaccard similarity of
their shingles meets a threshold. Shingles common to many items, such as instructions, are down-weighted.

Nearly all windows are pruned before fingerprinting: the similarity cannot exceed the fraction of the
window's weight that occurs in any item of the same length. Pruning on this upper bound is lossless.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    length,
    lit,
    pmod,
    regexp_count,
    split,
    struct,
    xxhash64,
)

from panelcast.execution import ship_package
from panelcast.llm import arrays
from panelcast.llm.expressions import text_or_empty
from panelcast.llm.hamming import HammingIndex
from panelcast.llm.tables import materialize_to_storage
from panelcast.llm.texts import Texts, TokenizedTexts, folded_alphabet, iter_text_chunks

# Larger benchmarks are split into shards of about this size. All shards use the same global shingle weights.
CHARS_PER_SHARD = 2**23
# Weight of a shingle found in at most one item. It halves each time the item count doubles, to a minimum of 1.
MAX_SHINGLE_WEIGHT = 16
SHINGLES_PER_CHUNK = 2**16
MATCHES_SCHEMA = (
    "array<struct<item_id:bigint,start:int,end:int,distance:int,similarity:double>>"
)


@dataclass(frozen=True)
class MatchRule:
    """Shingle width in words, maximum Hamming distance (of 64 bits), and minimum weighted Jaccard similarity.

    At a similarity of 0.75 the expected distance is about 11 bits, and exceeds 23 for about one window in 10,000.
    """

    width: int = 5
    radius: int = 23
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 <= self.radius <= 64 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, radius 0 to 64, and threshold above 0 and at most 1"
            )


def with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add or replace a ``matches`` column with the best-matching window for each item found in the text.

    A match contains the ``item_id``, the window's ``start`` and ``end`` in code points, its Hamming
    ``distance`` and its ``similarity``. Ties go to the earliest window. Words are case-insensitive runs
    of letters and digits, and an item shorter than the shingle width forms a single shingle. Texts and
    items that are null or contain no words never match. Long texts are not truncated.
    Rows of both tables are processed independently, including duplicates and rows with null ids.
    """
    ship_package(documents.sparkSession)
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    n_shards = math.ceil(
        (items.agg(F.sum(length("text") + 1)).first()[0] or 0) / CHARS_PER_SHARD
    )
    annotated = documents.withColumn("matches", array().cast(MATCHES_SCHEMA))
    weights = documents.sparkSession.sparkContext.broadcast(
        _Weights.counted(items, rule)
    )
    for shard in range(n_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        # Materialize between shards so that a task never holds more than one index in memory.
        annotated = (
            materialize_to_storage(annotated, "benchmark-matches")
            if shard
            else annotated
        )
        annotated = annotated.withColumn(
            "matches", concat("matches", _find_matches(shard_items, weights, rule))
        )
    return annotated


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows for which :func:`with_benchmark_matches` finds no match, preserving all columns."""
    annotated = with_benchmark_matches(
        documents.select(struct("*").alias("row"), "text"), benchmark, rule
    )
    return annotated.filter(F.size("matches") == 0).select("row.*")


def expand_with_long_lines(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Return the items plus, under the same id, each line of a multi-line item with at least ``min_words`` words.

    Use this when documents may contain only some of an item's lines, for example after line removal.
    """
    items = benchmark.select("item_id", "text")
    lines = items.filter(col("text").contains("\n")).withColumn(
        "text", explode(split("text", "\n"))
    )
    return items.unionByName(
        lines.filter(regexp_count("text", lit(r"[\p{L}\p{N}]+")) >= min_words)
    )


def _find_matches(items: DataFrame, weights: Broadcast, rule: MatchRule) -> Column:
    table = items.toArrow()
    shard_index = _BenchmarkIndex(
        table["item_id"], table["text"].to_pylist(), weights.value, rule
    )
    broadcast_index = items.sparkSession.sparkContext.broadcast(shard_index)

    @arrow_udf(MATCHES_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_index.value.search(chunk, weights.value)
                for _, chunk in iter_text_chunks(texts)
            ]
        )

    return search(text_or_empty())


class _Weights(NamedTuple):
    """Weights of the shingles shared by multiple benchmark items. All other shingles get the maximum weight.

    Every shard needs the full lookup, since a window can also contain text from items in other shards.
    """

    shared: arrays.HashSet
    weights: np.ndarray

    @classmethod
    def counted(cls, items: DataFrame, rule: MatchRule) -> "_Weights":
        shingles = items.select("text").mapInArrow(
            partial(_distinct_shingles, rule=rule), "shingle bigint"
        )
        table = (
            shingles.groupBy("shingle")
            .count()
            .filter(col("count") > 1)
            .toArrow()
            .sort_by("shingle")
        )
        weights = np.maximum(MAX_SHINGLE_WEIGHT // table["count"].to_numpy(), 1).astype(
            np.int8
        )
        return cls(arrays.HashSet(table["shingle"].to_numpy()), weights)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        hits, slots = self.shared.find(shingles)
        weights = np.full(len(shingles), MAX_SHINGLE_WEIGHT, dtype=np.int8)
        weights[hits] = self.weights[slots]
        return weights


def _distinct_shingles(
    batches: Iterable[pa.RecordBatch], rule: MatchRule
) -> Iterator[pa.RecordBatch]:
    """Yield the shingles of all items, deduplicated within each item."""
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            words = TokenizedTexts(texts, folded_alphabet())
            for item_indices, width in _group_by_shingle_width(words, rule):
                item_idx, positions = arrays.expand_ranges(
                    words.bounds[item_indices], words.per_text[item_indices] - width + 1
                )
                shingles = words.shingles(width)[positions]
                shingles = shingles[np.lexsort((shingles, item_idx))]
                yield pa.record_batch(
                    {"shingle": shingles[arrays.run_start_mask(item_idx, shingles)]}
                )


def _group_by_shingle_width(
    words: TokenizedTexts, rule: MatchRule
) -> list[tuple[np.ndarray, int]]:
    """Group items by their effective shingle width and return ``(item_indices, width)`` pairs."""
    widths = np.minimum(words.per_text, rule.width)
    return [(np.flatnonzero(widths == width), width) for width in set(widths) - {0}]


class _Bags(NamedTuple):
    """A batch of weighted shingle multisets (bags), stored in flat arrays."""

    sizes: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        starts: np.ndarray,
        sizes: np.ndarray,
        shingles: np.ndarray,
        weights: np.ndarray,
    ) -> "_Bags":
        positions = arrays.expand_ranges(starts, sizes)[1]
        return cls(sizes, shingles[positions], weights[positions])

    def simhashes(self) -> np.ndarray:
        """Compute each bag's SimHash as the bitwise weighted majority vote of its shingle hashes."""
        bits = np.unpackbits(self.shingles.view(np.uint8).reshape(-1, 8), axis=1).view(
            np.int8
        )
        votes = (2 * bits - 1) * self.weights[:, None]
        majority = (
            np.add.reduceat(votes, arrays.offsets(self.sizes)[:-1], dtype=np.int32) > 0
        )
        return np.packbits(majority, axis=1).view(np.uint64).ravel()

    def similarities(self, other: "_Bags") -> np.ndarray:
        """Compute the weighted Jaccard similarity between each bag and the corresponding bag in ``other``."""
        bag_idx = np.tile(np.repeat(np.arange(len(self.sizes)), self.sizes), 2)
        shingles = np.append(self.shingles, other.shingles)
        signed_weights = np.append(self.weights, -other.weights)
        order = np.lexsort((shingles, bag_idx))
        starts = arrays.find_runs(bag_idx[order], shingles[order])[0]
        l1_distance = np.bincount(
            bag_idx[order][starts],
            np.abs(np.add.reduceat(signed_weights[order], starts, dtype=np.int64)),
        )
        total_weight = np.bincount(bag_idx, np.abs(signed_weights))
        return (total_weight - l1_distance) / (total_weight + l1_distance)


class _ItemIndex:
    """Index of the items with a given shingle width. Item and window sizes are measured in shingles."""

    def __init__(
        self,
        words: TokenizedTexts,
        item_indices: np.ndarray,
        width: int,
        weights: _Weights,
        rule: MatchRule,
    ):
        self.width = width
        self._numbers = item_indices
        self._threshold = rule.threshold
        self._sizes = words.per_text[item_indices] - width + 1
        self._starts = arrays.offsets(self._sizes)[:-1]
        item_idx, positions = arrays.expand_ranges(
            words.bounds[item_indices], self._sizes
        )
        self._shingles = words.shingles(width)[positions]

        unique_shingles, slots = np.unique(self._shingles, return_inverse=True)
        self._known = arrays.HashSet(unique_shingles)
        self._weights = weights.of(self._shingles)
        radix = self._sizes.max() + 1
        entry_slots, self._known_sizes = np.divmod(
            np.unique(slots * radix + self._sizes[item_idx]), radix
        )
        self._known_bounds = arrays.offsets(np.bincount(entry_slots))

        fingerprints = _simhashes(
            self._starts, self._sizes, self._shingles, self._weights
        )
        self._index = HammingIndex(fingerprints, rule.radius)

    def search(
        self, words: TokenizedTexts, global_weights: _Weights
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches as parallel arrays of item index, first word, last word, distance and similarity."""
        shingles = words.shingles(self.width)
        hits, slots = self._known.find(shingles)
        weights = global_weights.of(shingles)
        for starts, sizes in self._open_windows(words, weights, hits, slots):
            for windows, items, distances in self._index.search(
                _simhashes(starts, sizes, shingles, weights)
            ):
                same_size = np.flatnonzero(sizes[windows] == self._sizes[items])
                for chunk in arrays.chunk_slices(
                    self._sizes[items[same_size]], SHINGLES_PER_CHUNK
                ):
                    pairs = same_size[chunk]
                    start = starts[windows[pairs]]
                    item_idx = items[pairs]
                    size = sizes[windows[pairs]]
                    item_bags = _Bags.of(
                        self._starts[item_idx], size, self._shingles, self._weights
                    )
                    similarity = _Bags.of(start, size, shingles, weights).similarities(
                        item_bags
                    )
                    candidates = (
                        self._numbers[item_idx],
                        start,
                        start + size + self.width - 2,
                        distances[pairs],
                        similarity,
                    )
                    yield tuple(
                        column[similarity >= self._threshold] for column in candidates
                    )

    def _open_windows(
        self,
        words: TokenizedTexts,
        weights: np.ndarray,
        hits: np.ndarray,
        slots: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starts and sizes of candidate windows whose similarity upper bound meets the threshold."""
        entry_starts = self._known_bounds[slots]
        hit_idx, entry_idx = arrays.expand_ranges(
            entry_starts, self._known_bounds[slots + 1] - entry_starts
        )
        # Pack (size, position) into one sort key, with a stride large enough that no window reaches the next size's keys.
        stride = 2 * max(len(weights), int(self._sizes.max()))
        keys = np.sort(self._known_sizes[entry_idx] * stride + hits[hit_idx])
        cum_hit_weight = arrays.offsets(weights[keys % stride])
        cum_weight = arrays.offsets(weights)
        n_new_windows = np.minimum(keys // stride, np.diff(keys, prepend=-stride))
        for key_idx, start_keys in arrays.expand_ranges_chunked(
            keys - n_new_windows + 1, n_new_windows
        ):
            sizes = keys[key_idx] // stride
            text_idx = words.text_of(keys[key_idx] % stride)
            starts = start_keys - sizes * stride
            in_bounds = (starts >= words.bounds[text_idx]) & (
                starts + sizes + self.width - 1 <= words.bounds[text_idx + 1]
            )
            key_idx = key_idx[in_bounds]
            start_keys = start_keys[in_bounds]
            starts = starts[in_bounds]
            sizes = sizes[in_bounds]
            hit_weight = (
                cum_hit_weight[np.searchsorted(keys, start_keys + sizes)]
                - cum_hit_weight[key_idx]
            )
            is_candidate = (
                hit_weight / (cum_weight[starts + sizes] - cum_weight[starts])
                >= self._threshold
            )
            if is_candidate.any():
                yield starts[is_candidate], sizes[is_candidate]


class _BenchmarkIndex:
    """Search index over one shard of benchmark items."""

    def __init__(
        self,
        item_ids: pa.ChunkedArray,
        texts: list[str],
        weights: _Weights,
        rule: MatchRule,
    ):
        words = TokenizedTexts(Texts.of(texts), folded_alphabet())
        self._item_ids = item_ids.combine_chunks()
        self._groups = [
            _ItemIndex(words, indices, width, weights, rule)
            for indices, width in _group_by_shingle_width(words, rule)
        ]

    def search(self, texts: Texts, weights: _Weights) -> pa.ListArray:
        words = TokenizedTexts(texts, folded_alphabet())
        empty_batch = (*[np.empty(0, dtype=np.int32)] * 4, np.empty(0))
        batches = [
            empty_batch,
            *(
                matches
                for group in self._groups
                for matches in group.search(words, weights)
            ),
        ]
        item_idx, first_word, last_word, distance, similarity = map(
            np.concatenate, zip(*batches)
        )
        text_idx = words.text_of(first_word)
        order = np.lexsort((first_word, -similarity, item_idx, text_idx))
        best = order[arrays.run_start_mask(text_idx[order], item_idx[order])]
        text_offsets = texts.bounds[text_idx[best]]
        fields = {
            "item_id": self._item_ids.take(item_idx[best]),
            "start": (words.starts[first_word[best]] - text_offsets).astype(np.int32),
            "end": (words.ends[last_word[best]] - text_offsets).astype(np.int32),
            "distance": distance[best],
            "similarity": similarity[best],
        }
        match_counts = np.bincount(text_idx[best], minlength=len(texts.starts))
        return arrays.to_list_array(
            match_counts, pa.record_batch(fields).to_struct_array()
        )


def _simhashes(
    starts: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    chunks = arrays.chunk_slices(sizes, SHINGLES_PER_CHUNK)
    return np.concatenate(
        [
            _Bags.of(starts[chunk], sizes[chunk], shingles, weights).simhashes()
            for chunk in chunks
        ]
    )
