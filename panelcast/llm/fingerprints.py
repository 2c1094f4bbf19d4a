"""Bottom-k sketches of shingle sets (Broder, SEQUENCES 1997; Beyer et al., SIGMOD 2007).

A sketch is the sorted array of a set's ``k`` smallest hashes. Sketches are mergeable: the sketch of a union
can be computed from the sketches of its parts, and is a uniform sample of that union. Estimates are exact
for sets of fewer than ``k`` shingles, and otherwise have an error of about ``1 / sqrt(k)``.

This module uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelcast.llm.expressions import WORD_PATTERN, bind_once, text_or_empty

# Long texts are sketched in chunks of this many shingles to avoid holding all their hashes in memory at once.
SHINGLES_PER_PART = 4096


@dataclass(frozen=True)
class BottomKConfig:
    """Configuration for sketches of ``k`` hashes over shingles of ``width`` lowercased words."""

    k: int = 128
    width: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.width < 1:
            raise ValueError("k must be at least 2, and width at least 1")

    def sketch(self, text: Column | str) -> Column:
        """Sketch the full text. Fewer than ``width`` words form one shingle; null or blank text gives an empty sketch."""

        def sketch_words(words: Column) -> Column:
            last_start = greatest(size(words) - self.width, lit(0))

            def hash_shingle(start: Column) -> Column:
                return xxhash64(
                    *[get(words, start + offset) for offset in range(self.width)]
                )

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = sequence(
                    chunk_start,
                    least(chunk_start + (SHINGLES_PER_PART - 1), last_start),
                )
                return self.merge(acc, transform(starts, hash_shingle))

            chunk_starts = when(
                size(words) > 0, sequence(lit(0), last_start, lit(SHINGLES_PER_PART))
            ).otherwise(array())
            return aggregate(chunk_starts, array().cast("array<bigint>"), merge_chunk)

        return bind_once(
            regexp_extract_all(lower(text_or_empty(text)), lit(WORD_PATTERN), 0),
            sketch_words,
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their sets."""
        return F.slice(sort_array(array_distinct(concat(*sketches))), 1, self.k)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the set's cardinality from the fraction of the hash space below its k-th smallest hash."""
        fraction = (get(sketch, self.k - 1) + 2.0**63) / 2.0**64
        return coalesce(try_divide(lit(self.k - 1), fraction), size(sketch))

    def resemblance(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity of two sets. Returns 1 if both are empty."""

        def estimate(samples: Column) -> Column:
            return _size_ratio(
                array_intersect(samples[0], samples[1]),
                array_union(samples[0], samples[1]),
                1.0,
            )

        return bind_once(self._samples(first, second), estimate)

    def containment(self, first: Column, second: Column) -> Column:
        """Estimate the fraction of ``first`` contained in ``second``: 1 if it is empty, null if too small to sample."""

        def estimate(samples: Column) -> Column:
            return _size_ratio(
                array_intersect(samples[0], samples[1]),
                samples[0],
                when(size(first) == 0, 1.0),
            )

        return bind_once(self._samples(first, second), estimate)

    def _samples(self, first: Column, second: Column) -> Column:
        """Truncate both sketches to the hash range that both cover completely."""

        def truncate(max_hash: Column) -> Column:
            return array(
                *[
                    F.filter(sketch, lambda value: value <= max_hash)
                    for sketch in (first, second)
                ]
            )

        return bind_once(
            least(get(first, self.k - 1), get(second, self.k - 1), lit(2**63 - 1)),
            truncate,
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def with_sketch(
    documents: DataFrame, config: BottomKConfig = BottomKConfig()
) -> DataFrame:
    """Add or replace a ``sketch`` column computed from each row's text. Identical texts get identical sketches."""
    return documents.withColumn("sketch", config.sketch("text"))


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], config: BottomKConfig = BottomKConfig()
) -> DataFrame:
    """Group by ``keys`` and merge into one ``sketch`` per group, such as a book's pages or a source's documents.

    Null keys form their own group, and null sketches are treated as empty. Spark also applies the top-``k``
    limit in each task before the shuffle, so a skewed group sends only ``k`` hashes per task.
    """
    hashes = sketches.select(
        struct(*keys).alias("group"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("rank", rank).filter(col("rank") <= config.k)
    merged = bottom_k.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def _size_ratio(
    numerator: Column, denominator: Column, default: Column | float
) -> Column:
    return coalesce(try_divide(size(numerator), size(denominator)), lit(default))
