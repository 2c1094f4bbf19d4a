"""Exact and fuzzy line deduplication, with an edit distance threshold that grows with line length.

Similar lines are found with a segment-partition join (Li, Deng, Wang and Feng, VLDB 2011). A line that
allows ``t`` edits is split into ``t + 1`` segments, so any similar line contains one of them unchanged
and near its original offset. A long line must probe for segments at every character, which produces too
many keys to shuffle. Instead, a prefilter drops the lines that cannot be similar to any other, and the
rest are grouped by length into tiles of bounded size. Each task indexes and probes the segments of a
tile, then verifies the candidate pairs by edit distance.

Lines are identified by 64-bit hashes. With 10^11 distinct lines, about one in 400 million is lost to a hash collision.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.execution import settle_worker, ship_package
from panelcast.llm import arrays, edit_distance
from panelcast.llm.expressions import bind_once, document_key
from panelcast.llm.line_screen import suspect_lines
from panelcast.llm.tables import materialize_to_storage
from panelcast.llm.texts import SubstringHashes, Texts, iter_text_chunks
from panelcast.operators.joins import join_lookup
from panelcast.session import get_shuffle_partitions

# Each length band is split into blocks of about these sizes. A tile is a pair of blocks.
LINES_PER_BLOCK = 2**18
CHARS_PER_BLOCK = 2**25
CHARS_PER_COMPARISON = 2**21
# A candidate pair is generated once per shared segment. A tile caches this many pairs; evicted ones may be verified again.
MAX_CACHED_PAIRS = 2**20


@dataclass(frozen=True)
class EditDistanceRule:
    """Similarity rule: allow one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits`` if set."""

    max_edits: int | None = None
    chars_per_edit: int = 16

    def __post_init__(self) -> None:
        if (self.max_edits or 0) < 0 or self.chars_per_edit < 2:
            raise ValueError(
                "max_edits must not be negative, and chars_per_edit must be at least 2"
            )

    def allowed(self, lengths: np.ndarray) -> np.ndarray:
        return np.clip(lengths // self.chars_per_edit, 0, self.max_edits)


def remove_duplicate_lines(
    documents: DataFrame, rule: EditDistanceRule = EditDistanceRule()
) -> DataFrame:
    """Remove every line of ``text`` that is equal or similar to an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by line number. No two
    remaining lines are similar. Blank lines are always kept, and null and empty texts are unchanged.
    Rows with the same id and text are treated as one document and get the same result. Long lines are
    not truncated for comparison.

    Returns:
        All input rows and columns, plus a ``removed`` column that replaces any existing one. It lists
        each removed ``line_no`` (zero-based), with the ``original_doc_id`` and ``original_line_no``
        of the earliest similar line, and the edit distance between the two as ``edits``.
    """
    lines = _lines(documents)
    distinct_lines = lines.groupBy("line_id").agg(
        F.min("place").alias("place"),
        first("line").alias("line"),
        count("*").alias("n_places"),
    )
    distinct_lines = materialize_to_storage(
        distinct_lines.withColumn("length", F.length("line")), "distinct-lines"
    )
    originals = materialize_to_storage(
        _find_earliest_matches(distinct_lines, rule), "original-lines"
    )

    occurrences = join_lookup(
        materialize_to_storage(lines.drop("line"), "line-places"),
        originals,
        ["line_id"],
        "inner",
    )
    removal = struct(
        "place.line_no",
        col("original.document.doc_id").alias("original_doc_id"),
        col("original.line_no").alias("original_line_no"),
        "edits",
    )
    removals = (
        occurrences.filter(col("place") != col("original"))
        .groupBy("place.document")
        .agg(sort_array(collect_set(removal)).alias("removed"))
    )
    rows = documents.drop("removed").select(
        struct("*").alias("row"), document_key().alias("document")
    )
    annotated = rows.join(removals.hint("merge"), "document", "left")
    annotated = annotated.select("row.*", coalesce("removed", array()).alias("removed"))
    return annotated.withColumn(
        "text", _drop_lines(col("text"), col("removed.line_no"))
    )


def _lines(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per non-blank line."""
    keyed = documents.select(document_key().alias("document"), "text")
    exploded = keyed.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return exploded.filter(col("line").rlike(r"\S")).select(
        xxhash64("line").alias("line_id"),
        struct("document", "line_no").alias("place"),
        "line",
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(
        F.size(line_numbers) > 0, bind_once(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def _find_earliest_matches(
    distinct_lines: DataFrame, rule: EditDistanceRule
) -> DataFrame:
    """For each duplicate line, return the position of the earliest equal or similar line and the edit distance to it."""
    ship_package(distinct_lines.sparkSession)
    exact_duplicates = distinct_lines.filter(col("n_places") > 1)
    match_dfs = [
        exact_duplicates.select(
            "line_id", col("place").alias("original"), lit(0).alias("edits")
        )
    ]
    banded, n_passes = _assign_length_bands(
        suspect_lines(distinct_lines, rule.chars_per_edit, rule.allowed), rule
    )
    tiles = _tiles(banded)
    for pass_index in range(n_passes):
        pass_tiles = tiles.filter(pmod("tile", lit(n_passes)) == pass_index)
        partitioned = pass_tiles.repartition(
            get_shuffle_partitions(distinct_lines.sparkSession), "tile"
        )
        partitioned = partitioned.sortWithinPartitions("tile", "place")
        fuzzy_matches = partitioned.mapInArrow(
            partial(_match_tiles, rule=rule), match_dfs[0].schema.toNullable()
        )
        match_dfs.append(materialize_to_storage(fuzzy_matches, "similar-lines"))
    earliest = F.min(struct("original", "edits")).alias("earliest")
    return (
        reduce(DataFrame.unionByName, match_dfs)
        .groupBy("line_id")
        .agg(earliest)
        .select("line_id", "earliest.*")
    )


def _assign_length_bands(
    distinct_lines: DataFrame, rule: EditDistanceRule
) -> tuple[DataFrame, int]:
    """Assign each line to its length ``band``, and replicate it (``is_guest``) to the bands of longer lines it could match.

    Also returns the number of passes over the tiles needed for each pass to shuffle about one copy of the lines.
    """

    def get_band(length: Column) -> Column:
        return floor(log(length) / math.log1p(1 / rule.chars_per_edit))

    length = col("length")
    lines = distinct_lines.select(
        "line_id", "place", "line", F.length("line").alias("length")
    )
    candidate_bands = sequence(
        get_band(length), get_band(length + floor(length / rule.chars_per_edit))
    )
    lines = lines.filter(length >= rule.chars_per_edit).withColumn(
        "band", explode(candidate_bands)
    )
    n_blocks = ceil(
        greatest(lit(2), count("*") / LINES_PER_BLOCK, F.sum(length) / CHARS_PER_BLOCK)
    )
    bands = materialize_to_storage(
        lines.groupBy("band").agg(
            n_blocks.alias("n_blocks"), F.sum(length).alias("chars")
        ),
        "line-bands",
    )
    shuffled_chars, total_chars = bands.agg(
        F.sum(col("chars") * (col("n_blocks") - 1)), F.sum("chars")
    ).first()
    n_passes = (
        math.ceil(shuffled_chars / max(total_chars / 2, CHARS_PER_BLOCK))
        if total_chars
        else 0
    )
    # Band widths grow geometrically, so there are few enough bands to broadcast.
    banded = lines.join(broadcast(bands.drop("chars")), "band")
    return banded.withColumn("is_guest", col("band") != get_band(length)), n_passes


def _tiles(banded: DataFrame) -> DataFrame:
    """Pair each block with every other block in its band, so that a skewed band is spread across many tasks."""
    source_block = pmod(xxhash64("line_id"), col("n_blocks"))
    target_block = col("other")
    replicated = banded.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    ).filter(target_block != source_block)
    tile = xxhash64(
        "band", least(source_block, target_block), greatest(source_block, target_block)
    )
    return replicated.select(
        tile.alias("tile"), "line_id", "place", "line", "length", "is_guest"
    )


def _match_tiles(
    batches: Iterable[pa.RecordBatch], rule: EditDistanceRule
) -> Iterator[pa.RecordBatch]:
    """Find each line's earliest similar line within its tile. Each tile's lines must be sorted by ``place``."""
    settle_worker()
    for tiles in arrays.rebatch_by_group(batches, "tile"):
        for start, size in zip(*arrays.find_runs(tiles["tile"].to_numpy())):
            lines = tiles.slice(start, size)
            later, earlier, edits = _Tile(lines, rule).earliest_matches()
            columns = [
                lines["line_id"].take(later),
                lines["place"].take(earlier),
                edits,
            ]
            yield from pa.table(columns, ["line_id", "original", "edits"]).to_batches()


class _Tile:
    """Lines of similar length, indexed in corpus order.

    A key combines the hash of a substring as long as the tile's shortest segment with the zone (offset bucket)
    in which it starts.
    """

    def __init__(self, lines: pa.Table, rule: EditDistanceRule):
        self._lines = lines["line"].combine_chunks()
        self._is_guest = lines["is_guest"].to_numpy()
        self._lengths = lines["length"].to_numpy().astype(np.int64)
        self._allowed = rule.allowed(self._lengths)
        self._width = int((self._lengths // (self._allowed + 1)).min())
        self._zone = 2 * int(self._allowed.max()) + 1
        n_words = int(self._lengths.max()) // 32 + 1
        self._signatures = np.concatenate(
            [
                _trigram_signatures(texts, n_words)
                for _, texts in iter_text_chunks(self._lines)
            ]
        )
        self._earliest = np.arange(len(lines))
        self._edits = np.zeros(len(lines), dtype=np.int32)
        self._verified = np.empty(0, dtype=np.int64)

    def earliest_matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lines that match an earlier line, the earliest match for each, and their edit distances."""
        keys, bounds, postings = self._index()
        for later, slots in self._hits(keys, postings[bounds[:-1]]):
            self._verified = self._verified[:0]
            # Scan each posting list in order and stop at a match, which skips most pairs in a group of near-duplicates.
            starts = bounds[slots]
            stops = bounds[slots + 1]
            batch_size = 2
            while len(later):
                for hit_indices, posting_indices in arrays.expand_ranges_chunked(
                    starts, np.minimum(stops - starts, batch_size)
                ):
                    self._compare(later[hit_indices], postings[posting_indices])
                starts = starts + batch_size
                batch_size = 4 * batch_size
                is_active = (starts < stops) & (
                    postings.take(starts, mode="clip") < self._earliest[later]
                )
                later = later[is_active]
                starts = starts[is_active]
                stops = stops[is_active]
        matched = np.flatnonzero(self._earliest < np.arange(len(self._earliest)))
        return matched, self._earliest[matched], self._edits[matched]

    def _index(self) -> tuple[arrays.HashSet, np.ndarray, np.ndarray]:
        """Build an inverted index: the segment keys, their posting list bounds, and the sorted lists of line indices."""
        keys, postings = map(np.concatenate, zip(*self._segments()))
        postings = postings[np.argsort(keys, kind="stable")]
        keys.sort()
        bounds = np.flatnonzero(np.append(arrays.run_start_mask(keys), True)).astype(
            np.int32
        )
        keys = keys[bounds[:-1]]
        return arrays.HashSet(keys), bounds, postings

    def _segments(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each segment's key for every zone it can shift into, along with its line index.

        At least one unchanged segment is preceded by no more edits than segments, so its index bounds its shift.
        """
        for rows, texts in iter_text_chunks(self._lines):
            n_segments = self._allowed[rows] + 1
            line_indices, segment_numbers = arrays.expand_ranges(
                np.zeros_like(n_segments), n_segments
            )
            offsets = (
                segment_numbers
                * texts.lengths[line_indices]
                // n_segments[line_indices]
            )
            hashes = self._hashes(texts, texts.starts[line_indices] + offsets)
            first_zone = (offsets - segment_numbers) // self._zone
            last_zone = (offsets + segment_numbers) // self._zone
            segment_indices, zones = arrays.expand_ranges(
                first_zone, last_zone - first_zone + 1
            )
            yield hashes[segment_indices] + zones, (
                rows.start + line_indices[segment_indices]
            ).astype(np.int32)

    def _hashes(self, texts: Texts, starts: np.ndarray | None = None) -> np.ndarray:
        """Hash some or all substrings. The hash set uses the low bits, so the well-distributed high bits are swapped there."""
        return (
            SubstringHashes(texts.codes)
            .unmixed(self._width, starts)
            .byteswap(inplace=True)
        )

    def _hits(
        self, keys: arrays.HashSet, first_postings: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probe the index and yield bounded batches of (line index, key slot) pairs for keys from earlier lines."""
        buffer = []
        for rows, texts in iter_text_chunks(self._lines):
            line_indices, offsets = arrays.expand_ranges(
                np.zeros_like(texts.starts), texts.lengths + 1
            )
            probes = self._hashes(texts)
            probes += offsets[: len(probes)] // self._zone
            hits, slots = keys.find(probes, in_order=False)
            later = rows.start + line_indices[hits]
            buffer.append(
                _sorted_unique(
                    (later * len(first_postings) + slots)[first_postings[slots] < later]
                )
            )
            if sum(map(len, buffer)) >= arrays.PAIRS_PER_CHUNK or rows.stop == len(
                self._lines
            ):
                yield np.divmod(np.concatenate(buffer), len(first_postings))
                buffer = []

    def _compare(self, later: np.ndarray, earlier: np.ndarray) -> None:
        """Filter and verify the candidate pairs that could give a line an earlier match.

        Pairs of replicated (``is_guest``) lines are skipped, since they are compared in the longer line's band.
        """
        passes_length_filter = np.abs(
            self._lengths[later] - self._lengths[earlier]
        ) <= self._limits(later, earlier)
        is_candidate = (
            passes_length_filter
            & (earlier < self._earliest[later])
            & ~(self._is_guest[later] & self._is_guest[earlier])
        )
        later, earlier = np.divmod(
            _sorted_unique((later * len(self._lines) + earlier)[is_candidate]),
            len(self._lines),
        )
        passes_trigram_filter = np.zeros(len(later), dtype=bool)
        for chunk in arrays.chunk_slices(self._lengths[later], CHARS_PER_COMPARISON):
            hamming_distances = np.bitwise_count(
                self._signatures[later[chunk]] ^ self._signatures[earlier[chunk]]
            ).sum(axis=1)
            # One edit removes at most three trigrams and adds at most three.
            passes_trigram_filter[chunk] = hamming_distances <= 6 * self._limits(
                later[chunk], earlier[chunk]
            )
        new_pairs = np.setdiff1d(
            (later * len(self._lines) + earlier)[passes_trigram_filter],
            self._verified,
            assume_unique=True,
        )
        self._verified = np.append(self._verified, new_pairs)[-MAX_CACHED_PAIRS:]
        later, earlier = np.divmod(new_pairs, len(self._lines))
        # Verify each line's earliest candidate first; if it matches, the rest need no edit distance computation.
        is_first = arrays.run_start_mask(later)
        for mask in (is_first, ~is_first):
            pairs = np.flatnonzero(mask & (earlier < self._earliest[later]))
            for chunk in arrays.chunk_slices(
                self._lengths[later[pairs]], CHARS_PER_COMPARISON
            ):
                self._verify(later[pairs[chunk]], earlier[pairs[chunk]])

    def _verify(self, later: np.ndarray, earlier: np.ndarray) -> None:
        """Compute edit distances and record each line's earliest match. Pairs must be sorted in ascending order."""
        line_indices, inverse = np.unique(
            np.append(later, earlier), return_inverse=True
        )
        texts = Texts.of(self._lines.take(line_indices).to_pylist())
        limits = self._limits(later, earlier)
        edits = edit_distance.candidate_distances(
            texts, *np.split(inverse, 2), int(limits.max())
        )
        matches = np.flatnonzero((edits <= limits) & (earlier < self._earliest[later]))
        first_matches = matches[arrays.run_start_mask(later[matches])]
        self._earliest[later[first_matches]], self._edits[later[first_matches]] = (
            earlier[first_matches],
            edits[first_matches],
        )

    def _limits(self, later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return np.minimum(self._allowed[later], self._allowed[earlier])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[arrays.run_start_mask(sorted_values)]


def _trigram_signatures(texts: Texts, n_words: int) -> np.ndarray:
    """Return a bit signature per line: the parity of its trigram count in each of ``64 * n_words`` hash buckets."""
    codes = texts.codes
    n_lines = len(texts.starts)
    n_buckets = 64 * n_words
    hashes = (
        (codes * np.uint32(65599) + np.roll(codes, 1)) * np.uint32(65599)
        + np.roll(codes, 2)
    ) * 2654435761
    bins = (hashes.astype(np.int64) * n_buckets >> 32) + np.repeat(
        np.arange(n_lines) * n_buckets, texts.lengths + 1
    )
    # The first two trigrams of a line overlap the previous line, so they go to an extra bin that is discarded.
    bins[texts.starts] = bins[texts.starts + 1] = n_lines * n_buckets
    return (
        np.packbits(np.bincount(bins)[:-1].astype(np.uint8) & 1)
        .view(np.uint64)
        .reshape(n_lines, n_words)
    )
