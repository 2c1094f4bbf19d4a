"""Candidate generation for near-duplicate lines, so that only likely matches have to be compared.

A line with an edit budget of ``t`` is split into ``t + 1`` segments. Treating the line as circular, one segment is
unchanged in a similar line, and the next ``k`` have at most ``k`` edits in total (Qin and Xiao, VLDB 2018). Half of
the next segment is therefore unchanged too. A segment and that half form a key that unrelated lines rarely share, and
a sketch of the text after the segment rejects most false positives. Neither filter has false negatives.

Lines are sharded by length. Each task indexes the keys of one shard, then probes the index with the lines of that
shard and of later shards within length range. Each line is indexed once, and each pair meets in exactly one shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, floor, log, pmod, sequence

from panelcast.execution import settle_worker
from panelcast.llm import arrays
from panelcast.llm.tables import materialize_to_storage
from panelcast.llm.texts import SubstringHashes, Texts, iter_text_chunks
from panelcast.sources.tables import create_small_table

CHARS_PER_SHELF = 2**26
# A small corpus gets smaller shards, down to this size, so that it uses all cores.
MIN_CHARS_PER_SHARD = 2**22
# Lines are bucketed by length. The range of lengths that a line can match spans about this many buckets.
LENGTH_BUCKETS_IN_RANGE = 8
# One pass shuffles at most about this many copies of the lines.
REPLICAS_PER_PASS = 1.5
# A key with more owners than this, or more hits in one chunk, is hot: its lines become candidates without pair checks.
MAX_OWNERS_CHECKED = 256
MAX_HITS_CHECKED = 64
# One in this many hits is checked first, which resolves most near-duplicates early.
EARLY_HITS = 16

EditBudgetFn = Callable[[np.ndarray], np.ndarray]


def suspect_lines(
    distinct_lines: DataFrame, chars_per_edit: int, allowed: EditBudgetFn
) -> DataFrame:
    """Return ``line_id``, ``place`` and ``line`` for both lines of every similar pair, with few false positives.

    Args:
        allowed: Maps line lengths to the maximum edit distance, at most one edit per ``chars_per_edit``.
    """
    lines = distinct_lines.select("line_id", "place", "line", "length").filter(
        col("length") >= chars_per_edit
    )
    assignments, n_shards, n_passes = _assign_shards(lines, chars_per_edit)
    screen_shard = partial(
        _find_candidates, chars_per_edit=chars_per_edit, allowed=allowed
    )
    candidates = lines.limit(0)
    for pass_index in range(n_passes):
        pass_rows = assignments.filter(col("shelf") % n_passes == pass_index)
        sharded = pass_rows.repartitionById(
            math.ceil(n_shards / n_passes), (col("shelf") / n_passes).cast("int")
        )
        screened = sharded.sortWithinPartitions("is_visitor").mapInArrow(
            screen_shard, assignments.schema.toNullable()
        )
        candidates = candidates.unionByName(
            materialize_to_storage(screened, "screened-lines").select(*lines.columns)
        )
    return materialize_to_storage(
        candidates.drop("length").dropDuplicates(["line_id"]), "suspect-lines"
    )


def _assign_shards(lines: DataFrame, chars_per_edit: int) -> tuple[DataFrame, int, int]:
    """Assign each line to its home shard (``shelf``) and replicate it to earlier shards in range (``is_visitor``).

    Returns the assignments, the number of shards and the number of passes.
    """

    def length_bucket(length: Column) -> Column:
        return floor(
            LENGTH_BUCKETS_IN_RANGE * log(length) / math.log1p(1 / chars_per_edit)
        )

    spark = lines.sparkSession
    length = col("length")
    bucketed = lines.withColumn("grade", length_bucket(length))
    min_match_bucket = length_bucket(length - floor(length / (chars_per_edit + 1)))
    # Length buckets widen geometrically, so there are few enough to collect.
    bucket_stats = sorted(
        bucketed.groupBy("grade")
        .agg(F.sum(length), F.min(length), F.min(min_match_bucket))
        .collect()
    )
    total_chars = sum(chars for _, chars, *_ in bucket_stats)
    capacity = min(
        CHARS_PER_SHELF,
        max(MIN_CHARS_PER_SHARD, total_chars // spark.sparkContext.defaultParallelism),
    )

    layout = []
    starts = {}
    end = 0
    width = 0
    shuffled_chars = 0
    for bucket, chars, min_length, min_bucket in bucket_stats:
        if width != (width := _min_segment_width(min_length, chars_per_edit)):
            end += -end % capacity
        starts[bucket] = end
        first_shard = (
            next(start for other, start in starts.items() if other >= min_bucket)
            // capacity
        )
        layout.append((bucket, end, chars, first_shard))
        shuffled_chars += chars * ((end + chars // 2) // capacity - first_shard + 1)
        end += chars

    layout_df = create_small_table(
        spark,
        layout,
        dict.fromkeys(["grade", "start", "chars", "first_shelf"], "bigint"),
    )
    home_shard = floor((col("start") + pmod("line_id", "chars")) / capacity)
    assignments = bucketed.join(broadcast(layout_df), "grade").withColumn(
        "shelf", explode(sequence("first_shelf", home_shard))
    )
    assignments = assignments.select(
        *lines.columns, "shelf", (col("shelf") != home_shard).alias("is_visitor")
    )
    return (
        assignments,
        math.ceil(end / capacity),
        math.ceil(
            shuffled_chars / max(REPLICAS_PER_PASS * total_chars, 4 * CHARS_PER_SHELF)
        ),
    )


def _min_segment_width(length: int, chars_per_edit: int) -> int:
    """Return a lower bound on the segment width of lines of at least this length."""
    edits = length // chars_per_edit
    return chars_per_edit * edits // (edits + 1)


def _find_candidates(
    batches: Iterable[pa.RecordBatch], chars_per_edit: int, allowed: EditBudgetFn
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's candidates. Its own lines must come first and are buffered; replicas are streamed."""
    settle_worker()
    batches, local_batches = filter(len, batches), []
    for batch in batches:
        n_local = batch["is_visitor"].false_count
        local_batches += [batch[:n_local]] if n_local else []
        if n_local < len(batch):
            batches = chain([batch[n_local:]], batches)
            break
    if local_batches:
        local_lines = pa.Table.from_batches(local_batches)
        index = _SegmentIndex(local_lines, chars_per_edit, allowed)
        for batch in batches:
            yield batch.filter(index.probe(batch))
        has_hit = np.concatenate(
            list(
                map(
                    index.probe,
                    local_batches,
                    arrays.offsets(list(map(len, local_batches))),
                )
            )
        )
        yield from local_lines.filter(has_hit | index.was_hit()).to_batches()


class _SegmentIndex:
    """Inverted index of segment keys. Each entry packs a key into its upper bits and a segment id into the rest."""

    def __init__(self, lines: pa.Table, chars_per_edit: int, allowed: EditBudgetFn):
        self._ids = lines["line_id"].to_numpy()
        self._lengths = lines["length"].to_numpy().astype(np.int64)
        self._allowed, self._width = allowed, _min_segment_width(
            int(self._lengths.min()), chars_per_edit
        )
        self._n_sketched = 3 if self._lengths.min() >= 3 * chars_per_edit else 2
        self._context = self._n_sketched * self._width
        self._bounds = arrays.offsets(allowed(self._lengths) + 1)
        self._owners = np.repeat(
            np.arange(len(lines), dtype=np.int32), np.diff(self._bounds)
        )
        n_segments, offset = len(self._owners), 0
        self._number_mask = 2 ** n_segments.bit_length() - 1
        self._ends = np.empty(n_segments, dtype=np.int32)
        anchors = np.empty(n_segments, dtype=np.int64)
        self._sketches = np.empty(n_segments, dtype=np.uint64)
        entries = np.empty((2, n_segments), dtype=np.int64)
        half_width = self._width // 2
        for _, texts, lengths in chain.from_iterable(
            map(self._rings, lines["line"].chunks)
        ):
            counts = allowed(lengths) + 1
            hashes = SubstringHashes(texts.codes)
            line_idx, ordinal = arrays.expand_ranges(np.ones_like(counts), counts)
            segments = slice(offset, offset := offset + len(line_idx))
            self._ends[segments] = ordinal * lengths[line_idx] // counts[line_idx]
            ends = texts.starts[line_idx] + self._ends[segments]
            anchors[segments] = hashes.unmixed(self._width, ends - self._width)
            self._sketches[segments] = _sketches(texts.codes, ends, self._context)
            for side in range(2):
                keys = _keys(
                    anchors[segments],
                    hashes.unmixed(half_width, ends + side * half_width),
                    side,
                )
                entries[side, segments] = keys & ~self._number_mask | np.arange(
                    segments.start, segments.stop
                )
        self._entries = entries.ravel()
        self._entries.sort()
        self._anchors, self._keys = _BloomFilter(anchors), _BloomFilter(self._entries)
        del anchors
        self._directory = _HashPrefixIndex(self._entries)
        self._counts = np.zeros(
            len(self._entries), dtype=np.min_scalar_type(MAX_OWNERS_CHECKED + 1)
        )
        self._is_alone = np.ones(n_segments, dtype=bool)
        for start in range(0, len(self._entries), arrays.PAIRS_PER_CHUNK):
            chunk = self._entries[
                start : start + arrays.PAIRS_PER_CHUNK + MAX_OWNERS_CHECKED + 1
            ]
            run_starts, counts = arrays.find_runs(chunk & ~self._number_mask)
            self._counts[start + run_starts] = np.minimum(
                counts, MAX_OWNERS_CHECKED + 1
            )
            self._is_alone[chunk[np.repeat(counts > 1, counts)] & self._number_mask] = (
                False
            )
        self._is_hit = np.zeros(len(lines), dtype=bool)
        self._is_crowd_hit = np.zeros(2 * n_segments, dtype=bool)

    def probe(
        self, lines: pa.RecordBatch, local_offset: int | None = None
    ) -> np.ndarray:
        """Return a mask of the lines that contain another line's key at a position within the edit budget.

        Probing with replicas from other shards also marks the indexed lines that they match.

        Args:
            local_offset: When probing with the shard's own lines, the index of the first one. Keys unique to a line
                are then skipped. Two similar lines find each other, so one valid hit per line is enough.
        """
        ids = lines["line_id"].to_numpy()
        has_hit = np.zeros(len(lines), dtype=bool)
        for rows, texts, lengths in self._rings(lines["line"]):
            is_unique = np.zeros(len(texts.codes), dtype=bool)
            if local_offset is not None:
                local_segments = slice(
                    self._bounds[local_offset + rows.start],
                    self._bounds[local_offset + rows.stop],
                )
                starts = texts.starts[
                    self._owners[local_segments] - local_offset - rows.start
                ]
                is_unique[starts + self._ends[local_segments]] = self._is_alone[
                    local_segments
                ]
            ends, first_entries, counts, is_hot = self._hits(texts, is_unique)
            line_idx = np.searchsorted(texts.bounds, ends, side="right") - 1
            has_hit[rows.start + line_idx[is_hot]] = self._is_crowd_hit[
                first_entries[is_hot]
            ] = True
            ends, first_entries, counts, line_idx = (
                values[~is_hot] for values in (ends, first_entries, counts, line_idx)
            )
            sketches = _sketches(texts.codes, ends, self._context)
            positions = ends - texts.starts[line_idx]
            is_early = np.arange(len(ends)) % EARLY_HITS == 0
            for in_phase in (is_early, ~is_early):
                pending = np.flatnonzero(
                    in_phase
                    if local_offset is None
                    else in_phase & ~has_hit[rows][line_idx]
                )
                for hit, entry in arrays.expand_ranges_chunked(
                    first_entries[pending], counts[pending]
                ):
                    hit = pending[hit]
                    segment = self._entries[entry] & self._number_mask
                    # An edit removes at most two character bigrams and adds at most two.
                    is_close = (
                        np.bitwise_count(sketches[hit] ^ self._sketches[segment])
                        <= 4 * self._n_sketched
                    )
                    hit, segment, probe_line = (
                        hit[is_close],
                        segment[is_close],
                        line_idx[hit[is_close]],
                    )
                    owner = self._owners[segment]
                    shift = positions[hit] - self._ends[segment]
                    length = lengths[probe_line]
                    owner_length = self._lengths[owner]
                    min_edits = np.abs(shift) + np.abs(length - owner_length - shift)
                    is_valid = min_edits <= self._allowed(
                        np.minimum(length, owner_length)
                    )
                    is_valid &= ids[rows][probe_line] != self._ids[owner]
                    has_hit[rows.start + probe_line[is_valid]] = True
                    if local_offset is None:
                        self._is_hit[owner[is_valid]] = True
        return has_hit

    def was_hit(self) -> np.ndarray:
        """Return a mask of the indexed lines that may be similar to a replica, or own a hot key that was hit."""
        first_entries = np.flatnonzero(self._is_crowd_hit)
        for _, entry in arrays.expand_ranges_chunked(
            first_entries, self._n_owners(first_entries)
        ):
            self._is_hit[self._owners[self._entries[entry] & self._number_mask]] = True
        return self._is_hit

    def _rings(self, lines: pa.Array) -> Iterator[tuple[slice, Texts, np.ndarray]]:
        """Yield chunks of lines, each with its prefix appended for wraparound, along with their original lengths."""
        prefixes = pc.utf8_slice_codeunits(lines, 0, self._context)
        for rows, texts in iter_text_chunks(
            pc.binary_join_element_wise(lines, prefixes, pa.scalar("", lines.type))
        ):
            yield rows, texts, texts.lengths - self._context

    def _hits(self, texts: Texts, is_unique: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the segment end, first entry, entry count and hot-key flag of each indexed key found in the texts."""
        hashes = SubstringHashes(texts.codes)
        half_width = self._width // 2
        anchors = hashes.unmixed(self._width)[: -self._context - 1]
        starts = self._anchors.may_hold(anchors)
        anchors = anchors[starts]
        ends = starts + self._width
        # An edit in the first half shifts the second half by at most one position.
        shifted = (anchors, ends)
        aligned = (anchors[~is_unique[ends]], ends[~is_unique[ends]])
        variants = [
            (*aligned, 0, 0),
            (*aligned, 1, half_width),
            (*shifted, 1, half_width - 1),
            (*shifted, 1, half_width + 1),
        ]
        keys = np.concatenate(
            [
                _keys(anchor, hashes.unmixed(half_width, end + gap), side)
                for anchor, end, side, gap in variants
            ]
        )
        ends = np.concatenate([end for _, end, *_ in variants])
        candidates = self._keys.may_hold(keys)
        keys, inverse, n_hits = np.unique(
            keys[candidates] & ~self._number_mask,
            return_inverse=True,
            return_counts=True,
        )
        first_entries = self._directory.places(keys)
        is_indexed = (
            self._entries.take(first_entries, mode="clip") & ~self._number_mask == keys
        )
        counts = self._counts.take(first_entries, mode="clip").astype(np.int64)
        is_hot = (counts > MAX_OWNERS_CHECKED) | (n_hits > MAX_HITS_CHECKED)
        candidates = candidates[is_indexed[inverse]]
        inverse = inverse[is_indexed[inverse]]
        return (
            ends[candidates],
            first_entries[inverse],
            counts[inverse],
            is_hot[inverse],
        )

    def _n_owners(self, first_entries: np.ndarray) -> np.ndarray:
        return (
            self._directory.places(self._entries[first_entries] | self._number_mask)
            - first_entries
        )


class _HashPrefixIndex:
    """Start offsets of each bit prefix in a sorted hash array, which avoids most cache misses of a binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        n_bits = max(1, len(sorted_hashes).bit_length() - 3)
        self._hashes = sorted_hashes
        self._shift = 64 - n_bits
        self._n_negative = 2 ** (n_bits - 1)
        lower_bounds = np.arange(-self._n_negative, self._n_negative) << self._shift
        self._starts = np.append(
            np.searchsorted(sorted_hashes, lower_bounds), len(sorted_hashes)
        ).astype(np.int32)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the left insertion point of each hash in the sorted array, like ``np.searchsorted``."""
        buckets = (hashes >> self._shift) + self._n_negative
        low = self._starts[buckets].astype(np.int64)
        high = self._starts[buckets + 1].astype(np.int64)
        pending = np.flatnonzero(low < high)
        while len(pending):
            left, right = low[pending], high[pending]
            middle = (left + right) >> 1
            is_below = self._hashes[middle] < hashes[pending]
            left = np.where(is_below, middle + 1, left)
            right = np.where(is_below, right, middle)
            low[pending], high[pending] = left, right
            pending = pending[left < right]
        return low


class _BloomFilter:
    """Blocked Bloom filter that sets two bits of a single byte per hash, chosen by the hash's upper bits."""

    def __init__(self, hashes: np.ndarray):
        n_bits = len(hashes).bit_length() + 4
        self._shift = 64 - n_bits - 3
        self._bytes = np.zeros(2 ** (n_bits - 3), dtype=np.uint8)
        for start in range(0, len(hashes), arrays.PAIRS_PER_CHUNK):
            np.bitwise_or.at(
                self._bytes,
                *self._places(hashes[start : start + arrays.PAIRS_PER_CHUNK]),
            )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, masks = self._places(hashes)
        return np.flatnonzero(
            self._bytes.take(byte_indices, mode="wrap") & masks == masks
        )

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix = (hashes.view(np.uint64) >> self._shift).view(np.int64)
        low_byte = prefix.astype(np.uint8)
        prefix >>= 6
        return prefix, np.uint8(1) << (low_byte & 7) | np.uint8(1) << (
            low_byte >> 3 & 7
        )


def _keys(anchors: np.ndarray, half_hashes: np.ndarray, side: int) -> np.ndarray:
    return (anchors + side) * 0x2545F4914F6CDD1D + half_hashes


def _sketches(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit sketch per range: bigrams are hashed into 64 buckets, and each bit is a bucket count's parity."""
    bigram_buckets = (codes[:-1] * np.uint32(65599) + codes[1:]) * np.uint32(
        2654435761
    ) >> 26
    parities = np.empty(len(codes), dtype=np.uint64)
    parities[0], parities[1:] = 0, bigram_buckets
    np.bitwise_xor.accumulate(
        np.left_shift(np.uint64(1), parities, out=parities), out=parities
    )
    return parities[starts + width - 1] ^ parities[starts]
