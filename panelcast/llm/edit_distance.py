"""Vectorized bounded Levenshtein distance for batches of string pairs.

Implements the bit-parallel algorithm of Myers (JACM 1999) in its banded form (Hyyro, Nordic Journal of
Computing 2003): one bit vector per pair covers the diagonals within the limit and slides down the DP matrix.
Pairs that need a band wider than 64 bits fall back to arbitrary-precision integers. For large batches
it is faster to process the band in blocks of 64 rows, which works for any limit.

Two fast paths avoid the DP matrix for most pairs: a q-gram filter rejects unrelated texts, and the diagonal
transition algorithm (Ukkonen, Information and Control 1985) resolves near-duplicates. All methods are exact.

Bit vectors use the standard notation: ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and
horizontal deltas, ``d0`` marks zero diagonal deltas, and ``peq`` holds the match mask of each symbol.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.llm import arrays
from panelcast.llm.texts import Texts

# Number of diagonals on each side of the main diagonal that fit in a 64-bit integer.
MAX_BAND_RADIUS = 31
PAIRS_PER_CHUNK = 8192
COLUMNS_PER_CHUNK = 32
COLUMNS_PER_BAND = 256
STRIPS_FROM = 64
CELLS_PER_CHUNK = 2**21
# Texts at least this long are first tried pair by pair, since trimming the common prefix and suffix may leave little.
MIN_TRIM_LENGTH = 512
# Diagonal transition is quadratic in the number of edits, so pairs with more edits than this use the DP matrix.
FEW_EDITS = 256
MAX_STRIDE = 1024
# Each factor combines the hashes of two adjacent ranges, doubling the q-gram length.
_QGRAM_HASH_FACTORS = np.array([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], dtype=np.uint32)
_QGRAM_LENGTH = 2 ** len(_QGRAM_HASH_FACTORS)


def candidate_distances(
    texts: Texts, first: np.ndarray, second: np.ndarray, limit: int
) -> np.ndarray:
    """Equivalent to :func:`bounded_distances`, but faster when most pairs are near-duplicates or unrelated."""
    lengths = texts.lengths
    swap = lengths[first] < lengths[second]
    longer = np.where(swap, second, first)
    shorter = np.where(swap, first, second)
    distances = np.full(len(first), limit + 1)
    pairs = np.flatnonzero(lengths[longer] - lengths[shorter] <= limit)
    pairs = pairs[
        _count_missing_qgrams(texts, shorter[pairs], longer[pairs], limit) <= limit
    ]
    diagonal_limit = min(limit, FEW_EDITS)
    distances[pairs] = _diagonal_transition_distances(
        texts, shorter[pairs], longer[pairs], diagonal_limit
    )
    if diagonal_limit < limit and len(
        pairs := pairs[distances[pairs] > diagonal_limit]
    ):
        distances[pairs] = bounded_distances(texts, first[pairs], second[pairs], limit)
    return distances


def bounded_distances(
    texts: Texts, first: np.ndarray, second: np.ndarray, limit: int
) -> np.ndarray:
    """Return the edit distances between the texts at indices ``first`` and ``second``, capped at ``limit + 1``."""
    starts, lengths = texts.starts, texts.lengths
    swap = lengths[first] < lengths[second]
    longer = np.where(swap, second, first)
    shorter = np.where(swap, first, second)
    length_diff = lengths[longer] - lengths[shorter]
    distances = np.full(len(length_diff), limit + 1)
    candidates = np.flatnonzero(length_diff <= limit)
    is_pending = np.ones(len(length_diff), dtype=bool)
    for pair in candidates[lengths[shorter[candidates]] >= MIN_TRIM_LENGTH]:
        trimmed = _trim_common_affixes(
            *(
                texts.codes[starts[idx] :][: lengths[idx]]
                for idx in (longer[pair], shorter[pair])
            )
        )
        # A DP column costs about a tenth as much for a single pair as for a batch, which amortizes it across pairs.
        if len(trimmed[1]) * len(candidates) <= 10 * lengths[shorter[pair]]:
            distances[pair], is_pending[pair] = (
                _bounded_edit_distance(*trimmed, limit),
                False,
            )
    candidates = candidates[is_pending[candidates]]
    if len(candidates) >= STRIPS_FROM:
        candidates = candidates[np.argsort(-lengths[shorter[candidates]])]
        ranks = np.cumsum(np.bincount(texts.codes) > 0, dtype=np.int32)
        dense_texts = Texts(ranks[texts.codes] - 1, texts.bounds)
        n_symbols = int(ranks[-1])
        chunk_size = max(
            1, CELLS_PER_CHUNK // max(n_symbols, int(lengths[longer[candidates]].max()))
        )
        for start in range(0, len(candidates), chunk_size):
            pairs = candidates[start : start + chunk_size]
            distances[pairs] = _in_strips(
                dense_texts, n_symbols, shorter[pairs], longer[pairs], limit
            )
        return np.minimum(distances, limit + 1)

    candidates = candidates[length_diff[candidates] <= MAX_BAND_RADIUS]
    for start in range(0, len(candidates), PAIRS_PER_CHUNK):
        pairs = candidates[start : start + PAIRS_PER_CHUNK]
        rows, columns = longer[pairs], shorter[pairs]
        distances[pairs] = _slide(
            texts.codes,
            starts[rows],
            starts[columns],
            lengths[columns],
            length_diff[pairs],
            limit,
        )
    min_cost_outside_band = np.maximum(
        2 * (MAX_BAND_RADIUS + 1) - length_diff, length_diff
    )
    for pair in np.flatnonzero(
        min_cost_outside_band < np.minimum(distances, limit + 1)
    ):
        strings = (
            texts.codes[starts[idx] :][: lengths[idx]]
            for idx in (longer[pair], shorter[pair])
        )
        distances[pair] = _bounded_edit_distance(*_trim_common_affixes(*strings), limit)
    return np.minimum(distances, limit + 1)


def _count_missing_qgrams(
    texts: Texts, shorter: np.ndarray, longer: np.ndarray, limit: int
) -> np.ndarray:
    """Count the disjoint q-grams of the shorter text that do not occur near the same position in the longer text.

    Within the limit, each missing q-gram costs an edit, and a q-gram can shift to at most ``limit + 1`` positions.
    Each bucket of that many positions has a bitmap of the q-gram hashes that start in it.
    """
    hashes = np.pad(texts.codes, (0, _QGRAM_LENGTH))
    bucket_size = limit + 1
    for power, factor in enumerate(_QGRAM_HASH_FACTORS):
        hashes = hashes[: -(2**power)] * factor + hashes[2**power :]
    n_buckets = len(hashes) // bucket_size + 2
    n_bits = bucket_size.bit_length() + 3
    hashes = np.pad(
        hashes * np.uint32(2654435761) >> (32 - n_bits),
        (0, n_buckets * bucket_size - len(hashes)),
    )
    bitmap = np.zeros(n_buckets << n_bits, dtype=bool)
    bitmap[
        hashes.reshape(n_buckets, bucket_size)
        + (np.arange(n_buckets)[:, None] << n_bits)
    ] = True

    starts, lengths = texts.starts, texts.lengths
    pair_idx, qgram_idx = arrays.expand_ranges(
        np.zeros_like(shorter), lengths[shorter] // _QGRAM_LENGTH
    )
    leftmost = starts[longer] - (limit - lengths[longer] + lengths[shorter]) // 2
    first_bucket = (
        np.maximum(leftmost[pair_idx] + qgram_idx * _QGRAM_LENGTH, 0) // bucket_size
    )
    slots = (first_bucket << n_bits) + hashes[
        starts[shorter][pair_idx] + qgram_idx * _QGRAM_LENGTH
    ]
    return np.bincount(
        pair_idx[~(bitmap[slots] | bitmap[slots + 2**n_bits])], minlength=len(shorter)
    )


def _diagonal_transition_distances(
    texts: Texts, shorter: np.ndarray, longer: np.ndarray, limit: int
) -> np.ndarray:
    """Compute distances, capped at ``limit + 1``, by tracking the furthest row on each diagonal per edit count."""
    windows = sliding_window_view(np.pad(texts.codes, (0, MAX_STRIDE)), MAX_STRIDE)
    starts, lengths = texts.starts, texts.lengths
    distances, pairs = np.full(len(shorter), limit + 1), np.arange(len(shorter))
    extents = np.stack(
        [starts[shorter], starts[longer], lengths[shorter], lengths[longer]]
    )
    frontier = np.zeros((1, len(pairs)), dtype=np.int64)
    for edits in range(limit + 1):
        if not len(pairs):
            break
        (rows, columns, n_rows, n_columns), diagonals = (
            extents,
            np.arange(-edits, edits + 1)[:, None],
        )
        ends = np.minimum(n_rows, n_columns - diagonals)
        np.minimum(frontier, ends, out=frontier)
        prefix_args = (rows + frontier, columns + diagonals + frontier, ends - frontier)
        frontier += _common_prefix_lengths(
            texts.codes, windows, *map(np.ravel, prefix_args)
        ).reshape(frontier.shape)

        length_diff = n_columns - n_rows
        is_done = (length_diff <= edits) & (
            frontier[edits + np.minimum(length_diff, edits), np.arange(len(pairs))]
            == n_rows
        )
        distances[pairs[is_done]] = edits
        pairs, extents, previous = (
            values.compress(~is_done, axis=-1) for values in (pairs, extents, frontier)
        )
        frontier = np.zeros((len(previous) + 2, len(pairs)), dtype=np.int64)
        frontier[2:] = previous
        previous += 1
        for shifted in (frontier[1:-1], frontier[:-2]):
            np.maximum(shifted, previous, out=shifted)
    return distances


def _common_prefix_lengths(
    codes: np.ndarray,
    windows: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix lengths at offsets ``first`` and ``second``, capped at ``max_lengths``."""
    prefix_lengths = np.zeros_like(max_lengths)
    stride = 8
    pending = np.flatnonzero(
        (codes.take(first, mode="clip") == codes.take(second, mode="clip"))
        & (max_lengths > 0)
    )
    while len(pending):
        stride = min(stride, MAX_STRIDE, 1 + CELLS_PER_CHUNK // len(pending))
        offset = prefix_lengths[pending]
        mismatches = (
            windows[first[pending] + offset, :stride]
            != windows[second[pending] + offset, :stride]
        )
        n_equal = mismatches.argmax(axis=1)
        all_equal = (n_equal == 0) & ~mismatches[:, 0]
        prefix_lengths[pending] = np.minimum(
            offset + np.where(all_equal, stride, n_equal), max_lengths[pending]
        )
        pending = pending[all_equal & (offset + stride < max_lengths[pending])]
        stride = 8 * stride
    return prefix_lengths


def _in_strips(
    texts: Texts, n_symbols: int, rows: np.ndarray, columns: np.ndarray, limit: int
) -> np.ndarray:
    """Compute distances, exact up to the limit. ``rows`` must be the shorter texts, sorted by descending length.

    Each 64-row block records the horizontal deltas of its last row, which carry into the next block.
    """
    n_rows = texts.lengths[rows]
    n_columns = texts.lengths[columns]
    starts = texts.starts
    left = limit // 2
    right = (limit + int((n_columns - n_rows).max())) // 2
    positions = np.arange(n_columns.max())[:, None]
    deltas = np.ones((len(positions), len(rows)), dtype=np.int8)
    for top in range(0, int(n_rows[0]), 64):
        n_active, band = np.count_nonzero(n_rows > top), slice(
            max(0, top - left), top + 64 + right
        )
        peq = np.zeros(n_active * n_symbols, dtype=np.uint64)
        peq_offsets = np.arange(n_active) * n_symbols
        row_codes = texts.codes.take(
            starts[rows[:n_active]] + positions[top : top + 64], mode="clip"
        )
        for bit, slots in enumerate(peq_offsets + row_codes):
            peq[slots] |= np.uint64(1 << bit)
        column_codes = texts.codes.take(
            starts[columns[:n_active]] + positions[band], mode="clip"
        )
        hp_carry, hn_carry = (
            (deltas[band, :n_active] == delta).astype(np.uint64) for delta in (1, -1)
        )
        vn = np.zeros(n_active, dtype=np.uint64)
        vp = ~vn
        for column, eq in enumerate(peq.take(peq_offsets + column_codes) | hn_carry):
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp, hn = vn | ~(d0 | vp), d0 & vp
            hp_shifted = hp << 1 | hp_carry[column]
            hn_shifted = hn << 1 | hn_carry[column]
            vp = hn_shifted | ~(d0 | hp_shifted)
            vn = d0 & hp_shifted
            hp_carry[column], hn_carry[column] = hp, hn
        last_bit = np.minimum(n_rows[:n_active] - top - 1, 63).astype(np.uint64)
        deltas[band, :n_active] = (hp_carry >> last_bit & 1).astype(np.int8) - (
            hn_carry >> last_bit & 1
        ).astype(np.int8)
    return n_rows + (deltas * (positions < n_columns)).sum(axis=0)


def _trim_common_affixes(
    longer: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix from two strings, which preserves their edit distance."""
    for _ in range(2):
        prefix_length = np.append(longer[: len(shorter)] != shorter, True).argmax()
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    return longer, shorter


def _bounded_edit_distance(longer: np.ndarray, shorter: np.ndarray, limit: int) -> int:
    """Compute the distance between two code point arrays, exiting early once the last cell's diagonal exceeds the limit.

    The bit vectors cover rows ``top`` to ``bottom``, which a path within the limit can cross in the next column chunk.
    """
    columns = shorter.tolist()
    length_diff = len(longer) - len(shorter)
    peq = {
        code: int.from_bytes(np.packbits(longer == code, bitorder="little"), "little")
        for code in set(columns)
    }
    vp = vn = top = bottom = dropped_delta = 0
    for start in range(0, len(columns), COLUMNS_PER_BAND):
        chunk, n_dropped = (
            columns[start : start + COLUMNS_PER_BAND],
            max(0, start - (limit - length_diff) // 2) - top,
        )
        dropped_delta += _net_vertical_delta(vp, vn, n_dropped)
        top += n_dropped
        n_kept = bottom - top
        bottom = min(len(longer), start + len(chunk) + (limit + length_diff) // 2)
        band_mask = (1 << (bottom - top)) - 1
        vp = vp >> n_dropped | band_mask >> n_kept << n_kept
        vn = vn >> n_dropped
        band_peq = {code: peq[code] >> top & band_mask for code in set(chunk)}
        for column, code in enumerate(chunk, start):
            should_check = column % COLUMNS_PER_CHUNK == 0
            if (
                should_check
                and column
                + dropped_delta
                + _net_vertical_delta(vp, vn, column + length_diff - top)
                > limit
            ):
                return limit + 1
            eq = band_peq[code]
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
            hn = (d0 & vp) << 1
            vp = (hn | (d0 | hp) ^ band_mask) & band_mask
            vn = d0 & hp & band_mask
    return (
        len(columns)
        + dropped_delta
        + vp.bit_count()
        - vn.bit_count()
        + len(longer)
        - bottom
    )


def _net_vertical_delta(vp: int, vn: int, n_rows: int) -> int:
    row_mask = (1 << n_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _slide(
    codes: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    n_columns: np.ndarray,
    length_diff: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Compute distances along the last DP cell's diagonal. It is non-decreasing, so pairs over the limit exit early.

    Bit ``k`` of column ``j`` represents row ``j - radius + k``. Rows beyond either end of the string cannot
    affect that diagonal, so it is safe for them to read characters from neighbouring strings.
    """
    radius = min(limit, MAX_BAND_RADIUS)
    width = 2 * radius + 1
    dtype = np.min_scalar_type(2**width).type
    distances = length_diff.copy()
    pairs = np.arange(len(rows))
    vn = np.full(len(rows), 2**radius - 1, dtype=dtype)
    vp = ~vn
    for start in range(0, int(n_columns.max()), COLUMNS_PER_CHUNK):
        is_active = (distances[pairs] <= limit) & (n_columns[pairs] > start)
        pairs = pairs[is_active]
        vp = vp[is_active]
        vn = vn[is_active]
        if not len(pairs):
            break
        positions = np.arange(start, start + COLUMNS_PER_CHUNK + width)[:, None]
        row_codes = codes.take(rows[pairs] + positions - radius, mode="clip")
        column_codes = codes.take(
            columns[pairs] + positions[:COLUMNS_PER_CHUNK], mode="clip"
        )
        masks = sum(
            (row_codes[bit : bit + COLUMNS_PER_CHUNK] == column_codes).astype(dtype)
            << bit
            for bit in range(width)
        )
        # Each entry starts as its column's match mask and is updated in place to the zero diagonal delta mask.
        for d0 in masks:
            d0 |= (((d0 & vp) + vp) ^ vp) | vn
            hp = vn | ~(d0 | vp)
            hn = d0 & vp
            d0_shifted = d0 >> 1
            vp, vn = hn | ~(d0_shifted | hp), d0_shifted & hp
        costs = (masks >> (radius + length_diff[pairs]).astype(dtype)) & 1 == 0
        distances[pairs] += (
            costs & (positions[:COLUMNS_PER_CHUNK] < n_columns[pairs])
        ).sum(axis=0)
    return distances
