"""Small numpy and Arrow tools for work on many rows at once inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PAIRS_PER_CHUNK = 2**19


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the constants of the SplitMix64 finalizer."""
    mixed = values.view(np.uint64)
    mixed = mixed ^ (mixed >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every position in the given ranges: the number of its range, and the position."""
    ranges = np.repeat(np.arange(len(sizes)), sizes)
    return ranges, np.arange(len(ranges)) + np.repeat(
        starts - offsets(sizes)[:-1], sizes
    )


def expand_ranges_chunked(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`expand`, but a bounded number of positions at a time."""
    for step in chunk_slices(sizes, PAIRS_PER_CHUNK):
        ranges, positions = expand_ranges(starts[step], sizes[step])
        yield ranges + step.start, positions


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut pieces into consecutive slices of at most ``limit`` in total size, or of one larger piece."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    differs = np.zeros(len(columns[0]), dtype=bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the sizes of the runs of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def flatten_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of lists, and their elements end to end."""
    whole = lists.combine_chunks()
    return whole.value_lengths().to_numpy(), whole.flatten().to_numpy()


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Recut batches that are sorted by ``key`` so that no group is split. Groups must be of bounded size."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = int(find_runs(batch[key].to_numpy())[0][-1])
        if last_group or (waiting and waiting[0][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*waiting, batch[:last_group]])
            waiting = []
        waiting.append(batch[last_group:])
    if waiting:
        yield pa.Table.from_batches(waiting)


class HashSet:
    """Distinct hashes in ascending order, with a bitmap that turns most others away before any search."""

    def __init__(self, ascending: np.ndarray):
        self.hashes = ascending
        self._mask = 2 ** (len(ascending).bit_length() + 4) - 1
        self._may_hold = np.zeros(self._mask + 1, dtype=bool)
        self._may_hold[ascending & self._mask] = True

    def find(
        self, hashes: np.ndarray, in_order: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """The places of those ``hashes`` that are in the set, and their places in the set.

        Without ``in_order`` they come by their value, which makes the search of a large set faster.
        """
        places = np.flatnonzero(self._may_hold.take(hashes & self._mask))
        places = places if in_order else places[np.argsort(hashes[places])]
        slots = np.searchsorted(self.hashes, hashes[places])
        found = self.hashes.take(slots, mode="clip") == hashes[places]
        return places[found], slots[found]
