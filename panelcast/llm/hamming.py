"""Hamming radius search over 64-bit fingerprints by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012)."""

from collections.abc import Iterator

import numpy as np

from panelcast.llm.arrays import PAIRS_PER_CHUNK, expand_ranges_chunked, offsets

N_BLOCKS = 4
_BLOCK_VALUES = np.arange(2**16, dtype=np.uint16)


class HammingIndex:
    """Index that buckets fingerprints by each of their four 16-bit blocks.

    By the pigeonhole principle, two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits
    in some block, so probing all buckets within that distance of each query block finds every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._block_radius = radius // N_BLOCKS
        self._flips = _BLOCK_VALUES[
            np.bitwise_count(_BLOCK_VALUES) <= self._block_radius
        ]
        blocks = _blocks(fingerprints).T
        self._members = [np.argsort(values, kind="stable") for values in blocks]
        self._bounds = [
            offsets(np.bincount(values, minlength=2**16)).astype(np.int32)
            for values in blocks
        ]

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each pair within the radius exactly once, as arrays of query index, fingerprint index and distance."""
        chunk_size = max(1, PAIRS_PER_CHUNK // len(self._flips))
        for block, (members, bounds) in enumerate(zip(self._members, self._bounds)):
            bucket_sizes = np.diff(bounds)
            for start in range(0, len(queries), chunk_size):
                probes = (
                    _blocks(queries[start : start + chunk_size])[:, block, None]
                    ^ self._flips
                ).ravel()
                hits = np.flatnonzero(bucket_sizes.take(probes))
                for hit_idx, slots in expand_ranges_chunked(
                    bounds[probes[hits]], bucket_sizes[probes[hits]]
                ):
                    query_idx = start + hits[hit_idx] // len(self._flips)
                    candidate_idx = members[slots]
                    block_distances = np.bitwise_count(
                        _blocks(queries[query_idx] ^ self._fingerprints[candidate_idx])
                    )
                    distances = block_distances.sum(axis=1, dtype=np.int32)
                    is_first_block = (block_distances <= self._block_radius).argmax(
                        axis=1
                    ) == block
                    keep = is_first_block & (distances <= self._radius)
                    yield query_idx[keep], candidate_idx[keep], distances[keep]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, N_BLOCKS)
