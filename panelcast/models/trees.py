"""Histogram-based regression trees.

A histogram holds sums per node, feature and bin: the sample weight, followed by each gradient.
Histograms are additive across partitions, so split finding never needs the individual rows.

A tree is a list of splits. At each split, the smaller child gets a new node id and the larger child keeps
the parent's id. Only the smaller child is aggregated; its sibling is derived by histogram subtraction.
"""

from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

# Bin indices fit in one byte, and node ids in two.
MAX_BINS = 255
MAX_DEPTH = 16
MIN_GAIN = 1e-9
# Features are bundled into a joint histogram as long as there are at least this many rows per slot.
ROWS_PER_SLOT = 6

SplitMasks = Mapping[tuple[int, int], np.ndarray]


class Split(NamedTuple):
    """A split of ``node`` on ``feature`` <= ``last_bin``. ``child`` is the left side if ``left_moves``, else the right."""

    node: int
    feature: int
    last_bin: int
    left_moves: bool
    child: int


def build_left_masks(bins: np.ndarray, splits: Iterable[Split]) -> SplitMasks:
    """Build a bitmask of the rows that go left for each distinct (feature, last bin), reading one feature at a time."""
    thresholds = sorted({(split.feature, split.last_bin) for split in splits})
    return {
        (feature, last_bin): np.packbits(bins[feature] <= last_bin)
        for feature, last_bin in thresholds
    }


def assign_leaves(
    bins: Sequence[np.ndarray],
    splits: Sequence[Split],
    left_masks: SplitMasks | None = None,
) -> np.ndarray:
    """Return the leaf id of each row. ``bins`` holds one array of bin indices per feature.

    Node membership is stored as a bitmask, so a split costs little more than its comparison, which
    several trees can share through precomputed ``left_masks``. Splits that no row reaches are skipped.
    """
    n_rows = len(bins[0])
    mask_cache = ChainMap({}, left_masks or {})
    node_masks = {0: np.full(-(-n_rows // 8), 255, dtype=np.uint8)}
    node_masks[0][-1:] <<= -n_rows % 8
    for node, feature, last_bin, left_moves, child in splits:
        if node in node_masks:
            if (feature, last_bin) not in mask_cache:
                mask_cache[feature, last_bin] = np.packbits(bins[feature] <= last_bin)
            left = node_masks[node] & mask_cache[feature, last_bin]
            right = np.bitwise_xor(node_masks[node], left, out=node_masks[node])
            child_mask, node_masks[node] = (
                (left, right) if left_moves else (right, left)
            )
            if np.count_nonzero(child_mask):
                node_masks[child] = child_mask
    leaf_ids = np.zeros(n_rows, dtype=np.min_scalar_type(len(splits)))
    for bit in range(len(splits).bit_length()):
        if masks_with_bit := [
            mask for node, mask in node_masks.items() if node >> bit & 1
        ]:
            leaf_ids |= np.unpackbits(
                reduce(np.bitwise_or, masks_with_bit), count=n_rows
            ) * leaf_ids.dtype.type(1 << bit)
    return leaf_ids


def build_histograms(
    bins: Sequence[np.ndarray],
    nodes: np.ndarray,
    values: Sequence[np.ndarray],
    new_nodes: range,
    n_bins: int,
) -> np.ndarray:
    """Sum the weights and gradients in ``values`` into an array of shape (values, ``new_nodes``, features, bins).

    Each pass over the rows adds two values, packed as a complex number, to a joint histogram of several features.
    Constant features do not need a pass of their own.
    """
    if not (mask := nodes >= new_nodes.start).all():
        bins, nodes, values = (
            [column[mask] for column in bins],
            nodes[mask],
            [value[mask] for value in values],
        )
    histograms = np.zeros(
        (len(new_nodes), len(bins), n_bins, -(-len(values) // 2)), dtype=complex
    )
    for index in range(histograms.shape[-1] if len(nodes) else 0):
        packed_values = np.zeros(len(nodes), dtype=complex)
        for component, value in zip(
            (packed_values.real, packed_values.imag), values[2 * index :]
        ):
            component[:] = value
        _accumulate_histograms(
            histograms[..., index],
            bins,
            nodes.astype(np.int32) - new_nodes.start,
            packed_values,
        )
    return np.moveaxis(histograms.view(float), -1, 0)[: len(values)]


def _accumulate_histograms(
    histograms: np.ndarray,
    bins: Sequence[np.ndarray],
    nodes: np.ndarray,
    values: np.ndarray,
) -> None:
    """Fill an array of shape (nodes, features, bins) in place. Joint histograms cover only the observed bin ranges."""
    bin_ranges = [slice(int(column.min()), int(column.max()) + 1) for column in bins]
    sizes = [bin_range.stop - bin_range.start for bin_range in bin_ranges]
    for bundle in _bundle_features(
        sizes, len(nodes) // (ROWS_PER_SLOT * len(histograms))
    ):
        slots, first_slot = nodes.copy(), 0
        for feature in bundle:
            slots *= sizes[feature]
            slots += bins[feature]
            first_slot = first_slot * sizes[feature] + bin_ranges[feature].start
        slots -= first_slot
        joint = np.zeros(
            (len(histograms), *[sizes[feature] for feature in bundle]), dtype=complex
        )
        np.add.at(joint.ravel(), slots.astype(np.intp), values)
        for feature in bundle[:-1]:
            histograms[:, feature, bin_ranges[feature]] = joint.reshape(
                *joint.shape[:2], -1
            ).sum(axis=2)
            joint = joint.sum(axis=1)
        histograms[:, bundle[-1], bin_ranges[bundle[-1]]] = joint
    constant_features = [feature for feature, size in enumerate(sizes) if size == 1]
    histograms[
        :,
        constant_features,
        [bin_ranges[feature].start for feature in constant_features],
    ] = joint.sum(axis=1, keepdims=True)


def _bundle_features(sizes: Sequence[int], max_slots: int) -> Iterator[list[int]]:
    """Greedily bundle the feature with the most bins with those with the fewest, up to ``max_slots`` combinations."""
    remaining = sorted(
        (feature for feature, size in enumerate(sizes) if size > 1),
        key=sizes.__getitem__,
    ) or [0]
    while remaining:
        bundle = [remaining.pop()]
        n_slots = sizes[bundle[0]]
        while remaining and (n_slots := n_slots * sizes[remaining[0]]) <= max_slots:
            bundle.insert(0, remaining.pop(0))
        yield bundle


def grow_tree(
    root_histogram: np.ndarray,
    compute_histograms: Callable[[list[Split], range], np.ndarray],
    depth: int,
    min_leaf: int,
    l2: float = 0.0,
) -> tuple[list[Split], np.ndarray]:
    """Grow a tree level by level from the histogram of all rows.

    Args:
        compute_histograms: Takes the splits so far and the ids of the nodes added by the last level, and
            returns the histograms of those nodes.
        l2: L2 regularization, added to the weight of both sides of a split when computing its gain.

    Returns:
        The splits, and the per-leaf sums as an array of shape (values, nodes).
    """
    histograms = root_histogram
    totals = root_histogram[:, :, 0].sum(axis=-1)
    nodes = np.arange(1)
    splits: list[Split] = []
    for _ in range(depth):
        is_splittable = totals[0, nodes] >= 2 * min_leaf
        if not is_splittable.any():
            break
        if splits:
            child_histograms = compute_histograms(
                splits, range(totals.shape[1] - histograms.shape[1], totals.shape[1])
            )
            histograms = np.concatenate(
                [histograms - child_histograms, child_histograms], axis=1
            )
        histograms = histograms[:, is_splittable]
        nodes = nodes[is_splittable]

        gain, feature, last_bin = find_best_splits(histograms, min_leaf, l2)
        node_indices = np.arange(len(nodes))
        left = histograms[:, node_indices, feature].cumsum(axis=-1)[
            :, node_indices, last_bin
        ]
        has_gain = gain > MIN_GAIN
        histograms = histograms[:, has_gain]
        nodes = nodes[has_gain]
        left = left[:, has_gain]

        right = totals[:, nodes] - left
        left_moves = left[0] < right[0]
        children = totals.shape[1] + np.arange(len(nodes))
        totals = np.concatenate([totals, np.where(left_moves, left, right)], axis=1)
        totals[:, nodes] = np.where(left_moves, right, left)
        fields = (nodes, feature[has_gain], last_bin[has_gain], left_moves, children)
        splits += map(Split, *[field.tolist() for field in fields])
        nodes = np.concatenate([nodes, children])
    return splits, totals


def find_best_splits(
    histograms: np.ndarray, min_leaf: int | np.ndarray, l2: float = 0.0
) -> tuple[np.ndarray, ...]:
    """Return each node's best gain (squared error reduction over all gradients), with its feature and last left bin."""
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return np.einsum("v...,v...->...", sums[1:], sums[1:]) / np.maximum(
            sums[0] + l2, 1.0
        )

    # Round to single precision so that equal gains tie regardless of summation order.
    gains = (leaf_score(left) + leaf_score(right) - leaf_score(parent)).astype(
        np.float32
    )
    # Skip empty bins, which give the same split as the previous bin.
    gains *= (np.minimum(left[0], right[0]) >= min_leaf) & (histograms[0] > 0)
    gains = gains.reshape(len(gains), -1)
    return gains.max(axis=1), *np.divmod(gains.argmax(axis=1), histograms.shape[-1])
