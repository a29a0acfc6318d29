"""Similarity join for one region that fits in a task. See `metric_join` for the algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NUM_PIVOTS = 8
# Split a region only if its cells need at most this fraction of the unsplit region's comparisons.
MAX_SPLIT_COST_RATIO = 0.75
_BRUTE_FORCE_THRESHOLD = 2 * NUM_PIVOTS
_COLUMNS_PER_BATCH = 2048


def window_width(threshold_pct: int) -> float:
    """Return twice the maximum Jaccard distance between similar sets, plus a rounding tolerance."""
    return 2 * (1 - threshold_pct / 100) + 1e-9


def find_similar_pairs(
    sets: list[np.ndarray], is_replica: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return an n x 2 array of the indices of similar sets, excluding pairs of two replicas."""
    pair_batches = _join_members(sets, np.arange(len(sets)), is_replica, threshold_pct)
    return np.concatenate([np.empty((0, 2), np.int64), *pair_batches])


def find_spanning_pairs(pairs: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return a spanning forest that pairs each node with the smallest index in its component."""
    roots = np.arange(num_nodes)
    while len(pairs := pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]):
        np.minimum.at(roots, roots[pairs].max(axis=1), roots[pairs].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return np.column_stack([roots[non_roots], non_roots])


def _join_members(
    sets: list[np.ndarray],
    members: np.ndarray,
    is_replica: np.ndarray,
    threshold_pct: int,
) -> Iterator[np.ndarray]:
    primaries = np.flatnonzero(~is_replica)
    member_sets = [sets[member] for member in members]
    if len(primaries) == 0 or len(members) < 2:
        return
    if len(primaries) > _BRUTE_FORCE_THRESHOLD:
        intersections, unions = _compute_overlaps(
            member_sets, primaries[np.arange(NUM_PIVOTS) * len(primaries) // NUM_PIVOTS]
        )
        in_cell, is_primary = _assign_cells(
            1 - intersections / unions, is_replica, threshold_pct
        )
        if is_primary.sum(axis=0) @ in_cell.sum(axis=0) <= MAX_SPLIT_COST_RATIO * len(
            primaries
        ) * len(members):
            for cell_mask, primary_mask in zip(in_cell.T, is_primary.T):
                yield from _join_members(
                    sets, members[cell_mask], ~primary_mask[cell_mask], threshold_pct
                )
            return
    intersections, unions = _compute_overlaps(member_sets, primaries)
    left, col_indices = np.nonzero(100 * intersections >= threshold_pct * unions)
    right = primaries[col_indices]
    yield members[np.column_stack([left, right])[is_replica[left] | (left < right)]]


def _assign_cells(
    distances: np.ndarray, is_replica: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two set-by-pivot masks: whether the set is in the cell, and if it is primary there."""
    cells = np.arange(NUM_PIVOTS)
    nearest_cell = distances.argmin(axis=1)[:, None]
    is_replica = is_replica[:, None]
    in_window = distances - distances.min(axis=1, keepdims=True) <= window_width(
        threshold_pct
    )
    return in_window & (is_replica | (cells >= nearest_cell)), ~is_replica & (
        cells == nearest_cell
    )


def _compute_overlaps(
    sets: list[np.ndarray], query_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of every set with each set at `query_indices`."""
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = elements.argsort()
    is_duplicate = np.append(False, np.diff(elements[order]) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    row_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    col_indices = np.cumsum(~is_duplicate[is_shared]) - 1

    intersections = np.zeros((len(sets), len(query_indices)), np.int64)
    for col_offset in range(0, col_indices.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        start, stop = col_indices.searchsorted(
            [col_offset, col_offset + _COLUMNS_PER_BATCH]
        )
        incidence = np.zeros(
            (len(sets), col_indices[stop - 1] - col_offset + 1), np.float32
        )
        incidence[row_indices[start:stop], col_indices[start:stop] - col_offset] = 1
        intersections += (incidence @ incidence[query_indices].T).astype(np.int64)
    intersections[query_indices, np.arange(len(query_indices))] = sizes[query_indices]
    return intersections, sizes[:, None] + sizes[query_indices] - intersections
