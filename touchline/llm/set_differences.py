"""Intersection sizes of sets that are delta-encoded against a pivot set."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SHINGLES_PER_PRODUCT = 4096


class _PivotDifferences(NamedTuple):
    """Sparse differences between sets and their pivot: one entry per extra (sign 1) or missing (sign -1) shingle."""

    sets: int
    member: np.ndarray
    shingle: np.ndarray
    sign: np.ndarray

    def gain(self, other: np.ndarray) -> np.ndarray:
        """Return each set's overlap with `other` minus the pivot's overlap with `other`."""
        return np.bincount(
            self.member, self.sign * np.isin(self.shingle, other), self.sets
        ).astype(np.int64)

    def matrix(self, sorted_shingles: np.ndarray) -> np.ndarray:
        """Return a dense sign matrix with one row per set and one column per given shingle."""
        mask = np.isin(self.shingle, sorted_shingles)
        signs = np.zeros((self.sets, len(sorted_shingles)), np.float32)
        signs[
            self.member[mask], np.searchsorted(sorted_shingles, self.shingle[mask])
        ] = self.sign[mask]
        return signs


def _flatten_differences(members: pa.StructArray) -> _PivotDifferences:
    diffs = pa.concat_arrays([members.field("extra"), members.field("missing")])
    is_missing, member_indices = np.divmod(
        pc.list_parent_indices(diffs).to_numpy(), len(members)
    )
    return _PivotDifferences(
        len(members), member_indices, diffs.flatten().to_numpy(), 1 - 2 * is_missing
    )


def compute_overlaps_from_pivots(
    pivot_overlap: int,
    pivot: np.ndarray,
    other_pivot: np.ndarray,
    members: pa.StructArray,
    other_members: pa.StructArray,
) -> np.ndarray:
    """Compute pairwise overlaps between two groups from their pivots' overlap and each set's `extra` and `missing`.

    As indicator vectors, (P + a)·(Q + b) = P·Q + a·Q + P·b + a·b, where the differences a and b are sparse.
    """
    diffs = _flatten_differences(members)
    other_diffs = _flatten_differences(other_members)
    overlaps = pivot_overlap + np.add.outer(
        diffs.gain(other_pivot), other_diffs.gain(pivot)
    )
    common_shingles = np.intersect1d(diffs.shingle, other_diffs.shingle)
    for start in range(0, len(common_shingles), _SHINGLES_PER_PRODUCT):
        shingle_batch = common_shingles[start : start + _SHINGLES_PER_PRODUCT]
        overlaps += (
            diffs.matrix(shingle_batch) @ other_diffs.matrix(shingle_batch).T
        ).astype(np.int64)
    return overlaps


def compute_spanning_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce the edges to at most one (`set_id`, `other_set_id`) pair per set, preserving connected components."""
    ids, endpoints = np.unique(
        [edges["set_id"].to_numpy(), edges["other_set_id"].to_numpy()],
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, endpoints.ravel(), roots[endpoints[::-1]].ravel())
        roots = roots[roots]
    return pa.record_batch({"set_id": ids, "other_set_id": ids[roots]})
