"""A vector-approximation file (Weber, Schek and Blott, 1998) for one block of vectors."""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BOUNDS_PER_BATCH = 1 << 21
# Widen bounds by this fraction of their terms, which far exceeds any rounding error.
_TOLERANCE = 1e-10
_INT64_MAX = np.iinfo(np.int64).max
_SATURATION_THRESHOLD = 9.2e18


class Candidates(NamedTuple):
    """A query's nearest-neighbour candidates in a block, with lower bounds on their distances."""

    rows: np.ndarray
    lower: np.ndarray


@dataclass
class ApproximationFile:
    """Vectors quantised to a cell index of a few bits per component. Exact vectors are not stored.

    `marks` holds the quantile boundaries that split each dimension into equal-frequency cells. A
    row's distance is its negated inner product with the query, so the nearest rows score highest.
    Rows are sorted by `ids`.
    """

    ids: np.ndarray
    marks: np.ndarray
    cell_bits: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> "ApproximationFile":
        """Quantise each component to `bits` bits, or fewer if the row count allows."""
        bits = min(bits, len(ids).bit_length())
        ranks = np.linspace(0, len(ids) - 1, (1 << bits) + 1).astype(np.int64)
        boundaries = np.sort(vectors, axis=0)[ranks]
        cells = np.zeros(vectors.shape, np.uint8)
        for dim in range(vectors.shape[1]):
            cells[:, dim] = boundaries[1:-1, dim].searchsorted(vectors[:, dim])
        planes = [np.packbits(cells >> bit & 1) for bit in range(bits)]
        return cls(ids, boundaries, np.array(planes))

    def scan(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, thresholds: np.ndarray
    ) -> Iterator[Candidates]:
        """For each query, yield the rows that may be in its top `k` and within its distance limit.

        Rows with the same id as the query are excluded.
        """
        num_dims = min(self.marks.shape[1], queries.shape[1])
        queries, centres, radii = (
            matrix[:, :num_dims] for matrix in (queries, *self._cells())
        )
        batch_size = max(_BOUNDS_PER_BATCH // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float64)
            estimates = -batch @ centres.T
            margins = np.abs(batch) @ radii.T
            for query_id, threshold, estimate, margin in zip(
                query_ids[start:], thresholds[start:], estimates, margins
            ):
                rows, lower = self._hopefuls(
                    query_id, estimate - margin, estimate + margin, k
                )
                yield Candidates(rows[lower <= threshold], lower[lower <= threshold])

    def _cells(self) -> tuple[np.ndarray, np.ndarray]:
        boundaries = self.marks.astype(np.float64)
        cells = np.zeros((len(self.ids), boundaries.shape[1]), np.uint8)
        for bit, plane in enumerate(self.cell_bits):
            cells |= np.unpackbits(plane, count=cells.size).reshape(cells.shape) << bit
        low, high = boundaries[:-1], boundaries[1:]
        centres_and_radii = (low + high) / 2, (high - low) / 2 + _TOLERANCE * (
            np.abs(low) + np.abs(high)
        )
        return tuple(
            np.take_along_axis(lookup, cells, 0) for lookup in centres_and_radii
        )

    def _hopefuls(
        self, query_id: int, lower: np.ndarray, upper: np.ndarray, k: int
    ) -> Candidates:
        if self.marks.dtype == np.int64:
            for bound in lower, upper:
                saturated = np.abs(bound) >= _SATURATION_THRESHOLD
                bound[saturated] = np.sign(bound[saturated]) * _INT64_MAX
        is_candidate = self.ids != query_id
        if is_candidate.sum() > k:
            upper[~is_candidate] = np.inf
            threshold = np.partition(upper, k - 1)[k - 1]
            # Ties break by row order, so prune later rows that can at best equal the threshold.
            last_tie = np.flatnonzero(upper == threshold)[
                k - 1 - np.count_nonzero(upper < threshold)
            ]
            is_candidate &= lower <= threshold
            is_candidate[last_tie + 1 :] &= lower[last_tie + 1 :] < threshold
        rows = np.flatnonzero(is_candidate)
        return Candidates(rows, lower[rows])


def to_bytes(*arrays: np.ndarray) -> bytes:
    """Serialise several arrays into a single binary value."""
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()


def from_bytes(data: bytes) -> list[np.ndarray]:
    """Deserialise the arrays written by `to_bytes`."""
    return list(np.load(io.BytesIO(data)).values())


def exact_scores(
    left: np.ndarray, right: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute inner products of concatenated vectors of the given lengths. Integers saturate."""
    pair_ids = np.arange(len(lengths)).repeat(lengths)
    float_scores = np.bincount(pair_ids, left.astype(np.float64) * right, len(lengths))
    if left.dtype != np.int64:
        return float_scores
    int_scores = np.zeros(len(lengths), np.int64)
    np.add.at(int_scores, pair_ids, left * right)
    saturated = np.where(float_scores > 0, _INT64_MAX, -_INT64_MAX)
    return np.where(np.abs(float_scores) < _SATURATION_THRESHOLD, int_scores, saturated)
