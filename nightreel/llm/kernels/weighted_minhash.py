"""Consistent weighted sampling and exact Jaccard similarity for weighted shingle sets."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from nightreel.llm.kernels.arrays import (
    dense_ranks,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_TABLE_BITS = 13
_SHINGLES_PER_BATCH = 512
_PAIRS_PER_BATCH = 1 << 15


class WeightedSet(NamedTuple):
    """Keys in ascending order, with positive integer weights."""

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> "WeightedSet":
        """Deserialize a set written by `to_bytes`."""
        size = len(data) // 12
        return cls(
            np.frombuffer(data, "<u8", size),
            np.frombuffer(data, "<u4", offset=8 * size),
        )

    def to_bytes(self) -> bytes:
        """Serialize the set as all keys followed by all weights."""
        return self.keys.astype("<u8").tobytes() + self.weights.astype("<u4").tobytes()

    def overlap(self, other: "WeightedSet") -> int:
        """Return the weighted intersection size: the sum of minimum weights over common keys."""
        indices = np.minimum(other.keys.searchsorted(self.keys), len(other.keys) - 1)
        is_common = other.keys[indices] == self.keys
        return int(
            np.minimum(self.weights, other.weights[indices]).sum(where=is_common)
        )


class Sampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two sets' samples collide with probability equal to their weighted Jaccard similarity. A key's
    three random variables come from seeded lookup tables, indexed by disjoint bits of its hash.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, bands * rows)
        self._bands = bands
        self._r = rng.gamma(2, size=shape).astype(np.float32)
        self._log_c = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self._beta = rng.random(shape, np.float32)

    def samples(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: a hash of each sample's selected key and quantization step."""
        columns = np.arange(self._r.shape[1])
        minima = np.full(len(columns), np.inf)
        selected = np.zeros(len(columns), np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            slots = mix64(keys[batch]).view(np.uint16).reshape(-1, 4).T >> (
                16 - _TABLE_BITS
            )
            r, beta = self._r[slots[0]], self._beta[slots[1]]
            t = np.floor(np.log(weights[batch]).astype(np.float32)[:, None] / r + beta)
            log_a = self._log_c[slots[2]] - r * (t - beta + 1)
            best = log_a.argmin(axis=0)
            steps = t[best, columns].astype(np.int64).view(np.uint64)
            selected = np.where(
                log_a[best, columns] < minima, keys[batch][best] + steps, selected
            )
            minima = np.minimum(minima, log_a[best, columns])
        return mix64(selected)

    def buckets(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band by hashing the band's index and samples."""
        hashes = np.arange(self._bands, dtype=np.uint64)
        for row in self.samples(keys, weights).reshape(-1, self._bands):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + row
        return hashes.view(np.int64)


def is_similar(overlap, left_total, right_total, threshold: float):
    """Return whether the weighted Jaccard similarity is at least `threshold`."""
    return overlap / (left_total + right_total - overlap) >= threshold


def parity_sketch(keys: np.ndarray, units: np.ndarray, min_bits: int) -> bytes:
    """Flip one bit per unit of each key in a sketch of power-of-two width, at least `min_bits`."""
    width = max(64, 1 << (min_bits - 1).bit_length())
    hashes = mix64(
        keys.repeat(units) + concat_ranges(np.zeros_like(units), units).view(np.uint64)
    )
    flips = np.bincount(hashes.view(np.int64) & width - 1, minlength=width)
    return np.packbits(flips & 1).tobytes()


def sketch_candidate_mask(
    sketches: Sequence[bytes],
    tolerances: np.ndarray,
    groups: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Flag both sketches of each cross-group pair with Hamming distance <= their summed tolerances.

    The Hamming distance is at most the number of key units in the sets' symmetric difference.
    This bound still holds after XOR-folding the longer sketch to the length of the shorter.
    """
    width = min(map(len, sketches)) // 8
    folds = (np.frombuffer(sketch, np.uint64).reshape(-1, width) for sketch in sketches)
    words = np.array([np.bitwise_xor.reduce(fold) for fold in folds]).T
    target_words = words.take(targets, axis=1)
    is_candidate = np.zeros(len(sketches), bool)
    for batch in np.array_split(
        queries, 1 + len(queries) * len(targets) // _PAIRS_PER_BATCH
    ):
        slack = tolerances[batch, None] + tolerances[targets]
        for query_word, target_word in zip(words.take(batch, axis=1), target_words):
            slack -= np.bitwise_count(query_word[:, None] ^ target_word)
        pair_mask = (slack >= 0) & (groups[batch, None] != groups[targets])
        is_candidate[batch] |= pair_mask.any(axis=1)
        is_candidate[targets] |= pair_mask.any(axis=0)
    return is_candidate


def find_spanning_edges(
    sets: Sequence[WeightedSet],
    totals: np.ndarray,
    groups: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Compare queries with targets, and yield only the similar pairs that merge two groups."""
    if not len(targets):
        return
    offsets = lengths_to_offsets([len(s.keys) for s in sets])
    slots = np.split(dense_ranks(np.concatenate([s.keys for s in sets])), offsets[1:-1])
    target_slots = np.concatenate([slots[target] for target in targets], dtype=np.int64)
    target_weights = np.concatenate([sets[target].weights for target in targets])
    starts = lengths_to_offsets(np.diff(offsets)[targets])[:-1]
    dense_weights = np.zeros(offsets[-1], np.uint32)
    groups = groups.copy()
    for query in queries:
        unmerged = groups[targets] != groups[query]
        if not unmerged.any():
            continue
        dense_weights[slots[query]] = sets[query].weights
        min_weights = np.minimum(dense_weights[target_slots], target_weights)
        dense_weights[slots[query]] = 0
        overlaps = np.add.reduceat(min_weights, starts, dtype=np.int64)
        hits = targets[
            unmerged & is_similar(overlaps, totals[query], totals[targets], threshold)
        ]
        matched_groups, first_indices = np.unique(groups[hits], return_index=True)
        yield from ((query, target) for target in hits[first_indices])
        groups[np.isin(groups, matched_groups)] = groups[query]
