"""Sparse bitmaps with byte-aligned run-length encoding, and bit-sliced counters built on them."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from nightreel.llm.kernels.arrays import run_start_mask, pack, unpack


class Bitmap(NamedTuple):
    """A sparse bitmap stored as its non-zero bytes and their offsets in ascending order."""

    places: np.ndarray
    bytes: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray) -> "Bitmap":
        """Build a bitmap from the positions of its set bits, which must be in ascending order."""
        return cls._combined(
            positions >> 3, np.uint8(1) << (positions.astype(np.uint8) & 7)
        )

    @classmethod
    def union(cls, bitmaps: Sequence["Bitmap"]) -> "Bitmap":
        """Return the bitwise OR of one or more bitmaps without converting them to dense form."""
        offsets, values = map(np.concatenate, zip(*bitmaps))
        order = np.argsort(offsets, kind="stable")
        return cls._combined(offsets[order], values[order])

    @classmethod
    def decompressed(cls, packed: bytes) -> "Bitmap":
        """Decode a bitmap from the output of `compressed`."""
        encoded = unpack(packed)
        return cls(np.cumsum(encoded >> 8), encoded.astype(np.uint8))

    def compressed(self) -> bytes:
        """Entropy-code the non-zero bytes together with their delta-encoded offsets."""
        return pack(np.diff(self.places, prepend=0) << 8 | self.bytes)

    def members(self) -> np.ndarray:
        """Return the positions of the set bits in ascending order."""
        bits = np.flatnonzero(np.unpackbits(self.bytes, bitorder="little").view(bool))
        return self.places[bits >> 3] << 3 | bits & 7

    def row(self, index: int, stride: int) -> "Bitmap":
        """Return one row of a bit matrix with `stride` bits per row (a multiple of 8)."""
        start = index * stride // 8
        row_slice = slice(*self.places.searchsorted([start, start + stride // 8]))
        return Bitmap(self.places[row_slice] - start, self.bytes[row_slice])

    def row_counts(self, num_rows: int, stride: int) -> np.ndarray:
        """Count the set bits in each row, using the same matrix layout as `row`."""
        counts = np.bincount(
            self.places // (stride // 8), np.bitwise_count(self.bytes), num_rows
        )
        return counts.astype(np.int64)

    @classmethod
    def _combined(cls, offsets: np.ndarray, values: np.ndarray) -> "Bitmap":
        starts = np.flatnonzero(run_start_mask(offsets))
        return cls(offsets[starts], np.bitwise_or.reduceat(values, starts))


def build_bit_planes(positions: np.ndarray, counts: np.ndarray) -> list[Bitmap]:
    """Build one bitmap of `positions` per bit of `counts`, lowest first. Returns at least one."""
    planes = []
    while len(positions) or not planes:
        planes.append(Bitmap.of(positions[counts & 1 == 1]))
        has_higher_bits = counts > 1
        positions = positions[has_higher_bits]
        counts = counts[has_higher_bits] >> 1
    return planes
