"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built and read in bulk."""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from nightreel.llm.kernels.arrays import run_start_mask, lengths_to_offsets, segment_ids

_HEADER_FORMAT = "<BBQ"
_LOAD_FACTOR = 0.9


@dataclass
class QuotientFilter:
    """A multiset of fingerprints, each split into a quotient and a remainder.

    The quotient indexes a home slot, flagged in `occupied`. Remainders with the same quotient are
    stored in an ascending run that starts at the first free slot at or after the home slot. The
    run's last slot is flagged in `run_ends`. A repeated remainder is followed by the digits of its
    repeat count, in slots flagged in `counters`, so a million duplicates take about as much space
    as two.
    """

    quotient_bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "QuotientFilter":
        """Build a filter from unsigned fingerprints of width `bits`, given in any order."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters of any size losslessly, moving remainder bits to the quotient as needed."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # Each filter's entries are already sorted, so a stable sort only has to merge the runs.
        order = np.argsort(fingerprints, kind="stable")
        starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        totals = np.add.reduceat(counts[order], starts)
        return cls._of_sorted(fingerprints[order[starts]], totals, bits)

    @classmethod
    def _of_sorted(
        cls, keys: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        min_slots = int((len(keys) + np.count_nonzero(counts > 1)) / _LOAD_FACTOR)
        quotient_bits = min(max(min_slots.bit_length(), 1), bits - 1)
        slot_bits = bits - quotient_bits
        repeats = (counts - 1).astype(np.uint64)
        offsets = lengths_to_offsets(1 - (-np.frexp(repeats)[1] // slot_bits))
        entry_ids = segment_ids(offsets)
        indices = np.arange(len(entry_ids))
        digit_idx = indices - offsets[entry_ids] - 1
        shifts = (np.maximum(digit_idx, 0) * slot_bits).astype(np.uint64)
        values = np.where(digit_idx < 0, keys[entry_ids], repeats[entry_ids] >> shifts)

        home_slots = (keys >> np.uint64(slot_bits)).astype(np.int64)[entry_ids]
        positions = np.maximum.accumulate(home_slots - indices) + indices
        size = max(1 << quotient_bits, int(positions.max(initial=0)) + 1)
        qf = cls(
            quotient_bits,
            slot_bits,
            np.zeros(size, np.uint64),
            *np.zeros((3, size), bool)
        )
        qf.slots[positions] = values & np.uint64((1 << slot_bits) - 1)
        qf.occupied[home_slots] = True
        qf.run_ends[positions] = run_start_mask(home_slots[::-1])[::-1]
        qf.counters[positions] = digit_idx >= 0
        return qf

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(home_slots, np.concatenate([[0], ends])[:-1])
        offsets = lengths_to_offsets(ends - starts)
        run_ids = segment_ids(offsets)
        indices = np.arange(len(run_ids))
        positions = indices + (starts - offsets[:-1])[run_ids]
        values = self.slots[positions]
        entry_starts = np.flatnonzero(~self.counters[positions])

        digit_idx = (
            indices
            - entry_starts[segment_ids(np.append(entry_starts, len(run_ids)))]
            - 1
        )
        shifts = (np.maximum(digit_idx, 0) * self.remainder_bits).astype(np.uint64)
        counts = np.add.reduceat(
            np.where(digit_idx < 0, np.uint64(1), values << shifts), entry_starts
        )
        quotients = home_slots[run_ids[entry_starts]].astype(np.uint64) << np.uint64(
            self.remainder_bits
        )
        return quotients | values[entry_starts], counts.astype(np.int64)

    def split(self, num_shards: int) -> dict[int, "QuotientFilter"]:
        """Partition by fingerprint modulo `num_shards`, returning a filter per non-empty shard."""
        keys, counts = self.entries()
        shard = keys % np.uint64(num_shards)
        bits = self.quotient_bits + self.remainder_bits
        order = np.argsort(shard, kind="stable")
        groups = np.split(order, np.flatnonzero(run_start_mask(shard[order])))[1:]
        return {
            int(shard[idx[0]]): self._of_sorted(keys[idx], counts[idx], bits)
            for idx in groups
        }

    def to_bytes(self) -> bytes:
        """Serialize the header, the three bit vectors and the remainder bytes of each slot."""
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        flags = np.packbits([self.occupied, self.run_ends, self.counters])
        slots = self.slots.astype("<u8").view(np.uint8).reshape(-1, 8)
        return (
            header
            + flags.tobytes()
            + slots[:, : (self.remainder_bits + 7) // 8].tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter written by `to_bytes`."""
        quotient_bits, remainder_bits, size = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        flags, remainders = np.split(body, [(3 * size + 7) // 8])
        slots = np.zeros((size, 8), np.uint8)
        slots[:, : (remainder_bits + 7) // 8] = remainders.reshape(size, -1)
        bit_vectors = np.unpackbits(flags, count=3 * size).view(bool).reshape(3, size)
        return cls(
            quotient_bits, remainder_bits, slots.view("<u8").ravel(), *bit_vectors
        )
