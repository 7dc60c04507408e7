"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over the token ids of one shard."""

import numpy as np

from nightreel.llm.kernels.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_QUERIES_PER_BATCH = 1 << 14


class BitPlane:
    """A bit vector in 512-bit blocks, with a rank directory counting set bits before each block."""

    def __init__(self, blocks: np.ndarray, ones_before: np.ndarray, size: int):
        self._blocks = blocks
        self._ones_before = ones_before.astype(np.int64)
        self._size = size
        self.zeros = size - int(self.rank(np.array([size]))[0])

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        packed = self._blocks.view(np.uint8)
        return np.unpackbits(packed, count=self._size, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        words = self._blocks.ravel()[positions >> 6]
        return (words >> (positions & 63).astype(np.uint64)) & np.uint64(1) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        num_bits = (
            (offset[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        ones = np.bitwise_count(self._blocks[block] << (np.uint64(64) - num_bits))
        return self._ones_before[block] + ones.sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        ones = self._ones_before
        directory = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        block = directory.searchsorted(ranks, "right") - 1
        bits = np.unpackbits(
            self._blocks[block].view(np.uint8), axis=1, bitorder="little"
        )
        mask = (bits == bit).cumsum(axis=1, dtype=np.int16) <= (
            ranks - directory[block]
        )[:, None]
        return block * _BLOCK_BITS + mask.sum(axis=1)

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions with the given bits to the next plane, which is partitioned zeros first."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ids, encoded as indices into the shard's alphabet with one plane per bit.

    It is loaded from the two byte strings that `build` returns: the planes as little-endian bits,
    most significant plane first, and a rank directory with one little-endian uint32 per block.
    """

    def __init__(
        self, size: int, alphabet: np.ndarray, planes: bytes, directory: bytes
    ):
        self.size, self._alphabet = size, alphabet
        num_blocks = size // _BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, num_blocks, _BLOCK_WORDS)
        counts = np.frombuffer(directory, "<u4").reshape(-1, num_blocks)
        self._planes = [BitPlane(*plane, size) for plane in zip(words, counts)]

    @staticmethod
    def build(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
        """Build the alphabet, planes and rank directory for a non-empty sequence."""
        is_present = np.zeros(int(ids.max()) + 1, bool)
        is_present[ids] = True
        alphabet = np.flatnonzero(is_present)
        codes = (is_present.cumsum() - 1).astype(np.min_scalar_type(len(alphabet)))[ids]
        levels = max(1, (len(alphabet) - 1).bit_length())
        planes = np.zeros(
            (levels, (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8), np.uint8
        )
        for plane, shift in zip(planes, reversed(range(levels))):
            bits = codes & (1 << shift) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        ones = (
            np.bitwise_count(planes.view("<u8"))
            .reshape(levels, -1, _BLOCK_WORDS)
            .sum(axis=2)
        )
        directory = np.array(
            [lengths_to_offsets(counts)[:-1] for counts in ones], "<u4"
        )
        return alphabet, planes.tobytes(), directory.tobytes()

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's partition, last plane first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            partitioned = codes
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            codes[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return self._alphabet.astype("<u4")[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions, using one rank query per plane."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self._alphabet[codes]

    def count(self, token: int) -> int:
        """Count the occurrences of an id, using two rank queries per plane."""
        return len(self._run_of(token)[0])

    def occurrences(self, token: int) -> np.ndarray:
        """Return an id's positions in ascending order, each using one select query per plane."""
        run, bits = self._run_of(token)
        matches = [np.zeros(0, np.int64)]
        for start in run[::_QUERIES_PER_BATCH]:
            positions = np.arange(start, min(start + _QUERIES_PER_BATCH, run.stop))
            for plane, bit in zip(reversed(self._planes), reversed(bits)):
                positions = plane.select(bit, positions - plane.zeros * bit)
            matches.append(positions)
        return np.concatenate(matches)

    def _run_of(self, token: int) -> tuple[range, list[bool]]:
        """Return an id's contiguous range after the final partition, and the bits of its code."""
        code = int(self._alphabet.searchsorted(token))
        if code == len(self._alphabet) or self._alphabet[code] != token:
            return range(0), []
        bits = [bool(code >> shift & 1) for shift in reversed(range(len(self._planes)))]
        bounds = np.array([0, self.size])
        for plane, bit in zip(self._planes, bits):
            bounds = plane.descend(bounds, bit)
        return range(*bounds), bits
