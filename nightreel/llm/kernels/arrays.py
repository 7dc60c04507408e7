"""Utilities for ragged, sorted and packed numpy arrays."""

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indexes of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the integer values per key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(values[order], starts, dtype=np.int64)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based, ascending dense rank of each key."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = run_start_mask(keys[order]).cumsum(dtype=np.int32) - 1
    return ranks


def lag_in_segment(values: np.ndarray, offsets: np.ndarray, default: int) -> np.ndarray:
    """Lag values by one within each segment, filling with `default`. Segments must be non-empty."""
    lagged = np.roll(values, 1)
    lagged[offsets[:-1]] = default
    return lagged


def count_in_segment(
    ranks: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's frequency in its segment and whether it is the first occurrence."""
    sort_keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
    sort_keys.sort()
    order = sort_keys.astype(np.int32)
    is_start = run_start_mask(sort_keys >> 32) | run_start_mask(
        segment_ids(offsets)[order]
    )
    run_lengths = np.diff(np.flatnonzero(is_start), append=len(ranks)).astype(np.int32)
    counts = np.empty(len(ranks), np.int32)
    is_first = np.empty(len(ranks), bool)
    counts[order], is_first[order] = np.repeat(run_lengths, run_lengths), is_start
    return counts, is_first


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection with full avalanche."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, entropy-coding each byte plane separately."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = [bytes([width])]
    for plane in planes:
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    """Decompress the output of `pack` as signed or unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress ascending 64-bit keys using delta encoding."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decompress the keys written by `pack_sorted`."""
    return np.cumsum(unpack(packed, np.uint64))


def pack_signed(values: np.ndarray) -> bytes:
    """Compress signed 64-bit integers using zigzag encoding."""
    return pack(values << 1 ^ values >> 63)


def unpack_signed(packed: bytes) -> np.ndarray:
    """Decompress the integers written by `pack_signed`."""
    zigzag = unpack(packed)
    return zigzag >> 1 ^ -(zigzag & 1)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the texts within them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
