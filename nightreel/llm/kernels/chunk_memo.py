"""Encode texts through a chunk cache, so the tokenizer processes each distinct word only once."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightreel.llm.kernels.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MEMO_BYTES = 48 << 20

_CHUNKS_PER_CALL = 4096
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_IS_NON_SPACE_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;?'))


class EncodedBatch(NamedTuple):
    """Flattened per-token values, the source chunks, and token offsets per chunk and per text."""

    values: np.ndarray
    chunks: pa.Array
    chunk_offsets: np.ndarray
    offsets: np.ndarray


class ChunkCache:
    """Splits texts into chunks and caches the tokens of the most frequently used chunks.

    `encode` takes an array of chunks and returns a value per token and a token count per chunk.
    If `may_cut` is false, each text is a single chunk.
    """

    def __init__(self, encode: Encode, may_cut: bool, capacity: int = MEMO_BYTES):
        self._encode = encode
        self._may_cut = may_cut
        self._capacity = capacity
        self._chunks = pa.array([], pa.large_string())
        self._values = encode(self._chunks)[0]
        self._lengths = np.zeros(0, np.int32)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Tokenize a batch of texts, reusing cached chunks."""
        chunks, text_offsets = split_chunks(texts, self._may_cut)
        dict_encoded = chunks.dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        indexes = dict_encoded.indices.to_numpy()
        starts = lengths_to_offsets(self._lengths)[entries][indexes]
        lengths = self._lengths[entries][indexes]
        values = self._values.take(concat_ranges(starts, lengths), axis=0)
        offsets = lengths_to_offsets(lengths)
        while self._chunks.nbytes + self._values.nbytes > self._capacity and len(
            self._chunks
        ):
            self._forget_half()
        return EncodedBatch(values, chunks, offsets, offsets[text_offsets])

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        indexes = pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(indexes >= 0)
        self._uses[hits] += 1
        entries = np.full(len(chunks), -1)
        entries[indexes[hits]] = hits
        misses = chunks.filter(entries < 0)
        entries[entries < 0] = len(self._chunks) + np.arange(len(misses))
        encoded = [
            self._encode(misses[start : start + _CHUNKS_PER_CALL])
            for start in range(0, len(misses), _CHUNKS_PER_CALL)
        ]
        values, lengths = zip((self._values, self._lengths), *encoded)
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._values = np.concatenate(values)
        self._lengths = np.concatenate(lengths, dtype=np.int32)
        self._uses = np.pad(self._uses, (0, len(misses)))
        return entries

    def _forget_half(self) -> None:
        retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._values = self._values[
            concat_ranges(
                lengths_to_offsets(self._lengths)[retained], self._lengths[retained]
            )
        ]
        self._chunks, self._lengths = (
            self._chunks.take(retained),
            self._lengths[retained],
        )
        self._uses = (self._uses[retained] + 1) // 2


def append_end_id(encoded: EncodedBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each text and return the token ids with updated text offsets."""
    ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
    return ids, encoded.offsets + np.arange(len(encoded.offsets))


def split_chunks(texts: pa.Array, may_cut: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return the chunks with each text's offset into them.

    A chunk starts at the last whitespace character before a word (and also after it, if it is a
    line feed) and at punctuation that follows a letter. Pre-tokenizers already split at these
    boundaries.
    """
    data, byte_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[byte_offsets] = True
    if may_cut:
        positions = np.flatnonzero((data[:-1] < ord("@")) & ~is_boundary[1:-1])
        before = data[positions - 1]
        current = data[positions]
        after = data[positions + 1]
        precedes_word = _IS_SPACE[current] & _IS_NON_SPACE_START[after]
        is_boundary[
            positions[precedes_word | _IS_LETTER[before] & _IS_PUNCTUATION[current]]
        ] = True
        is_boundary[positions[precedes_word & (current == ord("\n"))] + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(
        pa.large_string()
    ), boundaries.searchsorted(byte_offsets)
