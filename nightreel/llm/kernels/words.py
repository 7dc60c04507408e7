"""Split texts into dictionary-encoded words, so per-word work runs once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """The distinct words, the vocabulary index of each occurrence, and each text's offset."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across processes."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pc.binary_length(tokens.values), 0)
    blanks = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    words = tokens.values.filter(is_word).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        offsets - blanks.searchsorted(offsets),
    )
