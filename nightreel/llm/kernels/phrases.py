"""Split a batch of texts into words and count selected n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nightreel.llm.kernels.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    mix64,
)

_LETTER, _BLANK, _BREAK = range(3)
_BYTE_CLASS = np.full(256, _LETTER, np.uint8)
_BYTE_CLASS[list(b" \t")] = _BLANK
_BYTE_CLASS[list(b".,;:!?\n\v\f\r")] = _BREAK

_BITS_PER_KEY = 4


class WordRuns:
    """ASCII-lowercased words from the `text` column, each tagged with its row's `lang`.

    Attributes:
        goes_on: for each word, whether the next word follows with no phrase boundary in between.
    """

    def __init__(self, rows: pa.RecordBatch):
        data, offsets = to_byte_buffer(pc.ascii_lower(rows["text"]))
        classes = _BYTE_CLASS.take(data)
        is_letter = classes == _LETTER
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[1:] != is_letter[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_letter)
        lengths = np.flatnonzero(is_boundary[1:] & is_letter) + 1 - starts
        words = to_binary_array(
            data[is_letter], lengths_to_offsets(lengths)
        ).dictionary_encode()
        languages = rows["lang"].dictionary_encode()

        self._spellings = words.dictionary.cast(pa.string())
        self._codes = words.indices.to_numpy()
        self._languages = languages.dictionary
        self._language = languages.indices.to_numpy().repeat(
            np.diff(starts.searchsorted(offsets))
        )
        adjacent = np.ones(len(starts) + 1, bool)
        adjacent[
            starts.searchsorted(np.append(np.flatnonzero(classes == _BREAK), offsets))
        ] = False
        self.goes_on = adjacent[1:]

    def keys(self, n: int) -> np.ndarray:
        """Hash the unigram or bigram starting at each word, together with its language."""
        keys = _hash_texts(self._spellings)[self._codes]
        keys += mix64(_hash_texts(self._languages))[self._language]
        return keys if n == 1 else mix64(keys) ^ np.roll(keys, -1)

    def counts(
        self, is_start: np.ndarray, n: int
    ) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return the language, text and count of the n-grams starting where `is_start` is true.

        N-grams are compared by their bytes. With n=0, the empty phrase counts the start positions.
        """
        starts = np.flatnonzero(is_start)
        word_columns = {str(i): self._codes[starts + i] for i in range(n)}
        table = pa.table({"language": self._language[starts], **word_columns})
        table = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        language, *codes, counts = (column.combine_chunks() for column in table.columns)
        words = [self._spellings.take(code) for code in codes] or [
            pa.repeat("", len(table))
        ]
        return (
            self._languages.take(language),
            pc.binary_join_element_wise(*words, " "),
            counts,
        )


def bloom_filter_bits(
    keys: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's slot index and bitmask in a Bloom filter with 64-bit slots."""
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << (keys >> np.uint64(6 * i) & np.uint64(63))
    return ((keys >> np.uint64(32)) * np.uint64(num_slots) >> np.uint64(32)).view(
        np.int64
    ), masks


def may_hold(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test keys for Bloom filter membership. May give false positives, never false negatives."""
    slots, masks = bloom_filter_bits(keys, len(bloom_filter))
    return bloom_filter.take(slots) & masks == masks


def _hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
