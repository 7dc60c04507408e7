"""Random indexing (Kanerva, Kristoferson and Holst, 2000) over a fixed-size embedding table.

Each row has a sparse random index vector. Its context vector is the sum of the index vectors of
adjacent words, rotated in opposite directions for left and right neighbours. Each word maps to two
rows: one by the hash of its text, and one by its word shape, which even rare words share.
Overlong runs without spaces are split into several tokens so their weight reflects their length.
"""

import numpy as np
import pyarrow as pa

from nightreel.llm.kernels.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_byte_buffer,
    mix64,
)
from nightreel.llm.kernels.words import Words, split_words

WORD_ROWS = 1 << 15
SHAPE_ROWS = 1 << 13
DIMENSIONS = 64
NUM_ROWS = WORD_ROWS + SHAPE_ROWS
LONGEST_WORD, PIECE_BYTES = 64, 8
NUM_FEATURES = 2 * (DIMENSIONS + 2) + 1

_SIGNS = (1, -1, 1, -1)
_PSEUDOCOUNT = 20


def index_dimensions() -> np.ndarray:
    """Return the nonzero dimensions of the index vectors, indexed by sign and then by row."""
    hashes = (
        mix64(np.arange(NUM_ROWS, dtype=np.uint64))
        .view(np.uint16)
        .reshape(NUM_ROWS, -1)
        .T
    )
    block_size = DIMENSIONS // len(_SIGNS)
    return (hashes % block_size + block_size * np.arange(len(_SIGNS))[:, None]).astype(
        np.uint8
    )


def add_contexts(contexts: np.ndarray, texts: pa.Array) -> None:
    """Add the index vectors of each word's neighbours to its context vectors, in place."""
    words = _tokenize(texts)
    index_dims = index_dimensions()
    doc_ids = segment_ids(words.offsets)
    same_doc = doc_ids[1:] == doc_ids[:-1]
    for rows in _embedding_indices(words):
        left = rows[:-1][same_doc]
        right = rows[1:][same_doc]
        for target, neighbour, rotation in (left, right, 1), (
            right,
            left,
            DIMENSIONS - 1,
        ):
            for sign, dims in zip(_SIGNS, (index_dims + rotation) % DIMENSIONS):
                np.add.at(contexts.ravel(), target * DIMENSIONS + dims[neighbour], sign)


def word_vectors(contexts: np.ndarray) -> np.ndarray:
    """Return the sum of each row's L2-normalised context vector and index vector."""
    vectors = contexts.astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for sign, dims in zip(_SIGNS, index_dimensions()):
        vectors[np.arange(NUM_ROWS), dims] += sign / np.sqrt(len(_SIGNS))
    return vectors


def pool_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute a pooled feature vector for each text.

    The features are the token count followed, for both words and word shapes, by the mean
    embedding, the type-token ratio and a repetition score (log Simpson index).
    """
    words = _tokenize(texts)
    indices = _embedding_indices(words)
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for doc_features, start, size in zip(
        features, words.offsets, np.diff(words.offsets)
    ):
        if size:
            parts = [[size]]
            for rows in indices:
                distinct, counts = np.unique(
                    rows[start : start + size], return_counts=True
                )
                freqs = (counts / size).astype(np.float32)
                parts += freqs @ vectors[distinct], [
                    len(distinct) / size,
                    np.log(freqs @ freqs),
                ]
            doc_features[:] = np.concatenate(parts)
    return features


def smoothed_deviations(features: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return scaled deviations from `baseline`, shrunk towards zero for short (noisier) texts."""
    sizes = features[:, :1]
    return (
        (features - baseline)[:, 1:]
        * np.sqrt(DIMENSIONS)
        * sizes
        / (sizes + _PSEUDOCOUNT)
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into words, breaking words longer than `LONGEST_WORD` bytes into pieces."""
    words = split_words(texts)
    data, offsets = to_byte_buffer(words.vocabulary)
    sizes = np.diff(offsets)
    if sizes.max(initial=0) <= LONGEST_WORD:
        return words
    pieces = np.where(sizes > LONGEST_WORD, -(-sizes // PIECE_BYTES), 1)
    starts = offsets[:-1].repeat(pieces) + PIECE_BYTES * concat_ranges(
        np.zeros_like(pieces), pieces
    )
    counts = pieces[words.codes]
    codes = concat_ranges(lengths_to_offsets(pieces)[words.codes], counts)
    vocabulary = to_binary_array(data, np.append(starts, len(data)))
    return Words(vocabulary, codes, lengths_to_offsets(counts)[words.offsets])


def _embedding_indices(words: Words) -> list[np.ndarray]:
    """Return each word's embedding row indices, by text hash and by word shape.

    The shape combines a length bucket with the character classes of the first and last two bytes.
    """
    classes = np.arange(256, dtype=np.uint64)
    for first, last in "AZ", "az", "09", "\x80\xff":
        classes[ord(first) : ord(last) + 1] = ord(first)
    data, offsets = to_byte_buffer(words.vocabulary)
    firsts, lasts = offsets[:-1], offsets[1:] - 1
    shapes = np.frexp(np.diff(offsets))[1].astype(np.uint64)
    for positions in (
        firsts,
        np.minimum(firsts + 1, lasts),
        np.maximum(lasts - 1, firsts),
        lasts,
    ):
        shapes = shapes << np.uint64(8) | classes[data[positions]]
    vocab_rows = words.hashes() % WORD_ROWS, WORD_ROWS + mix64(shapes) % SHAPE_ROWS
    return [rows.astype(np.int32)[words.codes] for rows in vocab_rows]
