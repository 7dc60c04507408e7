"""Byte-pair encoding (BPE) using a bucket queue of merge ranks, in roughly linear time."""

import base64
from array import array
from collections.abc import MutableSequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from nightreel.llm.kernels.arrays import lengths_to_offsets
from nightreel.llm.kernels.pre_tokens import pre_tokenize

_NONE = -1

# Lists are faster, but use ten times the memory of typed arrays.
_MAX_LIST_LENGTH = 1 << 18


class RankQueue:
    """A priority queue of positions with one bucket per merge rank and a hierarchical bitmap.

    A bit in the lowest level is set while its bucket is non-empty, and a bit in a higher level
    while the 64-bit word below it is nonzero. One find-first-set per level finds the lowest rank.
    """

    def __init__(self, num_ranks: int):
        self.buckets = [array("i") for _ in range(num_ranks)]
        self._levels = [[0] * ((num_ranks + 63) // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) // 64))

    def push(self, rank: int, position: int) -> None:
        """Add a position to a rank's bucket."""
        bucket = self.buckets[rank]
        if not bucket:
            for bitmap in self._levels:
                bitmap[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6
        bucket.append(position)

    def lowest(self) -> int | None:
        """Return the lowest rank that has been pushed and not released, or None."""
        if not self._levels[-1][0]:
            return None
        rank = 0
        for bitmap in reversed(self._levels):
            word = bitmap[rank]
            rank = (rank << 6) | ((word & -word).bit_length() - 1)
        return rank

    def release(self, rank: int) -> None:
        """Mark the rank's bucket as empty."""
        for bitmap in self._levels:
            bitmap[rank >> 6] &= ~(1 << (rank & 63))
            rank >>= 6
            if bitmap[rank]:
                break


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a file with one Base64 token and its rank per line into a token-to-rank mapping."""
    lines = map(bytes.split, filter(bytes.strip, rank_file.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    return ranks


class PairMerger:
    """A BPE encoder that merges the lowest-ranked pair first, breaking ties left to right."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._merges = {
            (ranks[token[:split]] << 32) | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count per text.

        All pre-tokens share one linked list, separated by sentinels, and merge in one queue pass.
        """
        pieces_by_text = [pre_tokenize(self._pattern, text) for text in np.array(texts)]
        pieces = [piece for matches in pieces_by_text for piece in matches]
        starts = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        )
        tokens = self._byte_ids[np.frombuffer(b" ".join([*pieces, b""]), np.uint8)]
        tokens[starts[1:] - 1] = _NONE
        for start, piece in zip(starts.tolist(), pieces):
            if piece in self._ranks:
                tokens[start : start + len(piece)] = _NONE
                tokens[start] = self._ranks[piece]

        merged = np.array(self._merged(tokens), np.int32)
        text_starts = starts[
            lengths_to_offsets([len(matches) for matches in pieces_by_text])
        ]
        return merged[merged != _NONE], np.diff(
            lengths_to_offsets(merged != _NONE)[text_starts]
        )

    def _merged(self, initial_ids: np.ndarray) -> MutableSequence[int]:
        """Apply BPE merges, storing each token at its first byte and `_NONE` at its other bytes."""
        queue = self._queue
        push = self._queue.push
        get_rank = self._merges.get
        to_seq = list if len(initial_ids) <= _MAX_LIST_LENGTH else partial(array, "i")
        tokens = to_seq(initial_ids.data)
        prev_pos = to_seq(range(-1, len(tokens) - 1))
        next_pos = to_seq(range(1, len(tokens) + 1))
        ranks = to_seq(
            get_rank((left << 32) | right, _NONE) for left, right in pairwise(tokens)
        )
        ranks.append(_NONE)
        for position, rank in enumerate(ranks):
            if rank != _NONE:
                push(rank, position)

        active_ranks = set()
        while (rank := queue.lowest()) is not None:
            bucket = queue.buckets[rank]
            # Sort once: merges only lengthen tokens, so an active bucket gets no new entries.
            if rank not in active_ranks:
                active_ranks.add(rank)
                bucket[:] = array("i", sorted(bucket, reverse=True))
            while bucket:
                position = bucket.pop()
                if ranks[position] != rank:
                    continue
                removed_pos = next_pos[position]
                left, right = prev_pos[position], next_pos[removed_pos]
                tokens[position], next_pos[position], prev_pos[right] = (
                    rank,
                    right,
                    position,
                )
                tokens[removed_pos] = ranks[removed_pos] = _NONE
                left_rank = ranks[left] = get_rank((tokens[left] << 32) | rank, _NONE)
                right_rank = ranks[position] = get_rank(
                    (rank << 32) | tokens[right], _NONE
                )
                if left_rank != _NONE:
                    push(left_rank, left)
                if right_rank != _NONE:
                    push(right_rank, position)
                if _NONE < left_rank < rank or _NONE < right_rank < rank:
                    break
            if not bucket:
                queue.release(rank)
                active_ranks.discard(rank)
        return tokens
