"""A character index over candidate texts that prunes them by page and by 64-bit bitmap word.

The number of characters two texts share is an upper bound on their longest common subsequence.
Candidates are sorted by length, then in trie order of their characters (rarest first), and split
into pages. The index bounds the shared character count at two levels:

- Each page records the union and the intersection of its texts' characters. With more candidates,
  the texts within a page are more similar, so a query skips more pages.
- Within a page, each character has a bitmap of the texts that contain it. A bit-sliced sum (Rinfret,
  O'Neil and O'Neil, 2001) of the bitmaps for a query's characters covers 64 texts per operation.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from nightreel.functions.shipping import shipped

# Characters are bucketed into slots; collisions can only raise a bound. Slot 0 means no character.
NUM_SLOTS = 256

# Query characters beyond this limit are assumed to be shared.
_MAX_LOOKUP_SLOTS = 64

_PAGES_PER_TILE, _MOST_PAGE_WORDS = 32, 8
_BATCH_CANDIDATES = 1 << 11
_BATCH_WORDS = 1 << 13


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    return np.arange(counts.sum()) + (starts + counts - counts.cumsum()).repeat(counts)


class TextFeatures(NamedTuple):
    """Per-row features that the index needs for both queries and candidates.

    Attributes:
        tile: a small integer tile id. Only rows in the same tile are compared.
        size: the text length in characters.
        rarer: the number of characters known not to be shared in this tile.
        slots: the slots of each row's remaining characters, rarest first, flattened by row.
        offsets: each row's start offset in `slots`, followed by the last row's end offset.
    """

    tile: np.ndarray
    size: np.ndarray
    rarer: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray

    def first_slots(self, rows: np.ndarray, count: int) -> np.ndarray:
        """Return a zero-padded matrix with one column per row, holding its first `count` slots."""
        positions = self.offsets[rows] + np.arange(count)[:, None]
        in_range = positions < self.offsets[rows + 1]
        slots = np.zeros(positions.shape, np.uint8)
        slots[in_range] = self.slots[positions[in_range]]
        return slots


@shipped
class LetterIndex:
    """A paged bitmap index over the rows of `texts` listed in `candidates`."""

    def __init__(self, texts: TextFeatures, candidates: np.ndarray):
        keys = texts.rarer[candidates], texts.size[candidates], texts.tile[candidates]
        self.offers = candidates = candidates[
            np.lexsort((*texts.first_slots(candidates, 3)[::-1], *keys))
        ]
        self.texts = texts
        self._sizes = int(texts.size.max()) + 1
        self._classes = texts.tile[candidates] * self._sizes + texts.size[candidates]

        mean_tile_size = np.bincount(texts.tile[candidates])[
            texts.tile[candidates]
        ].mean()
        self.words = int(
            np.clip(mean_tile_size / _PAGES_PER_TILE // 64, 1, _MOST_PAGE_WORDS)
        )
        self.page = 64 * self.words
        starts = np.arange(0, len(candidates), self.page)
        batches = np.split(candidates, starts[:: _BATCH_CANDIDATES // self.page][1:])
        bitmaps = np.concatenate([self._bitmaps_of(batch) for batch in batches])
        self.bitmaps = bitmaps.reshape(-1, self.words)
        self.none_has = _pack_bits(~bitmaps.any(axis=2)).T.copy()
        self.all_have = _pack_bits(~(~bitmaps).any(axis=2)).T.copy()
        self.most_open = np.maximum.reduceat(
            (texts.size - texts.rarer)[candidates], starts
        )

    def first_of_size(self, tile: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the position of each tile's first candidate of at least `size`, or the tile's end."""
        return self._classes.searchsorted(
            tile * self._sizes + size.clip(0, self._sizes)
        )

    def pages_of(self, spans: np.ndarray) -> np.ndarray:
        """Count the pages each candidate span overlaps. Row 0 holds the starts, row 1 the ends."""
        return (spans[1] - 1) // self.page + 1 - spans[0] // self.page

    def _bitmaps_of(self, candidates: np.ndarray) -> np.ndarray:
        """Build the bitmaps for a few pages. Building takes far more memory than storing them."""
        starts = self.texts.offsets[candidates]
        lengths = self.texts.offsets[candidates + 1] - starts
        page, offset = (
            part.repeat(lengths)
            for part in divmod(np.arange(len(candidates)), self.page)
        )
        has_slot = np.zeros(
            (-(-len(candidates) // self.page), NUM_SLOTS, self.page), bool
        )
        has_slot[page, self.texts.slots[concat_ranges(starts, lengths)], offset] = True
        return _pack_bits(has_slot)


class Visits:
    """The (query, page) pairs where the page holds text lengths that could reach the threshold.

    Attributes:
        seekers: the query row of each visit.
        bounds: an upper bound on the score that each visit can find.
    """

    def __init__(self, index: LetterIndex, queries: np.ndarray, spans: np.ndarray):
        texts = index.texts
        page_counts = index.pages_of(spans)
        num_lookups = np.minimum(
            texts.offsets[queries + 1] - texts.offsets[queries], _MAX_LOOKUP_SLOTS
        )
        self._index = index
        self._letters = texts.first_slots(queries, num_lookups.max())
        self._owner = np.arange(len(queries)).repeat(page_counts)
        self._page = concat_ranges(spans[0] // index.page, page_counts)
        self._start = np.maximum(spans[0].repeat(page_counts), self._page * index.page)
        self._end = spans[1]
        self.seekers = queries.repeat(page_counts)

        num_remaining = texts.size[queries] - texts.rarer[queries]
        self._granted = num_remaining - num_lookups
        has_slot = np.zeros((len(queries), NUM_SLOTS), bool)
        has_slot[np.arange(len(queries)), self._letters] = self._letters > 0
        lacks_slot = ~has_slot & (num_lookups < _MAX_LOOKUP_SLOTS)[:, None]
        query_bound = num_remaining.repeat(page_counts) - self._overlap(
            has_slot, index.none_has
        )
        page_bound = index.most_open[self._page] - self._overlap(
            lacks_slot, index.all_have
        )
        shared = np.minimum(query_bound, page_bound)
        size = texts.size[self.seekers]
        self._least_total = size + texts.size[index.offers[self._start]]
        self.bounds = 200 * shared / np.maximum(self._least_total, size + shared)

    @classmethod
    def in_lots(
        cls,
        index: LetterIndex,
        queries: np.ndarray,
        threshold: np.ndarray,
        batch_size: int,
        max_queries: int,
    ) -> Iterator["Visits"]:
        """Yield batches of about `batch_size` visits by up to `max_queries` similar-length queries."""
        texts = index.texts
        tile = texts.tile[queries]
        size = texts.size[queries]
        rarer = texts.rarer[queries]
        min_size = -(-threshold * size // (200 - threshold))
        max_size = 200 * (size - rarer) // threshold - size
        spans = np.array(
            [index.first_of_size(tile, limit) for limit in (min_size, max_size + 1)]
        )
        active = np.flatnonzero(spans[0] < spans[1])
        active = active[np.argsort((size - rarer)[active], kind="stable")]
        batch_ids = (
            np.maximum(
                index.pages_of(spans[:, active]), -(-batch_size // max_queries)
            ).cumsum()
            // batch_size
        )
        for batch in filter(
            len, np.split(active, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            yield cls(index, queries[batch], spans[:, batch])

    def candidates(
        self, visits: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield query, candidate and shared character count for pairs that may reach the threshold.

        `thresholds` is re-read for each batch, so a threshold raised during iteration takes effect.
        """
        index = self._index
        batch_size = _BATCH_WORDS // self._index.words
        for start in range(0, len(visits), batch_size):
            batch = visits[start : start + batch_size]
            query_idx, base = self._owner[batch], self._page[batch] * NUM_SLOTS
            slots = self._letters.take(query_idx, axis=1)
            bit_slices = _bit_sliced_sum(
                index.bitmaps.take(base + slot, axis=0) for slot in slots
            )
            min_counts = np.ceil(
                thresholds[self.seekers[batch]] * self._least_total[batch] / 200 - 1e-6
            )
            min_counts = np.maximum(
                min_counts.astype(np.int64) - self._granted[query_idx], 0
            )
            word, bit = _find_set_bits(
                _count_at_least_mask(bit_slices, min_counts, index.words)
            )

            visit = word // index.words
            position = (
                self._page[batch[visit]] * index.page + word % index.words * 64 + bit
            )
            shared = self._granted[query_idx[visit]]
            for weight, bit_slice in enumerate(bit_slices):
                shared += (bit_slice.view(np.int64).take(word) >> bit & 1) << weight
            in_span = (self._start[batch[visit]] <= position) & (
                position < self._end[query_idx[visit]]
            )
            queries = self.seekers[batch[visit[in_span]]]
            yield np.array([queries, index.offers[position[in_span]], shared[in_span]])

    def _overlap(self, query_masks: np.ndarray, page_masks: np.ndarray) -> np.ndarray:
        """Count, for each visit, the slots set in both its query mask and its page mask."""
        word_pairs = zip(_pack_bits(query_masks).T, page_masks)
        return sum(
            np.bitwise_count(a.take(self._owner) & b.take(self._page))
            for a, b in word_pairs
        )


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    return np.packbits(mask, axis=-1, bitorder="little").view("<u8")


def _bit_sliced_sum(bitmaps: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Sum the bitmaps per position into bit slices, least significant first. Overwrites the inputs."""
    pending: dict[int, list[np.ndarray]] = defaultdict(list)

    def carry_save_add(carry: np.ndarray, weight: int) -> None:
        while len(pending[weight]) == 2:
            a, b = pending[weight]
            sum_bits = a ^ b
            a &= b
            a |= np.bitwise_and(sum_bits, carry, out=b)
            sum_bits ^= carry
            pending[weight], carry, weight = [sum_bits], a, weight + 1
        pending[weight].append(carry)

    for bitmap in bitmaps:
        carry_save_add(bitmap, 0)
    bit_slices: list[np.ndarray] = []
    while same_weight := pending[len(bit_slices)]:
        if len(same_weight) == 2:
            carry_save_add(same_weight[0] & same_weight[1], len(bit_slices) + 1)
            same_weight[0] ^= same_weight[1]
        bit_slices.append(same_weight[0])
    return bit_slices


def _count_at_least_mask(
    bit_slices: list[np.ndarray], min_counts: np.ndarray, num_words: int
) -> np.ndarray:
    """Return a bitmask of the positions whose count is at least their row's minimum."""
    fill_masks = np.array([[2**64 - 1] * num_words, [0] * num_words], np.uint64)
    at_least = fill_masks[0, 0]
    for weight, bit_slice in enumerate(bit_slices):
        min_bit_unset = fill_masks.take(min_counts >> weight & 1, axis=0)
        at_least = bit_slice & at_least | min_bit_unset & (bit_slice | at_least)
    return at_least & fill_masks.take(
        np.minimum(min_counts >> len(bit_slices), 1), axis=0
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = np.flatnonzero(bitmaps != 0)
    bits = np.unpackbits(bitmaps.take(words).view(np.uint8), bitorder="little")
    positions = np.flatnonzero(bits.view(bool))
    return words[positions >> 6], positions & 63
