"""The per-task step of the fuzzy join: find each text's best match within its tile.

Spark has no function for the longest common subsequence (LCS). Its `levenshtein` is a different
metric, since it counts a substitution as one edit, not two.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator

from nightreel.functions.shipping import shipped
from nightreel.operators.letter_index import (
    LetterIndex,
    TextFeatures,
    Visits,
    concat_ranges,
)

# Small tiles are batched together; large tiles are searched a bounded number of pages at a time.
_BATCH_CHARACTERS = 1 << 17
_BATCH_VISITS = 1 << 16
_SCORING_BATCH_SIZE = 1 << 14

# Scoring takes kilobytes of memory per query, so limit how many of a tile's queries run at once.
_BATCH_QUERIES = 1 << 11


class SearchMetrics(NamedTuple):
    """Accumulators that count the text pairs in `scanned` pages and those `tested` individually."""

    scanned: Accumulator
    tested: Accumulator


@shipped
def best_in_tiles(
    effort: SearchMetrics, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each left row's `_text` with the `_offer` and `score` of its best right row, if any.

    A match must reach the left row's threshold, `_bar`. Each left row scans the pages with the
    highest score bound first, and matches found there raise its threshold for the remaining pages.

    Rows must be sorted by tile, then tie-breaker. Only one tile, or a few small ones, is in memory.
    """
    for rows in _rebatch_by_tile(batches):
        is_left = np.array(rows["_is_left"])
        if is_left.any() and not is_left.all():
            yield _search_tiles(rows, is_left, effort)


def _search_tiles(
    rows: pa.RecordBatch, is_left: np.ndarray, effort: SearchMetrics
) -> pa.RecordBatch:
    """Search a batch of complete tiles. Its index is freed on return, before the next is built."""
    index = LetterIndex(_to_text_features(rows), np.flatnonzero(~is_left))
    matches = _BestMatches(rows)
    queries = np.flatnonzero(is_left)
    thresholds = matches.best[is_left].astype(np.int64)
    for visits in Visits.in_lots(
        index, queries, thresholds, _BATCH_VISITS, _BATCH_QUERIES
    ):
        for pass_mask in _split_by_max_bound(visits.seekers, visits.bounds):
            active = np.flatnonzero(
                pass_mask & (visits.bounds >= matches.best[visits.seekers])
            )
            effort.scanned.add(len(active) * index.page)
            for pairs in _coalesce_chunks(visits.candidates(active, matches.best)):
                effort.tested.add(pairs.shape[1])
                matches.offer(*pairs)
    matched = np.flatnonzero(matches.partner < len(rows))
    texts = rows["_text"].take(matched)
    candidates = rows["_offer"].take(matches.partner[matched])
    return pa.record_batch(
        [texts, candidates, matches.best[matched]], ["_text", "_offer", "score"]
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    capacity = _BATCH_CHARACTERS
    last_tile = None
    for batch in filter(len, batches):
        tile = np.array(batch["_tile"])
        char_offsets = np.append(0, np.cumsum(batch["_size"]))
        starts = np.flatnonzero(np.append(tile[0] != last_tile, tile[1:] != tile[:-1]))
        first_row = 0
        while (
            split := char_offsets[starts].searchsorted(
                char_offsets[first_row] + capacity
            )
        ) < len(starts):
            yield pa.concat_batches([*buffer, batch[first_row : starts[split]]])
            buffer = []
            capacity = _BATCH_CHARACTERS
            first_row = starts[split]
        buffer.append(batch[first_row:])
        capacity = capacity - (char_offsets[-1] - char_offsets[first_row])
        last_tile = tile[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _to_text_features(rows: pa.RecordBatch) -> TextFeatures:
    int_columns = (
        rows["_tile"].dictionary_encode().indices,
        rows["_size"],
        rows["_rarer"],
    )
    offsets = np.append(0, np.cumsum(rows["_open"].value_lengths()))
    slots = np.array(rows["_open"].flatten(), np.uint8)
    return TextFeatures(
        *(np.array(column, np.int64) for column in int_columns), slots, offsets
    )


def _split_by_max_bound(
    rows: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each row's maximum bounds and the rest. A row's bounds must be contiguous."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    max_bounds = np.maximum.reduceat(bounds, starts).repeat(
        np.diff(starts, append=len(rows))
    )
    return bounds == max_bounds, bounds < max_bounds


def _coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small chunks, since scoring has a fixed cost per call."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= _SCORING_BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


class _BestMatches:
    """Tracks each left row's `best` score so far and the first right row (`partner`) with it."""

    def __init__(self, rows: pa.RecordBatch):
        self._texts = np.array(rows["_text"])
        self._size = np.array(rows["_size"], np.int64)
        self._starts = self._size.cumsum() - self._size
        code_points = np.frombuffer("".join(self._texts).encode("utf-32-le"), np.int32)
        is_used = np.zeros(code_points.max() + 1, bool)
        is_used[code_points] = True
        # Dictionary-encode the characters and store the texts as the base-128 digits of their ids.
        char_ids = is_used.cumsum(dtype=np.int32) - 1
        shifts = range(0, int(char_ids[-1] | 1).bit_length(), 7)
        self._digits = [
            (char_ids >> shift & 127).astype(np.uint8)[code_points] for shift in shifts
        ]
        self.best = np.array(rows["_bar"], np.float64)
        self.partner = np.full(len(rows), len(rows))

    def offer(self, left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> None:
        """Update the best matches, scoring each left row's highest-bound pairs first to prune others."""
        total_size = self._size[left] + self._size[right]
        bound = 200 * shared / total_size
        for pass_mask in _split_by_max_bound(left, bound):
            active = np.flatnonzero(pass_mask & self._would_win(left, right, bound))
            queries, candidates = left[active], right[active]
            scores = (
                200 * self._common_lengths(queries, candidates) / total_size[active]
            )
            updates = np.flatnonzero(self._would_win(queries, candidates, scores))
            updates = updates[np.lexsort((candidates[updates], -scores[updates]))]
            updates = updates[np.unique(queries[updates], return_index=True)[1]]
            self.best[queries[updates]], self.partner[queries[updates]] = (
                scores[updates],
                candidates[updates],
            )

    def _would_win(
        self, left: np.ndarray, right: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        best = self.best[left]
        return (scores > best) | (scores == best) & (right < self.partner[left])

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute each pair's LCS length with the bit-parallel algorithm of Hyyrö (2004)."""
        is_long = self._size[left] > 64
        lcs_lengths = np.zeros(len(left), np.int64)
        pairs = np.flatnonzero(~is_long)
        is_new_query = np.diff(left[pairs], prepend=-1) != 0
        mask_tables = self._letter_places(left[pairs[is_new_query]])
        order = np.argsort(self._size[right[pairs]], kind="stable")
        pairs = pairs[order]
        query_idx = is_new_query.cumsum()[order] - 1
        mask_starts = 128 * query_idx
        right_starts = self._starts[right[pairs]]
        sizes = self._size[right[pairs]]
        unmatched = ~np.zeros(len(pairs), np.uint64)
        for step, first in enumerate(
            sizes.searchsorted(np.arange(sizes.max(initial=0)), "right")
        ):
            matched = state = unmatched[first:]
            for digits, masks in zip(self._digits, mask_tables):
                matched = matched & masks.take(
                    mask_starts[first:] + digits[step:].take(right_starts[first:])
                )
            unmatched[first:] = (state + matched) | (state - matched)
        lcs_lengths[pairs] = np.bitwise_count(~unmatched)

        long_pairs = list(zip(self._texts[left[is_long]], self._texts[right[is_long]]))
        length_by_pair = {pair: _lcs_length(*pair) for pair in set(long_pairs)}
        lcs_lengths[is_long] = [length_by_pair[pair] for pair in long_pairs]
        return lcs_lengths

    def _letter_places(self, rows: np.ndarray) -> np.ndarray:
        """Build one table of position bitmasks per base-128 digit, indexed by row and digit value."""
        sizes = self._size[rows]
        row_idx = np.arange(len(rows)).repeat(sizes)
        char_idx = concat_ranges(self._starts[rows], sizes)
        bits = np.uint64(1) << concat_ranges(0, sizes).astype(np.uint64)
        mask_tables = np.zeros((len(self._digits), 128 * len(rows)), np.uint64)
        for digits, masks in zip(self._digits, mask_tables):
            np.add.at(masks, 128 * row_idx + digits[char_idx], bits)
        return mask_tables


def _lcs_length(left: str, right: str) -> int:
    """Compute the LCS length for texts of any length, using Python integers as bit vectors."""
    masks: dict[str, int] = {}
    for position, char in enumerate(left):
        masks[char] = masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matched = unmatched & masks.get(char, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()
