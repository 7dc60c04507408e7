"""Pack one pool of documents into windows of several sizes, and group the windows into steps."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Piece(NamedTuple):
    """A contiguous span of token ids from the document at index `doc` in the pool."""

    doc: int
    start: int
    length: int


class Window(NamedTuple):
    """A training sequence, with its step within the pool and its assigned worker."""

    size: int
    step: int
    worker: int
    pieces: list[Piece]


class _Tier:
    """Pending pieces for one window size, indexed by length."""

    def __init__(self, size: int):
        self.size = size
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            insort(self.lengths, piece.length)
        self._pieces.setdefault(piece.length, []).append(piece)

    def take_fitting(self, capacity: int) -> Piece | None:
        """Remove and return the longest piece that fits in `capacity`, or None if none fits."""
        index = bisect_right(self.lengths, capacity) - 1
        if index < 0:
            return None
        bucket = self._pieces[self.lengths[index]]
        if len(bucket) == 1:
            del self._pieces[self.lengths.pop(index)]
        return bucket.pop()


class PoolPacker:
    """Routes each document to the smallest window size that fits it. `sizes` must be ascending."""

    def __init__(self, lengths: Sequence[int], sizes: Sequence[int], cut_to_fill: bool):
        self._sizes = sizes
        self._cut_to_fill = cut_to_fill
        self._tiers = [_Tier(size) for size in sizes]
        for doc, length in enumerate(lengths):
            for start in range(0, length, sizes[-1]):
                self._route(Piece(doc, start, min(sizes[-1], length - start)))

    def windows(self, workers: int) -> Iterator[Window]:
        """Yield packed windows, largest tier first. Workers get equal token budgets per step."""
        step = 0
        for level, tier in reversed(list(enumerate(self._tiers))):
            per_step = workers * (self._sizes[-1] // tier.size)
            sources = self._tiers[level::-1]
            packed = []
            while (
                tier.lengths
                or len(packed) % per_step
                and any(src.lengths for src in sources)
            ):
                packed.append(self._filled(tier.size, sources))

            # Attention cost is quadratic in piece length. To balance load, group windows of similar
            # cost into the same step and assign them to workers in snake order.
            packed.sort(key=lambda pieces: -sum(piece.length**2 for piece in pieces))
            for start in range(0, len(packed), per_step):
                for index, pieces in enumerate(packed[start : start + per_step]):
                    row, rank = divmod(index, workers)
                    yield Window(
                        tier.size, step, workers - 1 - rank if row % 2 else rank, pieces
                    )
                step += 1

    def _route(self, piece: Piece) -> None:
        self._tiers[bisect_left(self._sizes, piece.length)].add(piece)

    def _filled(self, capacity: int, sources: list[_Tier]) -> list[Piece]:
        """Fill one window by first-fit decreasing from its own tier, then each smaller tier."""
        pieces = []
        for tier in sources:
            while piece := tier.take_fitting(capacity):
                pieces.append(piece)
                capacity -= piece.length
        split_tier = next((tier for tier in reversed(sources) if tier.lengths), None)
        if capacity and split_tier and self._cut_to_fill:
            doc, start, length = split_tier.take_fitting(split_tier.lengths[0])
            pieces.append(Piece(doc, start, capacity))
            self._route(Piece(doc, start + capacity, length - capacity))
        return pieces
