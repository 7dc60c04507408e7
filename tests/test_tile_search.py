"""Test that tile search uses little memory beyond its input batch. All titles are synthetic."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from nightreel.operators.fuzzy import TILE_ROWS
from nightreel.operators.letter_index import NUM_SLOTS
from nightreel.operators.tile_search import SearchMetrics, best_in_tiles

SIZE = 20


def compute_character_slots(text: str) -> list[int]:
    char_counts = Counter(map(ord, text)).items()
    return [
        1 + (code_point + 97 * i) % (NUM_SLOTS - 1)
        for code_point, count in char_counts
        for i in range(count)
    ]


def make_tile(rows_per_side: int, alphabet_size: int) -> pa.RecordBatch:
    """Build a tile where each query title differs from one candidate only in its last character."""
    rng = random.Random(rows_per_side)
    chars = [chr(0x4E00 + offset) for offset in range(alphabet_size)]
    candidates = ["".join(rng.choices(chars, k=SIZE)) for _ in range(rows_per_side)]
    texts = [text[:-1] + "!" for text in candidates] + candidates
    constants = {"_tile": 0, "_size": SIZE, "_rarer": 0}
    columns = {
        "_is_left": [True] * rows_per_side + [False] * rows_per_side,
        "_text": texts,
        "_offer": [None] * rows_per_side + list(range(rows_per_side)),
        "_open": [compute_character_slots(text) for text in texts],
        "_bar": [75.0] * rows_per_side + [None] * rows_per_side,
    }
    return pa.record_batch(
        columns | {name: [value] * len(texts) for name, value in constants.items()}
    )


@pytest.mark.parametrize("alphabet", [100, 200, 20_000])
def test_full_tile_search_is_exact_with_bounded_memory_per_row(alphabet):
    tile = make_tile(TILE_ROWS, alphabet)
    tracemalloc.start()
    try:
        (matches,) = best_in_tiles(SearchMetrics(set(), set()), [tile])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert matches["_text"] == tile["_text"][:TILE_ROWS]
    assert matches["_offer"].to_pylist() == list(range(TILE_ROWS))
    assert set(matches["score"].to_pylist()) == {95.0}
    assert peak_bytes // len(tile) < 600
