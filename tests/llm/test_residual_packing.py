"""Best-fit packing preserves all tokens, splits only oversized documents and wastes little space."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightreel.llm.kernels.best_fit import best_fit
from nightreel.llm.queries import best_fit_pieces, tokenizer_file
from nightreel.llm.residual_packing import pack_best_fit
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_library,
    generate_documents,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"


def brute_force_bin_fills(sizes, capacity):
    fills = []
    for size in sorted(sizes, reverse=True):
        best_fill = max((fill for fill in fills if fill + size <= capacity), default=0)
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + size)
    return sorted(fills)


def reference_split_documents(rows, capacity):
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode_with_library(BYTE_BPE_FILE, text), 0], "<u4")
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece, end in enumerate(ends):
            start = max(end - capacity, 0)
            pieces[doc_id, piece, start, ids[start:end].tobytes()] += 1
    return pieces


def pack_and_validate(spark, rows, capacity, partitions=3, **options):
    """Return packed sequences, asserting they contain exactly the expected pieces without gaps."""
    docs = documents(spark, rows, partitions)
    sequences = pack_best_fit(
        docs, tokenizer_file(BYTE_BPE_FILE), 0, capacity, **options
    ).collect()
    pieces = Counter()
    for sequence in sequences:
        n_tokens = 0
        for doc_id, piece, start, length, offset in sequence.pieces:
            assert offset == n_tokens
            n_tokens += length
            pieces[
                doc_id, piece, start, bytes(sequence.ids[4 * offset : 4 * n_tokens])
            ] += 1
        assert 0 < n_tokens == sequence.n_tokens == len(sequence.ids) // 4 <= capacity
    assert pieces == reference_split_documents(rows, capacity)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    return sequences


@given(st.lists(st.integers(1, 70), min_size=1, max_size=80))
def test_best_fit_kernel_matches_brute_force(sizes):
    items, bounds = best_fit(np.array(sizes), 70)
    assert sorted(items) == list(range(len(sizes)))
    fills = np.add.reduceat(np.array(sizes)[items], bounds[:-1])
    assert sorted(fills) == brute_force_bin_fills(sizes, 70)


@pytest.mark.parametrize(
    ("capacity", "options"),
    [(2048, {}), (64, {"pool_bytes": 2000, "fan_in": 2, "climbing_bins": 1}), (3, {})],
)
def test_packing_preserves_edge_case_rows(spark, capacity, options):
    pack_and_validate(
        spark, [*EDGE_CASE_ROWS, *generate_documents(80)], capacity, **options
    )


def test_tree_merge_combines_residual_bins_across_partitions(spark):
    rows = [(doc_id, "one two three") for doc_id in range(23)]
    sequences = pack_and_validate(spark, rows, 48, partitions=11, fan_in=2)
    assert len(sequences) == 2


def test_unmergeable_bins_are_unchanged(spark):
    rows = [(doc_id, "one two three") for doc_id in range(40)]
    assert (
        len(pack_and_validate(spark, rows, 7, partitions=5, fan_in=2, climbing_bins=2))
        == 40
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_and_validate(spark, [], 2048) == []


def test_sample_sequence_count_is_close_to_global_best_fit(spark, samples):
    data_dir = samples / "sf0.01"
    table = pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    expected = reference_split_documents(zip(*table.to_pydict().values()), 2048)
    actual = best_fit_pieces(spark, str(data_dir)).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        (*piece_key, len(ids) // 4, zlib.crc32(ids)) for *piece_key, ids in expected
    )
    global_bin_count = len(brute_force_bin_fills([row.length for row in actual], 2048))
    assert len({row.sequence_id for row in actual}) <= 1.01 * global_bin_count
