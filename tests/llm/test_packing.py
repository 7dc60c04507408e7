"""Test that sequence packing places each token once, fills windows and balances load per step."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightreel.llm import queries
from nightreel.llm.kernels.tier_packing import Piece, PoolPacker
from nightreel.llm.packing import pack_documents, explode_pieces
from nightreel.llm.queries import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_library,
    generate_documents,
)
from tests.support import assert_same_rows, collect_rows

WORD_BPE_FILE = "word_bpe_49k.json"


@given(st.lists(st.integers(1, 150), min_size=1, max_size=120), st.booleans())
def test_packs_each_token_exactly_once(lengths, cut_to_fill):
    windows = list(PoolPacker(lengths, (4, 16, 64), cut_to_fill).windows(workers=2))
    pieces = [piece for window in windows for piece in window.pieces]
    packed_positions = sorted(
        (doc, start + n) for doc, start, length in pieces for n in range(length)
    )
    assert packed_positions == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    padding = [
        window.size - sum(piece.length for piece in window.pieces) for window in windows
    ]
    assert min(padding) >= 0
    if cut_to_fill:
        assert np.count_nonzero(padding) <= 1
    else:
        assert len(pieces) == sum(-(-length // 64) for length in lengths)
    slot_sizes = Counter()
    for window in windows:
        slot_sizes[window.step, window.worker] += window.size
    assert {
        size for (step, _), size in slot_sizes.items() if step < windows[-1].step
    } <= {64}


def test_fills_long_window_from_shorter_tiers():
    windows = PoolPacker([11, 3, 2, 4, 4], (4, 16), cut_to_fill=True).windows(workers=1)
    assert [(window.size, window.pieces) for window in windows] == [
        (16, [Piece(0, 0, 11), Piece(4, 0, 4), Piece(2, 0, 1)]),
        (4, [Piece(3, 0, 4)]),
        (4, [Piece(1, 0, 3), Piece(2, 1, 1)]),
    ]


def test_balances_attention_cost_across_workers_with_few_document_splits():
    rng = random.Random(4)
    lengths = [min(4096, 1 + int(rng.lognormvariate(5.5, 1.2))) for _ in range(6000)]
    windows = list(
        PoolPacker(lengths, (256, 1024, 4096), cut_to_fill=True).windows(workers=8)
    )
    costs = np.zeros((windows[-1].step + 1, 8))
    for window in windows:
        costs[window.step, window.worker] += sum(
            piece.length**2 for piece in window.pieces
        )
    assert costs.mean(axis=1).sum() > 0.95 * costs.max(axis=1).sum()
    assert {window.size for window in windows} == {256, 1024, 4096}
    assert sum(len(window.pieces) for window in windows) < 1.1 * len(lengths)


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_documents(150),
        *[(50, "one row, many times over")] * 700,
    ]

    def pack_rows(num_partitions):
        docs = documents(spark, rows, num_partitions)
        return pack_documents(
            docs, tokenizer_file(WORD_BPE_FILE), 2, (32, 128), 2, pool_bytes=20_000
        )

    sequences = pack_rows(3)
    sequence_rows = collect_rows(sequences)
    assert_same_rows(collect_rows(pack_rows(1)), sequence_rows)
    assert len({row[0] for row in sequence_rows}) == len(sequence_rows)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + n, token)
        for piece in explode_pieces(sequences).collect()
        for n, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded = [
        (doc_id, [*encode_with_library(WORD_BPE_FILE, text), 2])
        for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )


def test_empty_input_returns_no_sequences(spark):
    assert collect_rows(queries.packed_pieces(documents(spark, []))) == []


def test_rejects_tiers_that_do_not_divide_longest_tier(spark):
    with pytest.raises(ValueError, match="tiers"):
        pack_documents(
            documents(spark, []), tokenizer_file(WORD_BPE_FILE), 2, tiers=(100, 256)
        )


def test_query_returns_contiguous_pieces_with_valid_checksums(spark, samples):
    docs = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist()
    token_ids = {
        row["doc_id"]: np.array(
            [*encode_with_library(WORD_BPE_FILE, row["text"]), 2], "<u4"
        )
        for row in docs
    }
    pieces = (
        queries.packed_sequences(spark, str(samples / "sf0.001"))
        .orderBy("offset")
        .collect()
    )
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sum(sequence_lengths.values()) == sum(map(len, token_ids.values()))
    assert sum(size not in (256, 1024, 4096) for size in sequence_lengths.values()) <= 1
