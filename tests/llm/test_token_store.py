"""Tokens stored as wavelet matrices round-trip and can be searched without decoding."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from nightreel.llm import queries
from nightreel.llm.kernels.wavelet_matrix import WaveletMatrix
from nightreel.llm.queries import tokenizer_file
from nightreel.llm.token_store import TokenStore, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_library,
    generate_documents,
)
from tests.support import LARGE_TABLE_CONFIG, assert_same_rows, collect_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(1, 1), (64, 2), (511, 3), (512, 256), (40_000, 2), (90_000, 200_000)],
)
def test_wavelet_matrix_queries_match_source_sequence(size, alphabet):
    ids = np.random.default_rng(size).integers(alphabet, size=size).astype(np.uint32)
    matrix = WaveletMatrix(size, *WaveletMatrix.build(ids))
    assert (
        matrix.ids().tolist() == matrix.access(np.arange(size)).tolist() == ids.tolist()
    )
    for token in {0, 1, -1, alphabet, *ids[:5].tolist(), int(ids[-1])}:
        assert matrix.count(token) == np.count_nonzero(ids == token)
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


def test_edge_case_rows_round_trip_in_order_and_are_searchable(
    spark, configure, tmp_path
):
    configure(
        LARGE_TABLE_CONFIG | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [*generate_documents(200), *EDGE_CASE_ROWS]
    store_dir = tmp_path / "tokens"
    write_tokens(
        documents(spark, rows),
        str(store_dir),
        tokenizer_file(BYTE_BPE_FILE),
        0,
        shard_bytes=4000,
    )
    shard_row_counts = [
        pq.read_metadata(path).num_rows for path in store_dir.glob("*.parquet")
    ]
    assert len(shard_row_counts) > 16 and set(shard_row_counts) == {1}

    store = TokenStore(spark, str(store_dir))
    actual = sorted(store.documents().collect(), key=lambda row: row.start)
    doc_tokens = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n),
        None,
        None,
    ]
    assert [row.start for row in actual] == np.cumsum([0, *map(len, doc_tokens)])[
        :-1
    ].tolist()
    assert_same_rows(
        [(row.doc_id, ids) for row, ids in zip(actual, doc_tokens)],
        [
            (doc_id, [*encode_with_library(BYTE_BPE_FILE, text), 0])
            for doc_id, text in rows
        ],
    )

    corpus = [token for ids in doc_tokens for token in ids]
    positions = [-1, 0, 17, len(corpus) // 2, len(corpus) - 1, len(corpus)]
    assert sorted(collect_rows(store.tokens_at(positions))) == [
        (n, corpus[n]) for n in positions[1:-1]
    ]
    assert dict(store.counts([0, 13, 50_255]).collect()) == {
        token: corpus.count(token) for token in (0, 13, 50_255)
    }
    assert_same_rows(
        collect_rows(store.occurrences(13)),
        [
            (row.start + offset, row.doc_id, offset)
            for row, ids in zip(actual, doc_tokens)
            for offset, token in enumerate(ids)
            if token == 13
        ],
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_file(BYTE_BPE_FILE),
        0,
    )
    store = write_tokens(*args)
    assert collect_rows(store.documents()) == collect_rows(store.tokens_at([0])) == []
    assert collect_rows(store.counts([0])) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(*args)


def test_query_round_trips_all_documents(spark, samples):
    expected, start = [], 0
    for row in (
        pq.read_table(samples / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = np.array([*encode_with_library(BYTE_BPE_FILE, row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result_df = queries.token_store_round_trip(spark, str(samples / "sf0.001"))
    assert_same_rows(collect_rows(result_df), expected)
