"""Tests that byte-level BPE encoding matches tiktoken and that decoding is lossless."""

import base64
import hashlib
import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nightreel.llm import byte_bpe, queries
from nightreel.llm.kernels.chunk_memo import ChunkCache
from nightreel.llm.kernels.pre_tokens import pre_tokenize
from nightreel.llm.kernels.rank_queue import PairMerger, RankQueue, parse_ranks
from nightreel.llm.queries import tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, load_rank_encoding
from tests.support import assert_same_rows, collect_rows

RANK_FILE = "byte_bpe_50k.tiktoken"
EDGE_CASE_TEXT = st.text(" \n\t\r\x0b\x1c\x85  　ab'st1.é漢—©", max_size=30)


@pytest.fixture(scope="module")
def encoders():
    path = Path(tokenizer_file(RANK_FILE))
    merger = PairMerger(parse_ranks(path.read_bytes()), byte_bpe.SPLIT_PATTERN)
    return ChunkCache(merger.encode, may_cut=True, capacity=2000), load_rank_encoding(
        path
    )


def test_queue_returns_ranks_in_ascending_order():
    ranks = sorted(random.Random(1).sample(range(1, 299_999), 500) + [0, 299_999])
    queue, popped = RankQueue(300_000), []
    for rank in reversed(ranks):
        queue.push(rank, 7)
    while (rank := queue.lowest()) is not None:
        popped.append((rank, queue.buckets[rank].pop()))
        queue.release(rank)
    assert popped == [(rank, 7) for rank in ranks]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_chunk_cache_matches_full_text_encoding(encoders, texts):
    chunk_cache, reference = encoders
    encoded = chunk_cache.encode(pa.array(texts))
    actual = [ids.tolist() for ids in np.split(encoded.values, encoded.offsets[1:-1])]
    assert actual == [reference.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("characters", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(characters):
    text = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "", pat_str=characters, mergeable_ranks=byte_ranks, special_tokens={}
    )
    actual = b"".join(pre_tokenize(regex.compile(characters), text)).decode()
    assert not set(actual) ^ set(reference.decode(reference.encode_ordinary(text)))


def test_newer_unicode_letters_are_preserved_and_split_as_symbols(encoders):
    chunk_cache, reference = encoders
    text = " ".join(
        f"{char}'s a{char}b 1{char}2" for char in "\u088f\U00011de0\U000323b0\uffff"
    )
    assert chunk_cache.encode(
        pa.array([text])
    ).values.tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(8))
def test_shuffled_ranks_merge_lowest_and_leftmost_first(tmp_path, seed):
    rng = random.Random(seed)
    candidate_tokens = [
        bytes(combo)
        for size in range(2, 6)
        for combo in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(candidate_tokens, 40)
    lines = b"".join(
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(lines)
    texts = [
        "".join(rng.choices("aab ", [5, 5, 6, 1], k=rng.randrange(60)))
        for _ in range(200)
    ]
    ids, lengths = PairMerger(parse_ranks(lines), byte_bpe.SPLIT_PATTERN).encode(
        pa.array(texts)
    )
    actual = [token_ids.tolist() for token_ids in np.split(ids, lengths.cumsum()[:-1])]
    assert actual == load_rank_encoding(tmp_path / "ranks").encode_ordinary_batch(texts)


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        (RANK_FILE, byte_bpe.SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", r"(\S+)\s*|\s+"),
    ],
)
def test_edge_case_rows_round_trip(spark, name, pattern):
    path = tokenizer_file(name)
    actual = byte_bpe.decode(
        byte_bpe.encode(documents(spark, EDGE_CASE_ROWS), path, pattern), path
    )
    reference = load_rank_encoding(path, pattern)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, reference.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_million_byte_pre_token_is_encoded_without_truncation(encoders):
    chunk_cache, reference = encoders
    text = "".join(random.Random(2).choices("acgt", k=10**6))
    assert (
        reference.decode(chunk_cache.encode(pa.array([text])).values.tolist()) == text
    )


def test_null_and_unknown_ids_decode_to_the_replacement_character(spark):
    rows = [(1, None), (2, [64, None, -5, 50_256, 10**9, 65])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    actual = byte_bpe.decode(encoded, tokenizer_file(RANK_FILE)).select(
        "doc_id", "decoded"
    )
    assert sorted(collect_rows(actual)) == [
        (1, b""),
        (2, b"a" + 4 * byte_bpe.UNKNOWN + b"b"),
    ]


def test_empty_input_returns_no_rows(spark):
    path = tokenizer_file(RANK_FILE)
    assert (
        collect_rows(byte_bpe.decode(byte_bpe.encode(documents(spark, []), path), path))
        == []
    )


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, samples, encoders):
    expected = []
    for row in pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist():
        ids = encoders[1].encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(value.encode())
            for value in (" ".join(map(str, ids)), row["text"])
        )
        expected.append(
            (row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert_same_rows(
        collect_rows(queries.bpe_round_trip(spark, str(samples / "sf0.001"))), expected
    )
