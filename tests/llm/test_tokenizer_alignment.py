"""The inverted bitmap index matches brute-force link enumeration over full document encodings."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from nightreel.llm.kernels.bitmaps import Bitmap, build_bit_planes
from nightreel.llm.queries import tokenizer_alignment_scores, tokenizer_file
from nightreel.llm.tokenizer_alignment import build_alignment_index
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_library,
    generate_documents,
    load_rank_encoding,
)
from tests.support import assert_same_rows, collect_rows

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
SCORE_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)


@cache
def libraries():
    encoding = load_rank_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoding, SentencePieceProcessor(model_file=tokenizer_file(B))


def get_alignment_groups(text):
    encoding, model = libraries()
    if not text:
        return []
    a_ids = encode_with_library(A, f" {text}")
    b_ids = model.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(b_ids, model.id_to_piece(b_ids))
    ]
    token_bytes = encoding.decode_tokens_bytes(a_ids), b_bytes
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    a_index, b_index = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in token_bytes
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in spans
    ]


def links_of(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        for a_id, a_count in Counter(a_ids).items():
            links.update(
                {
                    (a_id, b_id): a_count * b_count
                    for b_id, b_count in Counter(b_ids).items()
                }
            )
    return links


def brute_force_alignment(rows):
    """Return the expected document scores, token pair counts and per-document links."""
    doc_groups = [get_alignment_groups(text) for _, text in rows]
    doc_links = list(map(links_of, doc_groups))
    doc_freq = Counter()
    link_totals = Counter()
    max_doc_freq = Counter()
    for links in doc_links:
        doc_freq.update(links.keys())
        link_totals.update(links)
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    scores = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links)
    ]
    pairs = [
        (
            *pair,
            doc_freq[pair],
            link_totals[pair],
            doc_freq[pair] == max_doc_freq[pair[0]],
        )
        for pair in doc_freq
    ]
    return scores, pairs, doc_links


def indexed(spark, rows, partitions=3, **options):
    docs = documents(spark, rows, partitions)
    return build_alignment_index(docs, tokenizer_file(A), tokenizer_file(B), **options)


@pytest.fixture(scope="module")
def odd_corpus(spark):
    rng = random.Random(5)
    symbols = [
        *"ab  e\n\r\t.;)'s1é́漢😀\0\xa0",
        "the",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "    ",
    ]
    # Token boundaries stay misaligned in the last row, producing one very large alignment group.
    rows = [
        *EDGE_CASE_ROWS,
        *generate_documents(60),
        (20, "a ▁ sign"),
        (21, " " * 70_001),
        (22, "bc" * 50_000),
    ]
    rows += [
        (doc_id, "".join(rng.choices(symbols, k=rng.randrange(30))))
        for doc_id in range(500, 3500)
    ]
    return rows, indexed(spark, rows, block_bytes=20_000), *brute_force_alignment(rows)


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_document_scores_match_brute_force(odd_corpus, broadcast_pairs):
    _, index, scores, _, _ = odd_corpus
    assert (20, 0, 0, 0, 0, 0, 0, "") in scores
    assert_same_rows(
        collect_rows(index.document_scores(broadcast_pairs).select(*SCORE_COLUMNS)),
        scores,
    )


def test_pair_counts_match_brute_force(odd_corpus):
    _, index, _, pairs, _ = odd_corpus
    assert max(links for *_, links, _ in pairs) > 10**6
    assert_same_rows(collect_rows(index.pair_counts()), pairs)


def test_postings_list_documents_containing_pair(odd_corpus):
    rows, index, _, pairs, doc_links = odd_corpus
    for pair in max(pairs, key=lambda row: row[2])[:2], (0, 0):
        expected = [
            (doc_id, links[pair])
            for (doc_id, _), links in zip(rows, doc_links)
            if links[pair]
        ]
        assert_same_rows(collect_rows(index.postings(*pair)), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(3, "a copy")] * 5000])
def test_handles_blocks_with_no_tokens_or_many_rows(spark, rows):
    index = indexed(spark, rows, partitions=1)
    for broadcast_pairs in -1, 10:
        scores_df = index.document_scores(broadcast_pairs).select(*SCORE_COLUMNS)
        assert_same_rows(collect_rows(scores_df), brute_force_alignment(rows)[0])


@given(st.dictionaries(st.integers(0, 799), st.integers(1, 2**40)))
def test_bit_plane_compression_round_trips_and_union_preserves_members(counts):
    members = np.array(sorted(counts), np.int64)
    planes = build_bit_planes(
        members, np.array([counts[member] for member in members], np.int64)
    )
    planes = [Bitmap.decompressed(plane.compressed()) for plane in planes]
    restored = Counter()
    for bit, plane in enumerate(planes):
        restored.update(dict.fromkeys(plane.members().tolist(), 1 << bit))
    assert restored == counts
    expected_row_counts = np.bincount(members // 80, minlength=10)
    assert (
        Bitmap.union(planes).row_counts(10, 80).tolist() == expected_row_counts.tolist()
    )


def test_query_scores_and_group_digests_match_brute_force(spark, samples):
    data_dir = samples / "sf0.001"
    table = pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    scores, _, _ = brute_force_alignment(list(zip(*table.to_pydict().values())))
    expected = [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in scores
    ]
    assert_same_rows(
        collect_rows(tokenizer_alignment_scores(spark, str(data_dir))), expected
    )
