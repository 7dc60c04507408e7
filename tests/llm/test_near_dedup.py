"""Test near-duplicate clusters against connected components from an all-pairs comparison."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightreel.llm import near_dedup, queries
from nightreel.llm.kernels.weighted_minhash import (
    Sampler,
    parity_sketch,
    sketch_candidate_mask,
)
from nightreel.llm.near_dedup import (
    SimilarityConfig,
    find_duplicate_clusters,
    remove_near_duplicates,
)
from nightreel.llm.ngram_counts import TaskSizes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_documents,
    generate_text,
)
from tests.support import LARGE_TABLE_CONFIG, assert_same_rows, collect_rows


def apply_random_edits(
    text: str, rng: random.Random, num_edits: int, stock: int = 10**9
) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(stock)}"
    return " ".join(words)


def generate_near_duplicates():
    """Generate near-threshold variants, chained small edits, a shared passage and exact duplicates."""
    rng = random.Random(5)
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    variants = [
        apply_random_edits(original, rng, rng.randint(1, 4), stock=2)
        for _ in range(120)
    ]
    edit_chain = itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(text, rng, 2),
        initial=generate_text(3, 150),
    )
    overlapping = [f"{passage} {generate_text(50 + n, 5 + n)}" for n in range(40)]
    texts = [
        *variants,
        *edit_chain,
        *overlapping,
        *[generate_text(4, 60)] * 50,
        generate_text(4, 60).upper(),
        "one",
        "one two",
    ]
    return [*EDGE_CASE_ROWS, *generate_documents(40), *enumerate(texts, 1000)]


def brute_force_near_dedup(rows, similarity):
    shingle_size, bags = similarity.shingle_words, []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        starts = range(max(1, len(words) - shingle_size + 1))
        bags.append(
            Counter(tuple(words[start : start + shingle_size]) for start in starts)
        )
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    smoothing = 1 + similarity.idf_smoothing * len(rows)
    for bag in bags:
        for shingle, tf in bag.items():
            idf = 1 + math.log(
                (len(rows) + smoothing) / (doc_freq[shingle] + smoothing)
            )
            bag[shingle] = round(1024 * (1 + math.log(tf)) * idf)

    labels, totals = list(range(len(rows))), [bag.total() for bag in bags]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if overlap / (totals[a] + totals[b] - overlap) >= similarity.threshold:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for label in set(labels):
        ids = [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("shingles", [6, 3000])
def test_minhash_match_rate_approximates_weighted_jaccard(shingles):
    rng = np.random.default_rng(1)
    sampler = Sampler(bands=100, rows=5)
    errors = []
    for _ in range(8):
        keys = rng.integers(2**63, size=shingles, dtype=np.uint64)
        weights_a, weights_b = rng.integers(1, 9000, (2, shingles))
        match_rate = np.mean(
            sampler.samples(keys, weights_a) == sampler.samples(keys, weights_b)
        )
        errors.append(
            match_rate
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.025 and np.abs(errors).max() < 0.08


def test_tf_idf_downweights_common_and_upweights_repeated_shingles():
    rare, common, repeated = SimilarityConfig().weights(
        np.array([1, 1, 3]), np.array([1, 400, 1]), 1000
    )
    assert 2 * common < rare < repeated / 2


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(
            idf_smoothing=0, sizes=TaskSizes(30_000, fan_out=4), tile_shingles=1500
        ),
    ],
)
def test_clusters_match_brute_force(spark, configure, similarity):
    configure(LARGE_TABLE_CONFIG if similarity != SimilarityConfig() else {})
    rows = generate_near_duplicates()
    expected = list(brute_force_near_dedup(rows, similarity))
    assert len({row[1] for row in expected if row[2] > 1}) > 5
    assert_same_rows(
        collect_rows(find_duplicate_clusters(documents(spark, rows), similarity)),
        expected,
    )


@given(st.sets(st.integers(0, 99)), st.sets(st.integers(0, 99)), st.integers(1, 3000))
def test_sketch_distance_never_exceeds_weighted_symmetric_difference(
    set_a, set_b, bits
):
    keys = (np.array(sorted(members), np.int64) for members in (set_a, set_b))
    sketches = [
        parity_sketch(k.view("u8"), 1 + k % 4, size)
        for k, size in zip(keys, (200, bits))
    ]
    distance_budgets = np.array(
        [sum(1 + key % 4 for key in set_a ^ set_b), 0], np.int32
    )
    assert sketch_candidate_mask(
        sketches, distance_budgets, np.arange(2), np.array([0]), np.array([1])
    ).all()


def test_prefilter_prunes_templated_documents_without_losing_duplicates(
    spark, monkeypatch
):
    rng = random.Random(9)
    words = generate_text(7, 300).split()
    num_docs = 4000
    rows, verified_counts, original_verify = [], [], near_dedup._links_in_tiles
    for doc_id in range(num_docs):
        words[12::25] = [f"value{rng.randrange(30)}" for _ in range(12)]
        rows.append((doc_id, " ".join(words)))
    rows += [(num_docs + doc_id, f"{text} again") for doc_id, text in rows[:20]]

    def count_and_verify(tiles, *args):
        verified_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", count_and_verify)
    dropped = find_duplicate_clusters(documents(spark, rows)).filter("NOT kept")
    assert sorted(collect_rows(dropped)) == [
        (num_docs + doc_id, doc_id, 2, False) for doc_id in range(20)
    ]
    assert verified_counts[0] < num_docs / 10


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(9, 80) + " more"),
        (None, generate_text(12, 40)),
    ]
    docs = documents(spark, rows)
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        row[:1] for row in brute_force_near_dedup(rows, SimilarityConfig()) if row[3]
    ]
    assert_same_rows(collect_rows(deduplicated.select("doc_id")), expected)


@pytest.mark.parametrize("rows", [[], generate_documents(5)])
def test_unique_documents_form_singleton_clusters(spark, rows):
    actual = collect_rows(find_duplicate_clusters(documents(spark, rows)))
    assert sorted(actual) == [(doc_id, doc_id, 1, True) for doc_id, _ in rows]


def test_query_matches_brute_force(spark, samples):
    table = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    expected = brute_force_near_dedup(
        list(zip(table["doc_id"], table["text"])), SimilarityConfig()
    )
    assert_same_rows(
        collect_rows(queries.near_duplicates(spark, str(samples / "sf0.001"))), expected
    )
