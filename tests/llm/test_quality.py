"""The classifier learns from text alone and is accurate and calibrated on held-out labels."""

import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from nightreel.llm import queries
from nightreel.llm.kernels import random_indexing
from nightreel.llm.kernels.arrays import mix64
from nightreel.llm.kernels.network import Network
from nightreel.llm.quality import fit_quality_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_documents
from tests.support import assert_same_rows, collect_rows

# Corrupt every third document to create low-quality examples.
ROWS = [
    (n, text if n % 3 else text.upper().replace(" ", "?! "))
    for n, text in generate_documents(240)
]
LABELS = [(n, int(n % 3 > 0)) for n, _ in ROWS[:180]]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").selectExpr(
        "*", "0 AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    dirty_labels = [
        (None, 0),
        (4, None),
        (5, 7),
        (10**9, 0),
        (9, 1),
        (9, 0),
        *LABELS[:5],
    ]
    return fit_quality_model(
        documents(spark, [*ROWS, *EDGE_CASE_ROWS]),
        make_labels_df(spark, LABELS + dirty_labels),
    )


def test_words_in_similar_contexts_have_similar_vectors():
    texts = pa.array(["the cat sleeps", "the dog sleeps", "we ran home"])
    contexts = np.zeros(
        (random_indexing.NUM_ROWS, random_indexing.DIMENSIONS), np.int64
    )
    random_indexing.add_contexts(contexts, texts)
    pooled_features = random_indexing.pool_features(
        random_indexing.word_vectors(contexts), pa.array(["cat", "dog", "ran"])
    )
    cat, dog, ran = pooled_features[:, 1 : 1 + random_indexing.DIMENSIONS]
    assert cat @ dog > cat @ ran + 0.5


def test_word_vectors_aggregate_documents_across_partitions(model):
    contexts = np.zeros(model.vectors.shape, np.int64)
    random_indexing.add_contexts(
        contexts, pa.array([text or "" for _, text in [*ROWS, *EDGE_CASE_ROWS]])
    )
    assert np.array_equal(model.vectors, random_indexing.word_vectors(contexts))


def reference_feature_indices(text):
    """Return the hashed spelling and word-shape feature indices for the words in a text."""
    spellings, shapes = [], []
    for token in (text or "").encode().split():
        for word in [token] if len(token) <= 64 else re.findall(b"(?s).{1,8}", token):
            affixes = bytes([word[0], word[:2][-1], word[-2:][0], word[-1]])
            for char_range in b"A-Z", b"a-z", b"0-9", b"\x80-\xff":
                affixes = re.sub(b"[%s]" % char_range, char_range[:1], affixes)
            spellings.append(xxhash.xxh3_64_intdigest(word) % 2**15)
            shapes.append(len(word).bit_length() << 32 | int.from_bytes(affixes))
    return spellings, (2**15 + mix64(np.array(shapes, np.uint64)) % 2**13).tolist()


def test_scores_match_reference_implementation(spark, model):
    index = [
        list(zip(dims, (1, -1, 1, -1)))
        for dims in random_indexing.index_dimensions().T.tolist()
    ]
    contexts = defaultdict(Counter)
    for rows in (
        rows
        for _, text in [*ROWS, *EDGE_CASE_ROWS]
        for rows in reference_feature_indices(text)
    ):
        for left, right in pairwise(rows):
            for target, neighbour, shift in (left, right, 1), (right, left, -1):
                for dim, sign in index[neighbour]:
                    contexts[target][(dim + shift) % 64] += sign

    def word_vector(row):
        context = [contexts[row][dim] for dim in range(64)]
        index_vector = dict(index[row])
        norm = max(math.hypot(*context), 1)
        return [
            value / norm + index_vector.get(dim, 0) / 2
            for dim, value in enumerate(context)
        ]

    test_rows = [*ROWS[175:185], EDGE_CASE_ROWS[3], EDGE_CASE_ROWS[6]]
    actual = dict(
        collect_rows(
            model.scores(documents(spark, test_rows)).select("doc_id", "score")
        )
    )
    for doc_id, text in test_rows:
        features = []
        for rows in reference_feature_indices(text):
            freqs = {row: count / len(rows) for row, count in Counter(rows).items()}
            features += list(
                sum(freq * np.array(word_vector(row)) for row, freq in freqs.items())
            )
            features += len(freqs) / len(rows), math.log(
                sum(freq**2 for freq in freqs.values())
            )
        inputs = (features - model.typical_pool[1:]) * 8 * len(rows) / (len(rows) + 20)
        logit = model.network.logits(inputs[None])[0] / model.network.temperature
        assert actual[doc_id] == pytest.approx((1 + math.tanh(logit / 2)) / 2, abs=1e-4)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(flip_held_out):
        data_dir = tmp_path / str(flip_held_out)
        labels = [
            (n, label ^ (flip_held_out and zlib.crc32(b"%d" % n) % 4 == 2))
            for n, label in LABELS
        ]
        documents(spark, ROWS).write.parquet(str(data_dir / "documents.parquet"))
        make_labels_df(spark, labels).write.parquet(str(data_dir / "labels.parquet"))
        return sorted(collect_rows(queries.quality_scores(spark, str(data_dir))))

    assert compute_scores(flip_held_out=True) == compute_scores(flip_held_out=False)


def test_rejects_long_gibberish_without_spaces(spark, samples):
    # The gibberish documents are synthetic test data.
    rng = random.Random(7)
    data_dir = str(samples / "sf0.1")
    alphabets = "a", string.ascii_lowercase, string.ascii_letters, string.printable[:94]
    gibberish = [
        (n, "".join(rng.choices(alphabet, k=30_000)))
        for n, alphabet in enumerate(alphabets)
    ]
    tables = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    accepted_df = fit_quality_model(*tables).accepted(documents(spark, gibberish))
    assert collect_rows(accepted_df.select("doc_id")) == []


def test_temperature_scaling_calibrates_overfitted_network():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4400, 40))
    labels = (rng.random(4400) < 1 / (1 + np.exp(-2 * features[:, 0]))).astype(int)
    network = Network.fit(features[:400], labels[:400])
    signed_logits = network.logits(features[400:]) * (1 - 2 * labels[400:])
    raw_loss, calibrated_loss = (
        np.logaddexp(0, signed_logits / scale).mean()
        for scale in (1, network.temperature)
    )
    assert network.temperature > 1 and calibrated_loss < min(raw_loss, 0.62)


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark, model):
    docs = documents(spark, [*ROWS[180:], *EDGE_CASE_ROWS])
    actual = model.scores(docs).collect()
    assert len(actual) == 60 + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    scores = {row.doc_id: row for row in actual}
    assert [scores[n].predicted for n, _ in ROWS[180:]] == [
        n % 3 > 0 for n, _ in ROWS[180:]
    ]
    assert scores[1].score == pytest.approx(scores[2].score)

    accepted_df = model.accepted(docs)
    assert accepted_df.columns == docs.columns
    assert_same_rows(
        collect_rows(accepted_df.select("doc_id")),
        [row[:1] for row in actual if row.predicted],
    )


@pytest.mark.parametrize(
    ("rows", "labels", "scores"),
    [([], LABELS, []), (ROWS[:2], [], [1.0, 1.0]), (ROWS[:2], [(100, 0)], [0.0, 0.0])],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, rows, labels, scores):
    docs = documents(spark, rows)
    scores_df = fit_quality_model(docs, make_labels_df(spark, labels)).scores(docs)
    assert [row.score for row in scores_df.collect()] == scores


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, samples):
    predictions = (
        queries.quality_scores(spark, str(samples / "sf0.1"))
        .where("held_out")
        .toArrow()
    )
    joined = predictions.join(
        pq.read_table(samples / "sf0.1" / "labels.parquet"), "doc_id"
    ).to_pandas()
    assert (joined.predicted == joined.quality).groupby(
        joined.quality
    ).mean().min() > 0.97
    assert joined.score.mean() == pytest.approx(joined.quality.mean(), abs=0.02)
