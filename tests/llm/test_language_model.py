"""Test language model scores against a dictionary-based reference n-gram model."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, median

from nightreel.llm import queries
from nightreel.llm.language_model import score_documents
from nightreel.llm.ngram_counts import TaskSizes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_documents,
    run_duckdb_query,
)
from tests.support import assert_same_rows, collect_rows

ROWS = [*EDGE_CASE_ROWS, *generate_documents(150)]
MULTI_STAGE_SIZES = TaskSizes(block_bytes=5000, range_keys=1000, fan_out=4)


def extract_ngrams(text, order):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    padded = ["< start>"] * (order - 1) + words + ["< end>"]
    return [tuple(padded[end - order : end]) for end in range(order, len(padded) + 1)]


def count_ngrams(texts, order):
    ngram_counts = Counter()
    context_counts = Counter()
    for ngram in (ngram for text in texts for ngram in extract_ngrams(text, order)):
        ngram_counts.update(ngram[start:] for start in range(order))
        context_counts.update(ngram[start:-1] for start in range(order))
    return ngram_counts, context_counts


def compute_token_estimates(
    text, order, counts, excluded_counts=(Counter(), Counter())
):
    """Yield each token's bucket and probability estimates, from uniform to the highest order."""
    uniform = 1 / (1 + sum(len(ngram) == 1 for ngram in counts[0]))
    for ngram in extract_ngrams(text, order):
        suffixes = [ngram[start:] for start in reversed(range(order))]
        context_counts = [
            counts[1][suffix[:-1]] - excluded_counts[1][suffix[:-1]]
            for suffix in suffixes
        ]
        ngram_counts = [
            counts[0][suffix] - excluded_counts[0][suffix] for suffix in suffixes
        ]
        estimates = [
            count / max(total, 1) for count, total in zip(ngram_counts, context_counts)
        ]
        yield tuple(count.bit_length() for count in context_counts[1:]), [
            uniform,
            *estimates,
        ]


def is_training_doc(doc_id):
    return doc_id is None or doc_id % 4 != 1


@pytest.fixture(
    scope="module",
    params=[(1, TaskSizes()), (3, TaskSizes(20_000)), (2, MULTI_STAGE_SIZES)],
)
def fitted(request, spark):
    (order, sizes), training_texts = request.param, [
        text for doc_id, text in ROWS if is_training_doc(doc_id)
    ]
    scored = score_documents(
        documents(spark, ROWS), col("doc_id") % 4 == 1, order, sizes
    )
    return order, training_texts, count_ngrams(training_texts, order), scored


def log_probability(weights, token_estimates):
    def interpolate(bucket, estimates):
        usable_mask = np.array([1, 1, *bucket]) > 0
        return np.dot(weights.get(bucket, usable_mask / usable_mask.sum()), estimates)

    return sum(math.log10(interpolate(*token)) for token in token_estimates)


def test_scores_match_reference_interpolation_with_learned_weights(fitted):
    order, _, counts, scored = fitted
    expected = [
        (
            doc_id,
            log_probability(
                scored.weights, compute_token_estimates(text, order, counts)
            ),
        )
        for doc_id, text in ROWS
    ]
    assert_same_rows(collect_rows(scored.scores.select("doc_id", "score")), expected)


def test_leave_one_out_excludes_counts_of_scored_document(spark):
    scored = score_documents(
        documents(spark, ROWS), col("doc_id") % 4 == 1, leave_one_out=True
    )
    counts = count_ngrams([text for doc_id, text in ROWS if is_training_doc(doc_id)], 3)
    doc_estimates = (
        compute_token_estimates(
            text, 3, counts, count_ngrams([text] * is_training_doc(doc_id), 3)
        )
        for doc_id, text in ROWS
    )
    expected = [
        (row[0], log_probability(scored.weights, estimates))
        for row, estimates in zip(ROWS, doc_estimates)
    ]
    assert_same_rows(collect_rows(scored.scores.select("doc_id", "score")), expected)
    medians = dict(
        collect_rows(scored.scores.groupBy("held_out").agg(median("perplexity")))
    )
    assert medians[False] == pytest.approx(medians[True], rel=0.2)


def test_learned_weights_match_expectation_maximisation_likelihood(fitted):
    order, training_texts, counts, scored = fitted
    buckets = defaultdict(list)
    for text in training_texts:
        for bucket, estimates in compute_token_estimates(
            text, order, counts, count_ngrams([text], order)
        ):
            buckets[bucket].append(estimates)
    assert scored.weights.keys() == buckets.keys()

    log_likelihood_gap = 0
    for bucket, estimates in buckets.items():
        probs, em_weights, learned_weights = (
            np.array(estimates),
            np.ones(order + 1),
            scored.weights[bucket],
        )
        for _ in range(300):
            em_weights = (probs * em_weights / (probs @ em_weights)[:, None]).mean(
                axis=0
            )
        log_likelihood_gap += (
            np.log(probs @ em_weights).sum() - np.log(probs @ learned_weights).sum()
        )
        assert sum(learned_weights) == pytest.approx(1)
        assert [weight > 0 for weight in learned_weights] == [
            count_bin > 0 for count_bin in (1, 1, *bucket)
        ]
    assert log_likelihood_gap / counts[1][()] < 0.005


@pytest.mark.parametrize("held_out", [True, False])
def test_scores_single_empty_document(spark, held_out):
    scores = score_documents(documents(spark, [(1, None)]), lit(held_out)).scores
    training_count = int(not held_out)
    (row,) = scores.collect()
    assert row[:6] == (
        1,
        held_out,
        1,
        training_count,
        training_count,
        pytest.approx(training_count * math.log10(0.75)),
    )
    assert row.score == 0 if held_out else -1 < row.score < 0


def test_empty_input_returns_no_scores(spark):
    assert collect_rows(score_documents(documents(spark, []), lit(False)).scores) == []


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_docs(
    spark, samples
):
    actual = queries.language_model_scores(spark, str(samples / "sf0.01")).collect()
    held_out = pa.table(
        {"id": [n for n in range(len(actual)) if zlib.crc32(b"%d" % n) % 5 == 1]}
    )
    expected = run_duckdb_query(
        queries.UNIGRAM_SCORES_SQL, samples / "sf0.01", held_out_ids=held_out
    )
    assert_same_rows([row[:6] for row in actual], expected)
    assert (
        np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.95
    )
