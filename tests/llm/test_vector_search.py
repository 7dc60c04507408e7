"""Top-k search matches brute force while reading only a few full-precision vectors."""

import math
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from nightreel.llm import queries
from nightreel.llm.kernels.approximation_file import ApproximationFile, to_bytes
from nightreel.llm.vector_search import search_top_k
from tests.llm.corpus import run_duckdb_query
from tests.support import assert_same_rows, collect_rows


def make_vectors_df(spark, rows, element_type="long"):
    vectors_df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    )
    return vectors_df.selectExpr(
        "*", "'extra' AS score", "'extra' AS block", "'extra' AS vector"
    )


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        candidates = [row for row in rows if row[0] != query_id]
        scores = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(("bits", "spread"), [(6, 200), (1, 2), (8, 10**8)])
def test_top_k_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, configure, monkeypatch, bits, spread
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    vectors = np.random.default_rng(bits).integers(-spread, spread, (600, 12))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    result_df = search_top_k(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 7, bits, block_values=1200
    )
    assert_same_rows(collect_rows(result_df), brute_force_top_k(rows, rows[::5], 7))
    assert not any(
        join in plan for plan in plans for join in ("Cartesian", "Broadcast")
    )


def test_quantized_scan_prunes_most_candidates():
    vectors = np.random.default_rng(0).normal(size=(8000, 64))
    ids = np.arange(8000)
    index = ApproximationFile.of(ids, vectors, bits=6)
    assert len(to_bytes(*astuple(index))) < vectors.nbytes / 8
    results = list(index.scan(ids[:50], vectors[:50], 5, np.full(50, np.inf)))
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert all(
        set(top_k) <= set(result.rows)
        for result, top_k in zip(results, np.argsort(-scores)[:, :5])
    )
    pruned_results = index.scan(ids[:50], vectors[:50], 5, np.sort(-scores)[:, 4])
    assert (
        5 <= np.mean([len(result.rows) for result in pruned_results]) < 0.01 * len(ids)
    )
    (tied_result,) = index.scan(ids[:1], np.zeros((1, 64)), 5, np.zeros(1))
    assert tied_result.rows.tolist() == [1, 2, 3, 4, 5]


def test_short_vectors_are_not_padded_to_longest_vector(spark):
    # Padding these rows to the longest vector's dimension would take 80 GB.
    rows = list(
        enumerate(np.random.default_rng(1).integers(-9, 9, (20_000, 4)).tolist())
    )
    rows.append((-1, [3, -2] * 250_000))
    vectors_df = make_vectors_df(spark, rows)
    result_df = search_top_k(vectors_df, vectors_df.filter("vec_id < 3"), 2)
    assert_same_rows(
        collect_rows(result_df), brute_force_top_k(rows, [*rows[:3], rows[-1]], 2)
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [0.5, 0.25, 8.0]),
        (4, [-1.0, -1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows, "float")
    query_rows = valid_rows[:2] + valid_rows[3:]
    assert_same_rows(
        collect_rows(search_top_k(vectors_df, vectors_df, 9)),
        brute_force_top_k(valid_rows, query_rows, 9),
    )


def test_integer_scores_saturate(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [2**40]), (2, [2**41]), (3, [2**42]), (4, [-(2**42)]), (5, [])]
    )
    actual = collect_rows(search_top_k(vectors_df, vectors_df.filter("vec_id = 1"), 4))
    assert [row[2:] for row in sorted(actual)] == [
        (2, 2**63 - 1),
        (3, 2**63 - 1),
        (5, 0),
        (4, 1 - 2**63),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])], [(0, None)]])
def test_returns_no_matches_without_candidates(spark, rows):
    assert (
        collect_rows(
            search_top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5)
        )
        == []
    )


def test_query_matches_duckdb_reference(spark, samples):
    result_df = queries.nearest_embeddings(spark, str(samples / "sf0.1"))
    assert_same_rows(
        collect_rows(result_df),
        run_duckdb_query(queries.NEAREST_EMBEDDINGS_SQL, samples / "sf0.1"),
    )
