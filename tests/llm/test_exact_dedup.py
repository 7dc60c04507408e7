"""Test quotient filter counts and exact deduplication against brute-force references."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightreel.llm import queries
from nightreel.llm.exact_dedup import find_duplicate_groups, remove_exact_duplicates
from nightreel.llm.kernels.quotient_filter import QuotientFilter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_documents,
    run_duckdb_query,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *generate_documents(100),
    *[
        (20, "ab c"),
        (21, "a\tb  c\n"),
        (22, "a b \rc "),
        (None, "a  b  c"),
        (23, "abC"),
    ],
    *[(24, "ab c"), (None, "x y"), (25, "xy ")],
    *[(1000 + n, "a much copied text") for n in range(300)],
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    for normalized_text, duplicates in groups.items():
        duplicates.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(duplicates):
            yield text, (doc_id, duplicates[0][0], len(duplicates), rank == 0, digest)


@given(st.data(), st.sampled_from([2, 5, 11, 33, 64]))
def test_merging_filters_preserves_exact_counts(data, bits):
    entry = st.tuples(st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 3, 700]))
    partitions = data.draw(
        st.lists(st.lists(entry, max_size=60), min_size=1, max_size=4)
    )
    batches = [
        [key for key, count in partition for _ in range(count)]
        for partition in partitions
    ]
    serialized = [
        QuotientFilter.of(np.array(batch, np.uint64), bits).to_bytes()
        for batch in batches
    ]
    keys, counts = QuotientFilter.merged(
        [QuotientFilter.from_bytes(blob) for blob in serialized]
    ).entries()
    assert list(zip(keys.tolist(), counts.tolist())) == sorted(
        Counter(sum(batches, [])).items()
    )


def test_filter_stores_repeated_key_compactly():
    assert len(QuotientFilter.of(np.full(10**6, 77, np.uint64), 64).to_bytes()) < 64


@pytest.mark.parametrize(("bits", "fan_out"), [(64, 256), (4, 256), (64, 2)])
def test_groups_are_exact_despite_fingerprint_collisions(
    spark, monkeypatch, bits, fan_out
):
    monkeypatch.setattr("nightreel.llm.exact_dedup.FAN_OUT", fan_out)
    docs = documents(spark, ROWS)
    expected = list(brute_force_exact_dedup(ROWS))
    assert_same_rows(
        collect_rows(find_duplicate_groups(docs, bits)), [row for _, row in expected]
    )
    deduplicated = remove_exact_duplicates(docs, bits)
    assert deduplicated.columns == docs.columns
    expected_retained = [(row[0], text) for text, row in expected if row[3]]
    assert_same_rows(
        collect_rows(deduplicated.select("doc_id", "text")), expected_retained
    )


def test_unique_texts_are_not_shuffled(spark, samples):
    deduplicated = remove_exact_duplicates(
        spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    )
    assert "SortMergeJoin" not in get_executed_plan(deduplicated)


def test_empty_input_returns_no_groups(spark):
    docs = documents(spark, [])
    assert (
        collect_rows(find_duplicate_groups(docs))
        == collect_rows(remove_exact_duplicates(docs))
        == []
    )


def test_query_matches_reference_sql(spark, samples):
    actual = queries.exact_duplicates(spark, str(samples / "sf0.01"))
    assert_same_rows(
        collect_rows(actual),
        run_duckdb_query(queries.EXACT_DUPLICATES_SQL, samples / "sf0.01"),
    )
