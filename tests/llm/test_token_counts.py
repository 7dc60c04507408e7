"""Token counts match a reference implementation that iterates over token offsets."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, lit, struct

from nightreel.llm import queries, token_counts
from nightreel.llm.queries import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_library,
    library_tokenizer,
    generate_documents,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
SPANS = [(0, 3), (3, 4), (4, 4), (2, 21), (21, 22), (22, 10**6), (-4, 9), (30, 12)]


def reference_count_span_tokens(tokenizer_name, text, start, end, rule):
    offsets = (
        library_tokenizer(tokenizer_name).encode(text, add_special_tokens=False).offsets
    )
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    total = crossing = 0
    for token_start, token_end in offsets:
        overlap = max(0, min(token_end, end) - max(token_start, start))
        crossing += 0 < overlap < token_end - token_start
        anchors = {
            "first": token_start,
            "middle": (token_start + token_end) // 2,
            "last": token_end - 1,
        }
        total += (
            start <= anchors[rule] < end
            if rule in anchors
            else overlap / (token_end - token_start)
        )
    return (
        start,
        end,
        float(total) if rule == "proportional" else total,
        crossing,
        len(offsets),
    )


@pytest.mark.parametrize(
    ("name", "rule"),
    [*((BYTES, rule) for rule in token_counts.ALLOCATION_RULES), (WORDS, "middle")],
)
def test_span_counts_match_reference_for_each_allocation_rule(spark, name, rule):
    rows = [*EDGE_CASE_ROWS, *generate_documents(20)]
    spans = array(*(struct(lit(start), lit(end)) for start, end in SPANS))
    counts_df = token_counts.count_by_span(
        documents(spark, rows), tokenizer_file(name), spans, rule
    )
    expected = [
        (doc_id, section, *reference_count_span_tokens(name, text or "", *span, rule))
        for doc_id, text in rows
        for section, span in enumerate(SPANS)
    ]
    assert_same_rows(collect_rows(counts_df), expected)


def test_allocation_rule_determines_section_of_token_with_leading_space(spark):
    docs = documents(spark, [(1, "It rains. We stay.\nEnd"), (2, None)])

    def collect_counts(rule):
        counts_df = token_counts.count_by_section(
            docs, tokenizer_file(BYTES), rule=rule
        )
        return sorted(collect_rows(counts_df))

    assert collect_counts("middle") == [
        (1, 0, 0, 10, 3, 1, 8),
        (1, 1, 10, 19, 4, 1, 8),
        (1, 2, 19, 22, 1, 0, 8),
        (2, 0, 0, 0, 0, 0, 0),
    ]
    assert [row[4] for row in collect_counts("first")] == [4, 3, 1, 0]


def test_fields_are_tokenized_as_concatenated_text(spark):
    df = spark.createDataFrame(
        [(1, "Hello", None, "big world")],
        "doc_id long, title string, text string, spans string",
    )
    fields = ["title", "text", "spans"]
    counts_df = token_counts.count_by_field(
        df, tokenizer_file(BYTES), fields, separator=" "
    )
    actual = collect_rows(counts_df.select("field", "n_tokens", "crossing_tokens"))
    assert actual == [("title", 2, 0), ("text", 0, 1), ("spans", 2, 1)]


def test_empty_input_or_null_spans_return_no_counts(spark):
    path = tokenizer_file(BYTES)
    assert collect_rows(token_counts.count_by_section(documents(spark, []), path)) == []
    assert (
        collect_rows(
            token_counts.count_by_span(documents(spark, [(1, "a")]), path, lit(None))
        )
        == []
    )


def test_sentence_counts_sum_to_document_totals_without_shuffle(spark, samples):
    counts_df = queries.sentence_token_counts(spark, str(samples / "sf0.001"))
    assert "Exchange" not in get_executed_plan(counts_df)
    totals, actual = Counter(), counts_df.collect()
    for row in actual:
        totals[row.doc_id] += row.n_tokens
    docs = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist()
    assert totals == {
        row["doc_id"]: len(encode_with_library(BYTES, row["text"])) for row in docs
    }
    texts = {row["doc_id"]: row["text"] for row in docs}
    for row in actual[::20]:
        assert row[2:] == reference_count_span_tokens(
            BYTES, texts[row.doc_id], row.start, row.end, "middle"
        )
