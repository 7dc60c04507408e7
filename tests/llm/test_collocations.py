"""Test collocation search against a brute-force n-gram count. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from nightreel.llm import queries
from nightreel.llm.collocations import PhraseSearchConfig, split_score, top_collocations
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, run_duckdb_query
from tests.support import assert_same_rows, collect_rows


def brute_force_collocations(rows, search):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            ngrams = (
                words[i : i + k] for k in (1, 2, 3) for i in range(len(words) - k + 1)
            )
            counts["und" if lang is None else lang].update(ngrams)
    result = []
    for lang, freq in counts.items():
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            ngram
            for ngram in freq
            if len(ngram) > 1 and freq[ngram] >= search.min_count
        }
        nested = {
            inner
            for longer in candidates
            for inner in (longer[1:], longer[:-1])
            if 100 * freq[longer] >= search.nested_percent * freq[inner]
        }
        scored = []
        for ngram in candidates - nested:
            split_counts = [
                (freq[ngram[:k]], freq[ngram[k:]]) for k in range(1, len(ngram))
            ]
            scores = [
                10**6 * freq[ngram] ** 2 // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    " ".join(ngram),
                    freq[ngram],
                    *split_counts[scores.index(min(scores))],
                    total_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: search.top], 1)
        ]
    return result


def collect_collocations(spark, rows, search):
    langs, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"lang": pa.array(langs, pa.string()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = dict.fromkeys(["a", "bar", "phrase", "rank", "score"], lit("extra"))
    docs = spark.createDataFrame(table).repartition(3).withColumns(extra_columns)
    return collect_rows(top_collocations(docs, search))


def get_logged_passes(caplog):
    return [
        record.args
        for record in caplog.records
        if record.name == "nightreel.llm.collocations"
    ]


@pytest.mark.parametrize(
    "search",
    [
        PhraseSearchConfig(),
        PhraseSearchConfig(top=25, min_count=3, filter_bytes=8, ranked_rows=1),
    ],
)
def test_edge_case_texts_and_languages_match_brute_force(spark, search):
    rows = [(lang, text) for _, text in EDGE_CASE_ROWS for lang in ("en", None)]
    rows += [
        ("und", "Öl ÖL\töl, la la la la\vla\x85la \0 x"),
        ("", "New York!New\rYork"),
    ] * 12
    rows += [("xx", "too rare"), ("ties", "z z. 😀 😀. ￮ ￮. é é. a\x01 b. a c." * 10)]
    assert_same_rows(
        collect_collocations(spark, rows, search),
        brute_force_collocations(rows, search),
    )


def test_score_bounds_prune_most_candidates(spark, caplog):
    idioms = [f"first{i} second{i} w{j}." for i in range(50) for j in range(4)]
    rows = [("en", generate_text(1, 20_000)), ("en", " ".join(idioms))]
    search = PhraseSearchConfig(10, 3)
    with caplog.at_level("INFO", "nightreel"):
        assert_same_rows(
            collect_collocations(spark, rows, search),
            brute_force_collocations(rows, search),
        )
    ((num_expanded, num_bigrams, _),) = get_logged_passes(caplog)
    assert 50 <= num_expanded < num_bigrams / 10


def test_lowers_score_threshold_until_enough_phrases_are_found(spark, caplog):
    # The top bigrams are all nested in trigrams that score low because they start with "the".
    nested = [f"the x{i} y{i}. " * 5 + f"x{i}. " * i for i in range(30)]
    rows = [("deep", text) for text in nested] + [
        ("deep", "the. " * 9000 + generate_text(2, 3000))
    ]
    rows += [("flat", "salt and pepper. odds and ends. ad hoc. " * 5)]
    search = PhraseSearchConfig(top=3, min_count=3)
    with caplog.at_level("INFO", "nightreel"):
        assert_same_rows(
            collect_collocations(spark, rows, search),
            brute_force_collocations(rows, search),
        )
    assert [num_languages for *_, num_languages in get_logged_passes(caplog)][:2] == [
        2,
        1,
    ]


def test_trigram_ranks_first_despite_low_scoring_prefix(spark):
    rng = random.Random(4)
    filler = " ".join(f"of w{rng.randrange(400)}." for _ in range(3000))
    bigrams = "".join(f"p{i} q{i}. " * 3 + f"p{i}. " for i in range(40))
    rows = [("en", filler + bigrams + "coat of arms. " * 3)]
    search = PhraseSearchConfig(2, 3)
    actual = collect_collocations(spark, rows, search)
    assert_same_rows(actual, brute_force_collocations(rows, search))
    assert min(actual)[2] == "coat of arms"


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 - 1
    left = 10**15
    right = 10**15 - 1
    counts = spark.range(1).selectExpr(
        f"{phrase_count} AS a", f"{left} AS l", f"{right} AS r"
    )
    assert counts.select(split_score("a", "l", "r")).first()[0] == 999_999


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert collect_collocations(spark, rows, PhraseSearchConfig()) == []


def test_query_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    actual = collect_rows(queries.phrase_collocations(spark, str(data_dir)))
    assert len(actual) > 500
    assert_same_rows(actual, run_duckdb_query(queries.COLLOCATIONS_SQL, data_dir))
