"""Test that the fuzzy join returns the same matches as a brute-force comparison of all pairs."""

import random
from functools import cache

import pandas as pd
import pytest

from nightreel.operators.fuzzy import best_match_join
from tests.support import collect_rows


@cache
def similarity(left: str | None, right: str | None) -> float:
    a, b = (" ".join(sorted((text or "").split())) for text in (left, right))
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[-1])
            )
    return 200 * row[-1] / (len(a) + len(b)) if a and b else 0.0


def generate_spelling_variants(seed: int, count: int) -> list[str | None]:
    """Generate random variants of a few base strings so that many pairs score near any threshold."""
    base_rng = random.Random(0)
    alphabets = ["ab", "abcde ", "abcdefghijklmnop  ", "Aa!é\0😀リ "]
    lengths = [1, 2, 3, 5, 8, 13, 20, 34]
    originals = [
        (charset, base_rng.choices(charset, k=length))
        for charset in alphabets
        for length in lengths
    ]
    rng = random.Random(seed)
    variants = [None, "", " \t", "x" * (300 - 40 * seed) + "y" * 20 * seed]
    for alphabet, original in rng.choices(originals, k=count):
        chars = [char for char in original if rng.random() > 0.12]
        for _ in range(rng.randrange(len(original) // 4 + 2)):
            chars.insert(rng.randint(0, len(chars)), rng.choice(alphabet))
        variants.append("".join(chars))
    return variants


def brute_force_best_matches(left, right, min_score, by_block=False):
    matches = []
    for left_id, block, title in left:
        candidates = [row for row in right if row[1] == block or not by_block]
        right_id, _, name = max(
            candidates, key=lambda row: (similarity(title, row[2]), -row[0])
        )
        score = similarity(title, name)
        matches.append(
            (left_id, right_id, score) if score >= min_score else (left_id, None, None)
        )
    return matches


def collect_fuzzy_matches(spark, left, right, min_score, **options):
    left_df = spark.createDataFrame(
        pd.DataFrame(left, columns=["left_id", "block", "title"])
    )
    right_df = spark.createDataFrame(
        pd.DataFrame(right, columns=["right_id", "block", "name"])
    )
    right_df = right_df if options.get("keys") else right_df.drop("block")
    joined_df = best_match_join(
        left_df, right_df, "title", "name", min_score, ["right_id"], **options
    )
    return sorted(collect_rows(joined_df.select("left_id", "right_id", "score")))


@pytest.mark.parametrize(
    ("min_score", "options"),
    [
        (80, {}),
        (75, {"tile_rows": 16}),
        (80, {"keys": ["block"], "tile_rows": 8}),
        (75, {"cascade_pairs": 0}),
        (60, {"keys": ["block"], "cascade_pairs": 0}),
        (67, {}),
        (66, {}),
        (30, {}),
        (100, {}),
    ],
)
def test_best_matches_equal_brute_force(spark, min_score, options):
    left, right = (
        [
            (row_id, row_id % 3, text)
            for row_id, text in enumerate(generate_spelling_variants(seed, 200))
        ]
        for seed in (1, 2)
    )
    expected = brute_force_best_matches(
        left, right, min_score, by_block="keys" in options
    )
    assert sum(row[1] is not None for row in expected) > 20
    assert collect_fuzzy_matches(spark, left, right, min_score, **options) == expected


def test_matching_ignores_word_order_but_is_case_sensitive(spark):
    titles = ["Evil Dead", "Saw, The", "abcde", "wxyz", "ALIEN"]
    names = ["Dead Evil", "The Saw", "abcdx", "wxya", "alien"]
    left, right = (
        [(n, 0, text) for n, text in enumerate(texts)] for texts in (titles, names)
    )
    scores = [score for _, _, score in collect_fuzzy_matches(spark, left, right, 80)]
    assert scores == [100.0, pytest.approx(93.333, abs=0.001), 80.0, None, None]


def test_duplicate_titles_all_match_lowest_candidate_id(spark):
    left = [(row_id, 0, "Episode #1.1") for row_id in range(20_000)]
    right = [(row_id, 0, "Episode #1.2") for row_id in range(20_000, 0, -1)]
    matches = collect_fuzzy_matches(spark, left, right, 80)
    assert len(matches) == len(left)
    assert {right_id for _, right_id, _ in matches} == {1}


def test_near_duplicate_matches_equal_brute_force(spark):
    rng = random.Random(8)
    left, right = (
        [
            (row_id, 0, f"Part {rng.randrange(30)}.{rng.randrange(300)}")
            for row_id in range(count)
        ]
        for count in (150, 500)
    )
    assert collect_fuzzy_matches(spark, left, right, 67) == brute_force_best_matches(
        left, right, 67
    )


def test_long_titles_are_compared_without_truncation(spark):
    rng = random.Random(3)
    prefix, suffix, other_suffix = (
        "".join(rng.choices("abcdefghijkl", k=3000)) for _ in range(3)
    )
    right = [(1, 0, prefix + other_suffix), (2, 0, prefix + suffix[:-100] + "!")]
    assert collect_fuzzy_matches(spark, [(1, 0, prefix + suffix)], right, 75) == [
        (1, 2, 200 * 5900 / 11_901)
    ]


def test_rejects_zero_min_score(spark):
    with pytest.raises(ValueError, match="min_score"):
        collect_fuzzy_matches(spark, [(1, 0, "a")], [(1, 0, "a")], 0)


def test_compares_only_small_fraction_of_pairs(spark, samples, caplog):
    names = pd.read_parquet(samples / "sf0.01" / "imdb_title_basics.parquet")[
        "primary_title"
    ]
    titles = [(row_id, 0, name) for row_id, name in enumerate(names.dropna().unique())]
    left, right = titles[::2], titles[1::2]
    with caplog.at_level("INFO", "nightreel"):
        collect_fuzzy_matches(spark, left, right, 80)
    (tested_pairs,) = (
        record.args[0]
        for record in caplog.records
        if record.name == "nightreel.operators.fuzzy"
    )
    assert 0 < tested_pairs < 0.1 * len(left) * len(right)


def get_search_pair_fractions(caplog):
    """Return the fractions of all pairs tested and scanned by the most recent search."""
    tested_pairs, total_pairs, scanned_pairs = caplog.records[-1].args
    return tested_pairs / total_pairs, scanned_pairs / total_pairs


def test_index_prunes_larger_fraction_of_pairs_as_input_grows(spark, samples, caplog):
    names = pd.read_parquet(samples / "sf0.1" / "imdb_title_basics.parquet")[
        "primary_title"
    ]
    titles = [
        (row_id, 0, name.lower()) for row_id, name in enumerate(names.dropna().unique())
    ]
    pair_fractions = []
    with caplog.at_level("INFO", "nightreel"):
        for count in 5_000, 10_000, 20_000:
            collect_fuzzy_matches(spark, titles[:count:2], titles[1:count:2], 75)
            pair_fractions.append(get_search_pair_fractions(caplog))
    for small, medium, large in zip(*pair_fractions):
        assert small > medium > large
    assert pair_fractions[-1][0] < 0.02


def test_cascade_skips_later_pass_for_high_scoring_matches(spark, caplog):
    right = [
        (row_id, 0, text)
        for row_id, text in enumerate(generate_spelling_variants(1, 2000))
    ]
    with caplog.at_level("INFO", "nightreel"):
        single_pass_matches, (_, single_pass_scan_fraction) = collect_fuzzy_matches(
            spark, right, right, 60
        ), get_search_pair_fractions(caplog)
        assert (
            collect_fuzzy_matches(spark, right, right, 60, cascade_pairs=0)
            == single_pass_matches
        )
    assert get_search_pair_fractions(caplog)[1] < single_pass_scan_fraction / 2


def test_applies_per_row_score_threshold(spark):
    rows = [(1, "abcdefghij", None), (2, "abcdefghij", 90.0), (3, "abcdefghij", 90.5)]
    rows += [(4, "abcdefghxx", 50.0), (5, "abcdefgxxx", 50.0), (6, "abcdefghiz", 100.0)]
    left_df = spark.createDataFrame(rows, "left_id int, title string, to_beat double")
    right_df = spark.createDataFrame([("abcdefghiz",)], "name string")
    joined_df = best_match_join(
        left_df, right_df, "title", "name", 75, ["name"], bar="to_beat"
    )
    scores_by_id = {
        row.left_id: row.score for row in joined_df.collect() if row.name or row.score
    }
    assert scores_by_id == {1: 90.0, 2: 90.0, 4: 80.0, 6: 100.0}
