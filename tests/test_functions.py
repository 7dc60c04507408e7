"""Tests for column expressions on edge cases that a plain cast or trim would mishandle."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, isnotnull, lit, rlike

from nightreel.functions import dates, finance, numbers, scores, statistics, text
from nightreel.functions.genres import GenreBook, serialised_genres
from nightreel.functions.json_bodies import complete_object
from nightreel.rules import Rules
from nightreel.schemas import INT, build_page_body_schema, record
from tests.support import evaluate_column_function, collect_rows

GENRES = GenreBook()

CASES = {
    "title_key": (
        text.title_key,
        {
            "The Thing": "thing",
            "Attack the Block": "attack the block",
            "The": "the",
            "The !": "the",
            "The A Team": "a team",
            "An Omen": "an omen",
            "Saw, The": "saw the",
            "\xa0She-Wolf:\t Part 2\n": "she-wolf part 2",
            "Häxan": "hxan",
            "リング": "",
            None: "",
        },
    ),
    "slug_key": (text.slug_key, {"It_2017": "It 2017", "_a--b_": "a  b", None: ""}),
    "sorted_words": (text.sorted_words, {" b\xa0B  a ": "B a b", " ": "", None: None}),
    "pipe_list": (
        text.pipe_list,
        {"US| NA ||US": ["US", "NA", "US"], "": [], None: []},
    ),
    "flag": (
        text.flag,
        {" TRUE\t": True, "False": False, "1": None, "yes": None, None: None},
    ),
    "number": (
        numbers.number,
        {
            "\xa07.5 ": 7.5,
            "-.5e1": -5.0,
            "3.": 3.0,
            **dict.fromkeys(
                ["5d", "inf", "nan", "0x10", "1,204", "85%", "1e999", "٣", ".", None]
            ),
        },
    ),
    "whole_int": (
        lambda column: numbers.parse_integer_or_zero(column, "int"),
        {"12": 12, "7.9": 7, "-7.9": -7, "2e3": 2000, "2147483648": 0, "x": 0, None: 0},
    ),
    "whole_bigint": (
        lambda column: numbers.parse_integer_or_zero(column, "bigint"),
        {"9007199254740993": 9007199254740993, "9223372036854775808": 0, "1e30": 0},
    ),
    "money": (
        numbers.digits_as_number,
        {
            "$12,345,678": 12345678.0,
            "$31.4M": 31.4,
            "-$5": 5.0,
            "1.2.3": None,
            "unknown": None,
        },
    ),
    "score": (
        scores.normalized_score,
        {
            "A+": 100.0,
            " B-\xa0": 82.0,
            "F": 30.0,
            "3.5/5": 70.0,
            " 7 / 10 ": 70.0,
            "2/3": 66.7,
            "1/16": 6.2,
            "3/16": 18.8,
            "2.45/100": 2.4,
            "0.15/100": 0.2,
            "6/5": 120.0,
            "-1/4": -25.0,
            "85": 85.0,
            "7.5": 7.5,
            "3 out of 5": 35.0,
            "-5": 5.0,
            **dict.fromkeys(
                ["b+", "3/0", "1/2/3", "3/5 stars", "3/5d", "/5", "101", "½", None]
            ),
        },
    ),
    "score_form": (
        scores.score_form,
        {"B": "grade", "1/x": "fraction", "b": "plain", None: None},
    ),
    "iso_day": (
        dates.iso_day,
        {
            "2000-02-29": date(2000, 2, 29),
            **dict.fromkeys(
                ["1900-02-29", "1999", "1999-1-1", "1999-01-01\n", "0000-01-01", None]
            ),
        },
    ),
    "source_timestamp": (
        dates.source_timestamp,
        {
            "2003-06-07": datetime(2003, 6, 7),
            "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
            "\xa0jun 7, 2003 ": datetime(2003, 6, 7),
            "SEPTEMBER 30, 2003": datetime(2003, 9, 30),
            "06/7/2003": datetime(2003, 6, 7),
            **dict.fromkeys(
                ["2003", "2003-06", "Feb 30, 2003", "13/1/2003", "2003-06-07 25:00:00"]
            ),
        },
    ),
    "decade": (
        dates.decade_label,
        {"1999-12-31": "1990s", "2000": "2000s", None: None},
    ),
    "budget_tier": (
        lambda column: finance.budget_tier(col(column).cast("bigint")),
        {
            "999999": "micro",
            "1000000": "low",
            "10000000": "mid",
            "50000000": "wide",
            None: None,
        },
    ),
    "genre_labels": (
        lambda column: GENRES.from_labels(column)["id"],
        {
            'HORROR, "sci-fi"': [27, 878],
            "Drama,Short": [18],
            "Horror,Horror": [27, 27],
            **dict.fromkeys(["Science Fiction", '" Horror"', "TV Movie", None], []),
        },
    ),
    "genre_codes": (
        lambda column: GENRES.from_codes(column)["id"],
        {
            "10770|14|27": [14, 27],
            "27| 53|999": [27, 53],
            "27|27": [27, 27],
            "027": [],
            None: [],
        },
    ),
    "serialised_genres": (
        lambda column: serialised_genres(GENRES.from_labels(column)),
        {
            "War,Sci-Fi": "[{'id': 10752, 'name': 'War'}, {'id': 878, 'name': 'Science Fiction'}]",
            None: "[]",
        },
    ),
    "another_target": (
        GenreBook(rules=Rules(target_genre="878")).lists_target,
        {
            "Horror": False,
            'Drama, "SCI-FI"\n': True,
            "Sci-Fi Horror": False,
            None: False,
        },
    ),
    # The malformed JSON bodies below are intentional.
    "complete_object": (
        lambda column: isnotnull(complete_object(column, record(a=INT))),
        {
            **dict.fromkeys(
                ['{"a": 1}', '{"a": "text"}', " {}\n", '{"b": [{"a": "}"}]}'], True
            ),
            **dict.fromkeys(
                ['{"a": 1', '{"a": 1}}', "{}{}", "{},{}", "{}]", '{"b": [{}'], False
            ),
            **dict.fromkeys(
                ["{'a': 1}", '[{"a": 1}]', "null", "7", '""', "<html>", "", None], False
            ),
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, configure, name, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    function, expected = CASES[name]
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, expected)))
        == expected
    )


def test_whitespace_list_matches_regex_class(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    matches = evaluate_column_function(
        spark, lambda column: rlike(column, lit(text.SPACE)), characters
    )
    assert (
        "".join(c for c, is_space in zip(characters, matches) if is_space)
        == text.WHITE_SPACE
    )


def test_truncated_or_corrupted_json_parses_only_if_valid_object(spark):
    results = [
        {"id": 1, "title": 'a"]}', "genre_ids": [27, 53], "x": {"y": [True]}},
        None,
        {"id": 2},
    ]
    body = json.dumps({"page": 1, "results": results, "total_results": 2})
    mutated_bodies = [
        body[:offset] + inserted_char + suffix
        for offset in range(len(body) + 1)
        for inserted_char in ("", *'"{}[],:x')
        for suffix in ("", body[offset:], body[offset + 1 :])
    ]

    def is_json_object(candidate: str) -> bool:
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    schema = build_page_body_schema(["id", "title", "genre_ids"])
    parsed_flags = evaluate_column_function(
        spark, lambda column: isnotnull(complete_object(column, schema)), mutated_bodies
    )
    assert [
        body
        for body, is_parsed in zip(mutated_bodies, parsed_flags)
        if is_parsed != is_json_object(body)
    ] == []


def test_roi_rounds_half_away_from_zero(spark):
    budget = 20_000
    revenues_df = spark.range(10_001, 60_000, 2)
    for revenue, roi in collect_rows(
        revenues_df.select("id", finance.roi(lit(budget), col("id")))
    ):
        profit = revenue - budget
        assert roi == (profit + (1 if profit > 0 else -1)) // 2 / 100


def test_roi_is_null_for_zero_budget(spark):
    assert collect_rows(spark.range(1).select(finance.roi(col("id"), lit(5)))) == [
        (None,)
    ]


@pytest.mark.parametrize(
    ("t_value", "degrees", "p_value"),
    [
        (2.015, 5, 0.05),
        (2.228, 10, 0.025),
        (2.326, 1e6, 0.01),
        (0, 8, 0.5),
        (-1.697, 30, 0.95),
    ],
)
def test_p_values_match_t_table(spark, t_value, degrees, p_value):
    p_value_col = statistics.upper_tail_p_value(
        lit(float(t_value)), lit(float(degrees))
    )
    assert spark.range(1).select(p_value_col).first()[0] == pytest.approx(
        p_value, abs=0.001
    )
