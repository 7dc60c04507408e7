"""Edge-case tests on a synthetic dataset small enough to verify by hand."""

from datetime import datetime

import pytest

from nightreel import Rules, Study
from nightreel.functions.dates import FALLBACK_FORMATS, source_timestamp
from nightreel.plans import reception
from tests.support import (
    evaluate_column_function,
    make_film,
    imdb_rating,
    make_imdb_title,
    make_listing,
    page,
    make_review,
    collect_rows,
    write_inputs,
)


def make_film_with_financials(
    film_id, title, release_date, budget, revenue, genre_ids, **fields
):
    financials = {"budget": budget, "revenue": revenue}
    return make_film(
        film_id,
        title=title,
        release_date=release_date,
        genre_ids=genre_ids,
        **financials,
        **fields,
    )


def make_dated_listing(slug, title, release_date, **fields):
    return make_listing(slug, title, release_date_theaters=release_date, **fields)


def make_scored_review(slug, review_id, is_top_critic, score, **fields):
    return make_review(
        slug,
        str(review_id),
        is_top_critic=is_top_critic,
        original_score=score,
        **fields,
    )


def answer(fetch_no, film_id, body, status=200):
    return {
        "fetch_no": fetch_no,
        "film_id": film_id,
        "http_status": status,
        "body": body,
    }


# The first four films qualify for financial analysis, with ROIs of 1,000%, 20,000%, -50% and 302%.
FILMS = [
    make_film_with_financials(
        1,
        "Alpha",
        "1999-10-31",
        100_000,
        1_100_000,
        "27|18|18",
        popularity=5,
        vote_count=10,
    )
    | {"production_countries": "US| US |NA"},
    make_film_with_financials(
        2,
        "Beta",
        "2001-10-12",
        20_000,
        4_020_000,
        "27|53",
        popularity=5,
        vote_average=8,
    )
    | {"production_countries": "KR", "original_language": "ko", "runtime": 0},
    make_film_with_financials(
        3, "Gamma", "2001-02-30", 500_000, 250_000, "27| 10770 ", original_language="xx"
    ),
    make_film_with_financials(
        4, "Delta", "2010-03-01", 1_000_000, 4_020_000, "27|53", popularity=9
    ),
    make_film_with_financials(5, "The Thing!", "2001-10-12", 5_000, None, None),
    make_film_with_financials(6, "night shift", "2001-10-12", 20_000, 10_000, "27"),
    make_film_with_financials(7, "Omega", "2001-10-12", 10_000, 1_000_000, "27"),
    make_film(1),
    make_film(8, status="released"),
    make_film(9, release_date=""),
    make_film(10, title=None),
    make_film(11, vote_count=9),
]
# Only Alpha (matched twice) and Beta have the scores and votes required by the reception analyses.
TABLES = {
    "tmdb_films": FILMS,
    "imdb_title_basics": [
        make_imdb_title("tt1", "Alpha", start_year="1999"),
        make_imdb_title("tt2", "Alpha", start_year="1999"),
        make_imdb_title("tt3", "Beta", genres=' "sci-fi",HORROR,Noir,noir'),
        make_imdb_title("tt4", "Delta", start_year="2010"),
        make_imdb_title("tt5", "abcde"),
        make_imdb_title("tt6", "wxyz"),
        make_imdb_title("tt7", "NA", genres="Noir"),
        make_imdb_title("tt8", None),
    ],
    "imdb_title_ratings": [
        *map(imdb_rating, ["tt1", "tt2", "tt3"]),
        imdb_rating("tt4", num_votes="25"),
        imdb_rating("tt7", "wxya"),
        imdb_rating("tt90", "abcdx"),
    ],
    "rt_movie_listings": [
        make_dated_listing(
            "alpha", "Alpha", "10/31/1999", tomato_meter="80", distributor="Big"
        ),
        make_dated_listing("alpha-2", "Alpha", "1999-12-01"),
        make_listing(
            "beta", "Beta", tomato_meter="40", audience_score="70", distributor="Small"
        ),
        make_dated_listing("delta", "Delta", " MARCH 1, 2010 ", distributor="big"),
        make_listing("thing", "thing"),
        make_listing("night_shift", "Nuit"),
        make_dated_listing("omega-2002", "Omega", "2002-01-01"),
        make_dated_listing("omega-2000", "Omega", "2000-01-01"),
        make_dated_listing("lost", "Lost", "31/10/2014"),
        make_dated_listing("lost-2", "Lost", "N/A"),
        make_listing("comedy", "Fun", genre="Comedy"),
    ],
    "rt_critic_reviews": [
        make_scored_review(
            "alpha", 1, " TRUE ", "A+", review_text="Same", creation_date="6/7/2003"
        ),
        *[make_scored_review("alpha", 2, "False", "4/5", review_text="Twice")] * 2,
        make_scored_review(
            "beta", 3, "True", "6/5", review_text="Same", critic_name="Second Critic"
        )
        | {"creation_date": "2/30/2003"},
        make_scored_review("beta", 4, "false", "3 out of 5"),
        make_scored_review("beta", 5, "yes", "b", review_text="Same", critic_name="NA")
        | {"creation_date": "2002-01-01T10:00:00"},
        make_scored_review("alpha-2", 6, None, "3/0"),
        *(make_review(slug, None) for slug in ["comedy", "Alpha", "null", None]),
    ],
    "tmdb_details": [
        answer(1, 1, '{"budget": 1}', status=500),
        answer(2, 1, '{"budget": 2'),
        answer(4, 1, '{"budget": 4}'),
        answer(
            3,
            1,
            '{"runtime": 90, "spoken_languages": [{"iso_639_1": ""}, {"iso_639_1": "en"}]}',
        ),
        answer(
            5,
            2,
            r'{"production_companies": [{"name": "é"}, {}, {"name": "é"}], "budget": 5}',
        ),
        answer(6, 3, "[]"),
    ],
    "tmdb_pages": [
        page(1, "year", [{"id": 1}, {"id": 50}, {"title": "No id"}], total=3),
        page(2, "year", [{"id": 50}], total=4),
        page(3, "broad", []) | {"body": '{"total_results": 9}'},
    ],
    "distributor_tiers": [
        {"distributor": "Big", "tier": "major"},
        {"distributor": "Small", "tier": "independent"},
    ],
    "cultural_timeline": [
        {"event_id": 1, "event_name": "Lasting", "start_year": 2009},
        {
            "event_id": 2,
            "event_name": "Backwards",
            "start_year": 1995,
            "end_year": 1994,
        },
        {"event_id": 3, "event_name": "Undated", "end_year": 1999},
    ],
}

ROI_COLUMNS = "films avg_roi adjusted_films adjusted_avg_roi"
ALPHA = (1, 1000.0, 1, 1000.0)
BETA = (1, 20_000.0, 0, None)
GAMMA = (1, -50.0, 1, -50.0)
DELTA = (1, 302.0, 1, 302.0)
SCORE_COLUMNS = "films avg_tomatometer avg_audience avg_delta"
ALPHA_SCORES = (2, 80.0, 60.0, 20.0)
BETA_SCORES = (1, 40.0, 70.0, -30.0)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("by_hand"), parts=3, **TABLES)


def test_cleaning_uses_configured_date_formats(spark, folder):
    movies_df = Study(spark, folder, Rules(date_formats=("d/M/yyyy",))).rt_movies
    release_years_df = movies_df.filter("title = 'Lost'").select(
        "rt_id", "release_date_year"
    )
    assert sorted(collect_rows(release_years_df)) == [("lost", 2014), ("lost-2", 0)]


def test_fallback_date_formats_require_full_match_and_valid_date(spark):
    expected = {
        **dict.fromkeys(
            ["31/5/2014", "2014/05/31", " 31 mAY 2014\t"], datetime(2014, 5, 31)
        ),
        **dict.fromkeys(
            ["october 2014", "Oct 2014", "01 October 2014"], datetime(2014, 10, 1)
        ),
        "2014": datetime(2014, 1, 1),
        **dict.fromkeys(
            ["31/11/2014", "Sept 2014", "31/10/14", "20145", "0000", "2014 x"]
        ),
    }
    actual = evaluate_column_function(
        spark, lambda column: source_timestamp(column, FALLBACK_FORMATS), expected
    )
    assert actual == list(expected.values())
    with pytest.raises(ValueError, match="may use only"):
        source_timestamp("text", ["HH:mm"])


def test_statistics_are_null_for_zero_variance_across_partitions(partitioned):
    films_df = partitioned.range(97, numPartitions=4).selectExpr(
        "id",
        "string(id) AS rt_id",
        "IF(id % 2 = 0, 'en', 'ko') AS original_language",
        "IF(id % 2 = 0, 15.1D, 29D) AS critic_audience_delta",
        "'2001-01-01' AS release_date",
        "20000 + id AS budget",
        "50000 + 977 * id AS revenue",
    )
    reviews_df = films_df.selectExpr(
        "rt_id",
        "stack(2, true, 83.3D, false, 70.1D) AS (is_top_critic, normalized_score)",
    )
    assert reception.run_language_t_test(films_df).first()[-2:] == (None, None)
    assert reception.run_top_critic_paired_test(films_df, reviews_df).first()[-2:] == (
        0,
        None,
    )
    correlations_df = reception.compute_finance_correlation(
        films_df.filter("original_language = 'en'")
    )
    assert collect_rows(correlations_df.select("r", "t_value")) == [(None, None)] * 8
