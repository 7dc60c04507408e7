"""Synthetic input rows covering edge cases in the source catalogues."""

import json

from tests.support import (
    make_film,
    imdb_rating,
    make_imdb_title,
    make_listing,
    page,
    make_review,
)

LONG_TITLE = (
    "Night of the Day of the Dawn of the Son of the Bride of the Return of the Terror"
)


def _make_detail(
    fetch_no: int, film_id: int, body: object, http_status: int | None = 200
) -> dict:
    text = body if isinstance(body, str | None) else json.dumps(body)
    return {
        "fetch_no": fetch_no,
        "film_id": film_id,
        "http_status": http_status,
        "body": text,
    }


def _make_page_result(film_id: int | None, **fields: object) -> dict:
    return {
        "id": film_id,
        "title": f"Found {film_id}",
        "release_date": "2020-01-05",
        **fields,
    }


FILMS = [
    make_film(
        1,
        title="Twin",
        genre_ids="27| 53\t|53|027|999|",
        production_countries="US| NA |US|",
    ),
    make_film(1, title="A later copy that must lose", budget=1),
    make_film(
        2, title="Twin", original_language="ja", budget=20_000, revenue=2_020_000
    ),
    make_film(
        3, title="Twin", original_language="xx", budget=20_000, revenue=2_020_002
    ),
    make_film(
        4,
        title="NA",
        overview=' "quoted", \\ and\r\nbroken ',
        budget=1_000_000,
        revenue=2**40,
    ),
    make_film(
        5,
        title="  ",
        release_date="1999",
        budget=10_000_000,
        genre_ids="10770|27|18|35",
    ),
    make_film(
        6, title="Leap", release_date="2001-02-29", budget=50_000_000, genre_ids=None
    ),
    make_film(
        7,
        title="The Late One!",
        release_date="2002-10-31",
        budget=200_000,
        revenue=199_990,
    ),
    make_film(
        8,
        title="リング",
        original_language="ja",
        runtime=0.0,
        budget=200_000,
        revenue=200_010,
    ),
    make_film(9, status="released"),
    make_film(9, title="A clean copy of a film that is not"),
    make_film(10, title="", popularity=9.5),
    make_film(11, release_date="", vote_count=None),
    make_film(12, vote_count=9),
    make_film(13, vote_count=10, budget=10_000, popularity=1.5),
    make_film(
        14,
        budget=10_001,
        revenue=None,
        popularity=1.5,
        original_language=None,
        title="Evil Dead",
    ),
    make_film(15, status=None, budget=None, revenue=None),
    make_film(
        16,
        title="Crimson Harvest Moon",
        release_date="1980-05-01",
        genre_ids="27|18|35|53",
    ),
    make_film(
        17, title="Night Shift", release_date="1990-01-01", production_countries=""
    ),
]

TITLES = [
    make_imdb_title("tt01", "Twin"),
    make_imdb_title("tt02", "Twin", genres='Drama,\xa0"HORROR" ,sci-fi,Short,short'),
    make_imdb_title("tt03", "Twin", start_year=" 2001.9 "),
    make_imdb_title("tt04", "NA", runtime_minutes="5d"),
    make_imdb_title("tt05", "リング", original_title="Ringu", runtime_minutes="9e1"),
    make_imdb_title("tt06", "Evil Dead"),
    make_imdb_title("tt07", "abcde", start_year="1e12"),
    make_imdb_title("tt08", "wxyz", start_year=r"\N"),
    make_imdb_title("tt09", " \t"),
    make_imdb_title("tt10", None),
    make_imdb_title("tt11", LONG_TITLE),
    make_imdb_title("tt12", "Not Horror", genres='Horror film," Horror"'),
    make_imdb_title("tt13", r"\N", genres=r"\N"),
    make_imdb_title("tt14", "Ringu", start_year="2002", original_title="The Ring"),
    make_imdb_title("tt15", "Ring", start_year="2003"),
    make_imdb_title("tt16", "Ring", start_year="2005"),
]

RATINGS = [
    imdb_rating("tt01"),
    imdb_rating("tt02", num_votes="26"),
    imdb_rating("tt03", "Evil Dead", num_votes="25"),
    imdb_rating("tt04", average_rating="inf", num_votes="1,204"),
    imdb_rating("tt05", num_votes="99.9"),
    imdb_rating("tt12", "abcdx"),
    imdb_rating("tt91", "Dead  Evil", average_rating="9"),
    imdb_rating("tt90", "Dead Evil"),
    imdb_rating("tt92", "wxya"),
    imdb_rating("tt93", LONG_TITLE.replace("Bride", "Groom")),
    imdb_rating("tt94", " "),
    imdb_rating("tt95", "null"),
]

LISTINGS = [
    make_listing("twin", "Twin", distributor="Big Pictures", box_office="$31.4M"),
    make_listing(
        "twin_2001", "Twin", release_date_theaters="10/1/2001", tomato_meter="1"
    ),
    make_listing(
        "twin", "Twin", release_date_theaters="2005-01-01T10:00:00", box_office="1.#IND"
    ),
    make_listing(
        None,
        "リング",
        audience_score="95",
        release_date_theaters=" OCTOBER 2, 2001\xa0",
    ),
    make_listing(
        "evil-dead", "Evil Dead", audience_score="70", distributor="big pictures"
    ),
    make_listing(
        "late", "The Late One!", release_date_theaters="2003-06-27", tomato_meter="85%"
    ),
    make_listing("early", "The Late One!", release_date_theaters="2001-06-27"),
    make_listing("leap", "Leap", release_date_theaters="Feb 29, 2001"),
    make_listing("leap-2", "Leap", release_date_theaters=None),
    make_listing("untitled", "N/A", release_date_theaters="soon"),
    make_listing("untitled-2", None, release_date_theaters=""),
    make_listing(
        "crimson-a", "Moon Crimson Harvest", release_date_theaters="1981-01-01"
    ),
    make_listing(
        "crimson-b", "Harvest Moon Crimson", release_date_theaters="1980-01-01"
    ),
    make_listing("night_shift", "Graveyard Hours", release_date_theaters="1990-05-05"),
    make_listing("comedy", "Not Horror", genre="Mystery & thriller, Comedy"),
    make_listing("comedy", "Not Horror", genre=None),
]

REVIEWS = [
    make_review("twin", "1", review_text="Copied."),
    make_review("twin", "1", review_text="Copied."),
    make_review("twin", "1", review_state="rotten", original_score="1/16"),
    make_review(
        "twin",
        "2",
        critic_name="Second Critic",
        is_top_critic=" TRUE ",
        review_text="Copied.",
    ),
    make_review("twin", None, is_top_critic="yes", creation_date="2021-03-14 02:30:00"),
    make_review("twin", "NA", original_score="3 out of 5", creation_date="2021-02-30"),
    make_review("evil-dead", "3", original_score="\tB-", review_text=" \xa0"),
    make_review(
        "evil-dead", "4", is_top_critic="true", critic_name="Third", review_text=" \xa0"
    ),
    make_review(
        "twin_2001", "5", original_score="3/0", review_state="Fresh", critic_name=None
    ),
    make_review("comedy", "6", original_score="6/5"),
    make_review("nowhere", "7", original_score="101"),
    make_review(None, "8", original_score="n/a"),
    make_review("", "9", original_score=None),
]

PAGES = [
    page(
        1,
        "broad",
        [
            _make_page_result(20, vote_count=1),
            _make_page_result(21, genre_ids=[]),
            _make_page_result(21, title="Second"),
        ],
    ),
    page(
        2,
        "year",
        [
            _make_page_result(20, vote_count=2),
            _make_page_result(None),
            _make_page_result(1, vote_count=77),
        ],
        total=3,
    ),
    page(
        3,
        "year",
        [
            _make_page_result(20, vote_count=3),
            _make_page_result(20, vote_count=40, genre_ids=[27, 10770, 53]),
        ],
    ),
    page(
        4,
        "year",
        [
            _make_page_result(2),
            _make_page_result(22, title="", overview='say "no",\nplease'),
        ],
        year=1999,
    ),
    page(5, "year", [], year=1950),
    {**page(6, "year", []), "body": '{"results":[{"id":23},{"id":2'},
    {**page(7, "year", []), "body": '{"results":[{"id":24}]}<html>'},
    {**page(8, "broad", []), "body": '[{"results":[{"id":25}]}]'},
    {**page(9, "broad", []), "body": '{"success":false,"total_results":999}'},
    {**page(10, "broad", []), "body": None},
]

DETAILS = [
    _make_detail(1, 20, {"budget": 1}, http_status=500),
    _make_detail(2, 20, '{"budget": 2, "status": "Rel'),
    _make_detail(
        3,
        20,
        {
            "budget": 30_000,
            "revenue": 90_000,
            "status": "Released",
            "production_companies": [
                {"name": "Café"},
                {"name": None},
                None,
                {"name": ""},
            ],
            "spoken_languages": [
                {"iso_639_1": "en"},
                {"iso_639_1": ""},
                {"iso_639_1": "en"},
            ],
        },
    ),
    _make_detail(4, 20, {"budget": 4}),
    _make_detail(5, 21, {}),
    _make_detail(6, 22, None, http_status=None),
    _make_detail(7, 15, {"status": "Released", "runtime": 80}),
    _make_detail(8, 2, {"status": "Rumored"}),
    _make_detail(9, 99, "null"),
]

EVENTS = [
    {"event_id": 1, "event_name": "Ongoing", "start_year": 2002},
    {"event_id": 2, "event_name": "Backwards", "start_year": 2001, "end_year": 1990},
    {"event_id": 3, "event_name": "No start", "end_year": 2005},
    {"event_id": 4, "event_name": "Before film", "start_year": -500, "end_year": -400},
    {"event_id": 5, "event_name": "Turn", "start_year": 1999, "end_year": 2001},
    {"event_id": 6, "event_name": "Far future", "start_year": 20_000},
]

TABLES = {
    "tmdb_films": FILMS,
    "tmdb_pages": PAGES,
    "tmdb_details": DETAILS,
    "imdb_title_basics": TITLES,
    "imdb_title_ratings": RATINGS,
    "rt_movie_listings": LISTINGS,
    "rt_critic_reviews": REVIEWS,
    "distributor_tiers": [{"distributor": "Big Pictures", "tier": "major"}],
    "cultural_timeline": EVENTS,
}
