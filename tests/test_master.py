"""Tests for the master catalogue and release crowding queries against hand-computed results."""

from nightreel.queries.finance import release_crowding_effect
from nightreel.queries.linkage import film_master_catalogue
from nightreel.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    read_csv_export,
    make_film,
    imdb_rating,
    make_imdb_title,
    make_listing,
    collect_rows,
    write_inputs,
)


def test_selects_one_primary_record_per_catalogue_and_coalesces_values(
    spark, tmp_path, warehouse
):
    folder = write_inputs(
        tmp_path,
        tmdb_films=[
            make_film(1, title="Twin", vote_count=None, runtime=80.0),
            make_film(10, title="TWIN", vote_count=3),
            make_film(9, title="The Twin", vote_count=3, runtime=0.0, budget=0),
        ],
        imdb_title_basics=[
            make_imdb_title("tt1", "Twin", runtime_minutes="70"),
            make_imdb_title("tt2", "Twin!", runtime_minutes="91"),
            make_imdb_title("tt3", "Lonely", start_year=r"\N"),
        ],
        imdb_title_ratings=[imdb_rating("tt2", num_votes="0")],
        rt_movie_listings=[
            make_listing("twin", "Twin", director="A", runtime_minutes="60"),
            make_listing("twin_2", "Twin", director="B"),
        ],
    )
    Warehouse(spark, warehouse.root).save("film_crosswalk", spark.range(3))
    merged_film = (
        "The Twin",
        2001,
        91.0,
        9,
        None,
        1_000_000,
        "tt2",
        6.5,
        0,
        "twin",
        70.0,
        60.0,
        "A",
        None,
    )
    unmatched_film = "Lonely", *[None] * 5, "tt3", *[None] * 7
    assert_same_rows(
        collect_rows(film_master_catalogue(spark, folder, warehouse.root)),
        [("imdb:tt1", 7, *merged_film, True), ("imdb:tt3", 1, *unmatched_film, False)],
    )
    crosswalk = dict(
        collect_rows(
            warehouse.table("film_crosswalk").select("record_id", "cluster_id")
        )
    )
    assert (len(crosswalk), crosswalk["rt:2"]) == (8, "imdb:tt1")
    ambiguous_ids = {
        row["record_id"] for row in read_csv_export(warehouse, "ambiguous_films")
    }
    assert ambiguous_ids == crosswalk.keys() - {"imdb:tt3"}


def test_competing_release_window_spans_year_boundary_and_is_inclusive(spark, tmp_path):
    dates = ["2000-12-25", "2001-01-08", "2001-01-23", "2001", "2001-02-30"]
    films = [
        make_film(film_id, release_date=date) for film_id, date in enumerate(dates)
    ]
    films += [
        make_film(8, release_date=dates[0], budget=0),
        make_film(9, release_date=dates[2], vote_count=0),
    ]
    assert_same_rows(
        collect_rows(
            release_crowding_effect(spark, write_inputs(tmp_path, tmdb_films=films))
        ),
        [
            ("micro", True, 2, 2.0, 1e6, 100.0, 2, 100.0),
            ("micro", False, 1, 0.0, 1e6, 100.0, 1, 100.0),
        ],
    )
