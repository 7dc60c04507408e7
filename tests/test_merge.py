"""Tests for exactly-once merging of delivered files and full dump conversion, on synthetic data."""

from datetime import datetime

import pytest

from nightreel import Study, cli
from nightreel.jobs import refresh
from nightreel.jobs.deliveries import convert_dump_files
from nightreel.queries.catalogues import warehouse_delivery_merge
from nightreel.sources.ledger import BatchLedger
from nightreel.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    read_csv_export,
    make_film,
    imdb_rating,
    make_imdb_title,
    make_listing,
    make_review,
    collect_rows,
    write_inputs,
    write_table,
)
from tests.test_deliveries import make_film_csv

TITLES_HEADER = "tconst,primaryTitle,startYear,genres\n"
RATINGS = b"tconst,averageRating,numVotes\ntt3,1,1\ntt3,6.5,100\ntt9,6.5,100\n"
REVIEWS = b"id,creationDate,isTopCritic,originalScore\none,,True,B\none,,True,B\nunlisted,,,\n"
DELIVERED_REVIEW = {"id": "one", "is_top_critic": "True", "original_score": "B"}

TABLES = {
    "tmdb_films": [make_film(1)],
    "imdb_title_basics": [
        make_imdb_title("tt1", "Film 1"),
        make_imdb_title("tt2", "Hollow Lane"),
    ],
    "imdb_title_ratings": [imdb_rating("tt1"), imdb_rating("tt9", "Hollow Lanes")],
    "rt_movie_listings": [make_listing("one", "Film 1")],
    "rt_critic_reviews": [make_review("one", "1")],
}
FILES = [
    ("z.csv", "tmdb_films", make_film_csv(make_film(1, title="Late"), make_film(2))),
    (
        "y.csv",
        "imdb_basics",
        f"{TITLES_HEADER}tt3,Early,2001,Horror\ntt1,Film 1,2001,Drama\n".encode(),
    ),
    ("x.csv", "rt_reviews", REVIEWS),
    ("w.csv", "tmdb_films", make_film_csv(make_film(3), make_film(4, budget="much"))),
    ("v.csv", "tmdb_films", make_film_csv(make_film(2, title="Later"))),
    (
        "u.csv",
        "imdb_basics",
        f"{TITLES_HEADER}tt3,Film 2,2001,Horror\n\\N,None,2001,Horror\n".encode(),
    ),
    ("t.csv", "imdb_ratings", RATINGS),
    ("s.csv", "rt_reviews", REVIEWS),
    ("r.csv", "rt_reviews", b""),
]
MERGED_TABLES = TABLES | {
    "tmdb_films": [make_film(1), make_film(2)],
    "imdb_title_basics": [
        make_imdb_title("tt1", "Film 1", genres="Drama"),
        make_imdb_title("tt2", "Hollow Lane"),
        make_imdb_title("tt3", "Film 2"),
    ],
    "imdb_title_ratings": [imdb_rating("tt1"), imdb_rating("tt3"), imdb_rating("tt9")],
    "rt_critic_reviews": [make_review("one", "1"), *[DELIVERED_REVIEW] * 4],
}


def test_resumed_delivery_merge_matches_full_refresh(
    spark, tmp_path, warehouse, monkeypatch
):
    folder = write_inputs(tmp_path / "inputs", **TABLES)
    original_append = Warehouse.append

    def run_merge(file_count: int) -> dict:
        rows = [
            {
                "file_name": name,
                "feed": feed,
                "file_bytes": content,
                "landed_at": datetime(2026, 1, day),
            }
            for day, (name, feed, content) in enumerate(FILES[:file_count], 1)
        ]
        write_table(tmp_path / "inputs" / "landed_files.parquet", "landed_files", rows)
        counts = collect_rows(warehouse_delivery_merge(spark, folder, warehouse.root))
        return {name: (before, after) for name, before, after in counts}

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    assert run_merge(4)["rt_reviews"] == (1, 3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", append_then_fail)
        run_merge(len(FILES))
    counts = run_merge(len(FILES))
    assert run_merge(len(FILES)) == counts
    assert (counts["rt_reviews"], counts["imdb_ratings"], len(counts)) == (
        (1, 5),
        (2, 1),
        14,
    )
    assert {
        row["file_name"]: row["reason"]
        for row in read_csv_export(warehouse, "deliveries_refused")
    } == {
        "w.csv": "record 2: malformed budget",
        "r.csv": "empty or broken",
    }

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    refresh.full_refresh(
        Study(spark, write_inputs(tmp_path / "enlarged", **MERGED_TABLES)), rebuilt
    )
    for name in refresh.OUTPUTS:
        assert_same_rows(
            collect_rows(warehouse.table(name)), collect_rows(rebuilt.table(name))
        )


def test_staged_records_are_visible_only_after_commit(spark, warehouse):
    BatchLedger(warehouse).stage({"imdb_ratings": spark.range(5)})
    reopened_ledger = BatchLedger(warehouse)
    assert reopened_ledger.batches == []

    reopened_ledger.stage({"imdb_ratings": spark.range(7, 8)})
    reopened_ledger.commit(spark.sql("SELECT 'a.csv' AS file_name"))
    assert BatchLedger(warehouse).batches == reopened_ledger.batches == ["00000000"]
    assert collect_rows(BatchLedger(warehouse).table("imdb_ratings")) == [(7,)]


def test_dump_conversion_preserves_header_and_text(
    spark, tmp_path, warehouse, monkeypatch
):
    basics_path = tmp_path / "title.basics.tsv"
    ratings_path = tmp_path / "title.ratings.tsv"
    basics_path.write_bytes(
        b'primaryTitle\ttconst\tnote\r\n" a,""b""\r\n\\"\ttt1\t\\N\nNA\ttt2\tx\r\n'
    )
    converted_df = convert_dump_files(str(basics_path), str(ratings_path), warehouse)
    assert sorted(
        collect_rows(converted_df.select("feed", "tconst", "primary_title", "genres"))
    ) == [
        ("imdb_basics", "tt1", ' a,"b"\r\n\\', None),
        ("imdb_basics", "tt2", None, None),
    ]
    assert [
        row["reason"] for row in read_csv_export(warehouse, "imdb_dumps_unreadable")
    ] == ["missing"]

    ratings_path.write_bytes(b"")
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert (
        cli.main(["convert", str(basics_path), str(ratings_path), warehouse.root]) == 0
    )
    assert [
        row["reason"] for row in read_csv_export(warehouse, "imdb_dumps_unreadable")
    ] == ["empty"]
    assert sorted(
        row["note"] for row in read_csv_export(warehouse, "imdb_basics_converted")
    ) == ["\\N", "x"]
