"""Tests for ingesting delivered files. Files defined here are synthetic, many deliberately corrupt."""

import gzip
import io
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from nightreel.queries import deliveries
from nightreel.schemas import FILM
from tests.support import assert_same_rows, read_csv_export, collect_rows, write_inputs

BASICS_HEADER = "tconst\tprimaryTitle\tstartYear\tgenres\n"
REVIEWS_HEADER = (
    "isTopCritic,id,creationDate,originalScore,publicatioName,reviewText,extra\r\n"
)


def make_film_csv(*records: dict) -> bytes:
    lines = [
        ",".join(str(record.get(name, "")) for name in FILM.names) for record in records
    ]
    return "\n".join([",".join(FILM.names), *lines]).encode()


def get_rejection_reasons(warehouse, feed: str) -> dict[str, str]:
    return {
        row["file_name"]: row["reason"]
        for row in read_csv_export(warehouse, f"{feed}_refused")
    }


FILES = {
    "imdb_basics": {
        "plain.tsv": f'{BASICS_HEADER}tt1\t Café, "x" \t1999.9\t\\N\n\ntt2\t"NA"\n'.encode(),
        "latin.tsv.gz": gzip.compress(
            f"{BASICS_HEADER}tt3\tCafé\tx\t".encode() + b"\xe9\tsurplus"
        ),
        "cut.tsv.gz": gzip.compress(BASICS_HEADER.encode() + b"\xe9" * 5000)[:-6],
        "not-gzip.tsv.gz": BASICS_HEADER.encode(),
        "empty.tsv": b"",
        "header-only.csv": BASICS_HEADER.replace("\t", ",").encode(),
        "partial.tsv": b"primaryTitle\ttconst\nBackwards\ttt4\n",
    },
    "imdb_ratings": {
        "ratings.tsv": b"tconst\taverageRating\tnumVotes\ntt1\t7.5\t1,204\n"
    },
    "rt_reviews": {
        "reviews.csv": (
            f'{REVIEWS_HEADER}TRUE,m,"Jun 7, 2003",B-,Daily," a ""b""\r\nc\\",x\r\n'
            f',n,,,,{"y" * 200_000}\r\n'
        ).encode()
    },
    "tmdb_films": {
        "good.csv": make_film_csv(
            {"id": " 1 ", "title": "NA", "runtime": "9e1"}, {"id": 1}, {"id": "+2"}
        ),
        "fraction.csv": make_film_csv({"id": 3}, {"id": 3, "budget": "1.5"}),
        "huge.csv": make_film_csv({"id": 2**63}),
        "blank-number.csv": make_film_csv({"id": 4, "popularity": " "}),
        "no-id.csv": make_film_csv({"id": 5}, {"title": "x"}),
        "latin.csv": make_film_csv({"id": 6, "title": "?"}).replace(b"?", b"\xe9"),
        "latin-header.csv": make_film_csv() + b",\xe9",
        "narrow.csv": make_film_csv({"id": 7}).replace(b"status", b"state"),
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        {"file_name": name, "feed": feed, "file_bytes": content}
        for feed, files in FILES.items()
        for name, content in files.items()
    ]
    return write_inputs(tmp_path_factory.mktemp("landed"), landed_files=rows)


def test_validation_reports_status_per_file(spark, folder):
    validation_df = deliveries.landed_file_validation(spark, folder).where(
        "feed <> 'tmdb_films'"
    )
    assert_same_rows(
        collect_rows(validation_df.drop("feed")),
        [
            ("plain.tsv", "ok", "utf-8", 2, ""),
            ("latin.tsv.gz", "ok", "latin-1", 1, ""),
            ("cut.tsv.gz", "unreadable", None, None, None),
            ("not-gzip.tsv.gz", "unreadable", None, None, None),
            ("empty.tsv", "unreadable", None, None, None),
            ("header-only.csv", "ok", "utf-8", 0, ""),
            ("partial.tsv", "missing_columns", "utf-8", 1, "genres,startYear"),
            ("ratings.tsv", "ok", "utf-8", 1, ""),
            ("reviews.csv", "ok", "utf-8", 2, ""),
        ],
    )


def test_basics_scan_casts_columns_and_reports_rejected_files(spark, folder, warehouse):
    assert_same_rows(
        collect_rows(deliveries.imdb_basics_file_scan(spark, folder, warehouse.root)),
        [
            ("plain.tsv", "tt1", ' Café, "x" ', 1999, None, None),
            ("plain.tsv", "tt2", None, 0, None, None),
            ("latin.tsv.gz", "tt3", "CafÃ©", 0, None, "é"),
        ],
    )
    assert get_rejection_reasons(warehouse, "imdb_basics") == {
        **dict.fromkeys(
            ["cut.tsv.gz", "not-gzip.tsv.gz", "empty.tsv"], "empty or broken"
        ),
        "partial.tsv": "lacks genres,startYear",
    }


def test_ratings_scan_casts_columns(spark, folder):
    ratings_df = deliveries.imdb_ratings_file_scan(spark, folder)
    assert collect_rows(ratings_df) == [("ratings.tsv", "tt1", 7.5, 0)]


def test_review_scan_preserves_full_text(spark, folder):
    first, second = (
        deliveries.rt_review_file_scan(spark, folder).orderBy("rt_id").collect()
    )
    assert (first.creation_date, first.is_top_critic) == (datetime(2003, 6, 7), True)
    assert (first.normalized_score, first.publication_name, first.review_id) == (
        82.0,
        "Daily",
        None,
    )
    assert (first.review_text, second.review_text) == (' a "b"\r\nc\\', "y" * 200_000)


def test_tsv_to_csv_preserves_text_and_overwrites_output(spark, folder, warehouse):
    for _ in range(2):
        converted_df = deliveries.imdb_tsv_to_csv(spark, folder, warehouse.root)
    assert_same_rows(
        collect_rows(
            converted_df.select(
                "feed", "tconst", "primary_title", "genres", "num_votes"
            )
        ),
        [
            ("imdb_basics", "tt1", ' Café, "x" ', r"\N", None),
            ("imdb_basics", "tt2", None, None, None),
            ("imdb_basics", "tt3", "CafÃ©", "é", None),
            ("imdb_basics", "tt4", "Backwards", None, None),
            ("imdb_ratings", "tt1", None, None, "1,204"),
        ],
    )
    assert read_csv_export(warehouse, "imdb_ratings_converted") == [
        {"tconst": "tt1", "averageRating": "7.5", "numVotes": "1,204"}
    ]
    assert len(read_csv_export(warehouse, "imdb_dumps_unreadable")) == 3


def test_film_load_is_atomic_per_file(spark, folder, warehouse):
    films_df = deliveries.tmdb_csv_typed_load(spark, folder, warehouse.root)
    assert_same_rows(
        collect_rows(
            films_df.select(
                "file_name", "id", "title", "runtime", "budget", "vote_count"
            )
        ),
        [("good.csv", 1, "NA", 90.0, 0, None), ("good.csv", 2, None, None, 0, None)],
    )
    assert get_rejection_reasons(warehouse, "tmdb_films") == {
        "fraction.csv": "record 2: malformed budget",
        "huge.csv": "record 1: malformed id",
        "blank-number.csv": "record 1: malformed popularity",
        "no-id.csv": "record 2: no id",
        "latin.csv": "not UTF-8",
        "latin-header.csv": "not UTF-8",
        "narrow.csv": "lacks status",
    }


@pytest.mark.parametrize(
    ("feed", "scan", "columns"),
    [
        (
            "imdb_basics",
            deliveries.imdb_basics_file_scan,
            {"tconst": "imdb_id", "genres": "genres"},
        ),
        (
            "rt_reviews",
            deliveries.rt_review_file_scan,
            {"id": "rt_id", "reviewText": "review_text"},
        ),
    ],
)
def test_sample_file_scans_match_pandas(spark, samples, feed, scan, columns):
    sample_dir = samples / "sf0.01"
    files_by_name = {
        row["file_name"]: row
        for row in pq.read_table(sample_dir / "landed_files.parquet").to_pylist()
    }
    validation_df = deliveries.landed_file_validation(spark, str(sample_dir))
    expected = []
    for valid_file in validation_df.where(
        f"feed = '{feed}' AND status = 'ok'"
    ).collect():
        raw_pdf = pd.read_csv(
            io.BytesIO(files_by_name[valid_file.file_name]["file_bytes"]),
            sep="\t" if ".tsv" in valid_file.file_name else ",",
            compression="gzip" if valid_file.file_name.endswith(".gz") else None,
            encoding=valid_file.encoding,
            na_values=[r"\N"] if feed == "imdb_basics" else [],
            dtype=str,
        ).reindex(columns=list(columns))
        assert len(raw_pdf) == valid_file.records
        normalized_pdf = raw_pdf.astype(object).where(raw_pdf.notna(), None)
        expected += [
            (valid_file.file_name, *record) for record in normalized_pdf.values
        ]
    assert expected
    assert_same_rows(
        collect_rows(
            scan(spark, str(sample_dir)).select("file_name", *columns.values())
        ),
        expected,
    )
