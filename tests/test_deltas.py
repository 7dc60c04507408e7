"""Test that incremental merges process only changes and match a full refresh, on synthetic files."""

import random
from datetime import datetime

import pytest

from nightreel import Study
from nightreel.jobs import catalogues, refresh
from nightreel.operators import rematch
from nightreel.operators.changes import diff_rows
from nightreel.operators.joins import Allowlist
from nightreel.queries.catalogues import warehouse_delivery_merge
from nightreel.sources.layouts import Layout
from nightreel.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    list_data_files,
    read_csv_export,
    make_film,
    imdb_rating,
    make_imdb_title,
    make_listing,
    collect_rows,
    write_inputs,
    write_table,
)
from tests.test_deliveries import make_film_csv
from tests.test_fuzzy import brute_force_best_matches, generate_spelling_variants

TITLES = b"tconst,primaryTitle,startYear,genres\n"
RATINGS = b"tconst,averageRating,numVotes\n"
REVIEWS = b"id,creationDate,isTopCritic,originalScore\nmoor,,True,B\n"

TITLES_BY_ID = {
    1: "Hollow Lane",
    2: "Grey Moor",
    3: "Salt Cellar",
    4: "Night Ferry",
    5: "Cold Kiln",
}
TABLES = {
    "tmdb_films": [
        make_film(n, title=TITLES_BY_ID[n], release_date=f"200{n}-01-01")
        for n in TITLES_BY_ID
    ],
    "imdb_title_basics": [
        *(
            make_imdb_title(f"tt{n}", TITLES_BY_ID[n], start_year=f"200{n}")
            for n in TITLES_BY_ID
        ),
        make_imdb_title("tt6", "Owner"),
    ],
    "imdb_title_ratings": [
        imdb_rating("tt5"),
        imdb_rating("tt6", "Salt Cellars", num_votes="6"),
        imdb_rating("tt7", "Hollow Lanes", num_votes="7"),
        imdb_rating("tt8", "Hollow Plains", num_votes="8"),
        imdb_rating("tt9", "Grey Moors", num_votes="9"),
    ],
    "rt_movie_listings": [
        make_listing("moor", "Grey Moor", release_date_theaters="2002-02-02")
    ],
}


class MergeHarness:
    """Merge files into a test warehouse, tracking fuzzy searches and rewritten partitions."""

    def __init__(self, spark, folder, monkeypatch):
        self.warehouse = Warehouse(spark, str(folder / "warehouse"))
        self._folder = folder
        self.searches, self._landed = [], {}
        self.warehouse.lay_out(Layout(3))
        write_inputs(folder, **TABLES)
        self.refresh()
        original_join = rematch.best_match_join

        def join_spy(titles_df, candidates_df, *args, **kwargs):
            id_dfs = titles_df.select("imdb_id"), candidates_df.select("rating_id")
            self.searches.append(
                [sorted(row[0] for row in df.collect()) for df in id_dfs]
            )
            return original_join(titles_df, candidates_df, *args, **kwargs)

        monkeypatch.setattr(rematch, "best_match_join", join_spy)

    def refresh(self):
        refresh.full_refresh(
            Study(self.warehouse.spark, str(self._folder)), self.warehouse
        )

    def merge(self, day, **files):
        """Merge one file per feed and return the `films_combined` partitions with new files."""
        for feed, content in files.items():
            name = f"{feed}-{day}.csv"
            landed_at = datetime(2026, 1, day)
            self._landed[name] = {
                "file_name": name,
                "feed": feed,
                "landed_at": landed_at,
                "file_bytes": content,
            }
        write_table(
            self._folder / "landed_files.parquet", "landed_files", self._landed.values()
        )
        self.searches.clear()
        files_before = list_data_files(
            view_path := self.warehouse.path("films_combined")
        )
        warehouse_delivery_merge(
            self.warehouse.spark, str(self._folder), self.warehouse.root
        )
        assert not self.warehouse.is_stale(
            "films_combined", ["films_clean", "imdb_ratings"]
        )
        return {file.parent.name for file in list_data_files(view_path) - files_before}

    def votes(self):
        return dict(
            collect_rows(
                self.warehouse.table("films_combined").select("id", "imdb_vote_count")
            )
        )

    def assert_equal_to_a_refresh(self):
        table_names = *refresh.OUTPUTS, *catalogues.IMDB_STATE
        merged_tables = [
            collect_rows(self.warehouse.table(name)) for name in table_names
        ]
        self.refresh()
        for name, rows in zip(table_names, merged_tables):
            assert_same_rows(rows, collect_rows(self.warehouse.table(name)))


@pytest.fixture
def deliveries(spark, tmp_path, monkeypatch):
    return MergeHarness(spark, tmp_path, monkeypatch)


def test_imdb_merge_rematches_and_rewrites_only_affected_data(deliveries):
    assert deliveries.votes() == {1: 7, 2: 9, 3: None, 4: None, 5: 100}

    # A delivered rating has no title, so the film fuzzy-matched to it gets its next-best match.
    assert deliveries.merge(1, imdb_ratings=RATINGS + b"tt7,1,70\n") == {"part=2001"}
    assert deliveries.searches == [[["tt1"], ["tt8", "tt9"]]]
    assert deliveries.votes()[1] is None
    assert deliveries.warehouse.table("fuzzy_review").filter("score = 75").count() == 1

    # tt6 leaves the target genre, making its rating a match candidate; tt2 is unchanged; tt0 is new.
    titles = (
        b"tt6,Owner,2001,Drama\ntt2,Grey Moor,2002,Horror\ntt0,Grey Moore,2010,Horror\n"
    )
    films = make_film_csv(
        make_film(1, title="Late"),
        make_film(9, title="Grey Moore", release_date="2010-01-01"),
    )
    rewritten_partitions = deliveries.merge(
        2, imdb_basics=TITLES + titles, tmdb_films=films
    )
    assert rewritten_partitions == {"part=2003", "part=2010"}
    assert sorted(deliveries.searches) == [
        [["tt0"], ["tt6", "tt8", "tt9"]],
        [["tt1", "tt2", "tt3", "tt4"], ["tt6"]],
    ]
    assert deliveries.votes() == {1: None, 2: 9, 3: 6, 4: None, 5: 100, 9: 9}
    deliveries.assert_equal_to_a_refresh()


def test_reviews_do_not_rewrite_view_and_corrected_file_keeps_precedence(deliveries):
    warehouse = deliveries.warehouse
    malformed_csv = make_film_csv(make_film(9, title="First", budget="much"))
    files_before = list_data_files(warehouse.root)
    assert not deliveries.merge(1, rt_reviews=REVIEWS, tmdb_films=malformed_csv)
    assert {
        file.parent.name for file in files_before - list_data_files(warehouse.root)
    } == {"rt_review_yield"}
    assert warehouse.table("rt_reviews").count() == 1

    deliveries.merge(2, tmdb_films=make_film_csv(make_film(9, title="Second")))
    assert len(read_csv_export(warehouse, "deliveries_refused")) == 1
    deliveries.merge(1, tmdb_films=make_film_csv(make_film(9, title="First")))
    assert read_csv_export(warehouse, "deliveries_refused") == []
    for name in "films_raw", "films_financial", "films_combined":
        assert collect_rows(warehouse.table(name).filter("id = 9").select("title")) == [
            ("First",)
        ]


def test_incremental_rematch_equals_brute_force(spark):
    def make_df(rows, schema):
        return spark.createDataFrame([(row[0], row[2]) for row in rows], schema)

    rng = random.Random(6)
    left, right = (
        [(n, 0, text) for n, text in enumerate(generate_spelling_variants(seed, 150))]
        for seed in (1, 2)
    )
    rng.shuffle(right)
    unchanged, old = right[:60], right[60:110]
    new = right[100:] + [
        (row_id, 0, text and text[1:]) for row_id, _, text in right[60:70]
    ]
    names_by_id = {row_id: text for row_id, _, text in right}
    previous_matches = brute_force_best_matches(left[:120], unchanged + old, 75)
    previous_matches_df = spark.createDataFrame(
        [
            (left_id, left[left_id][2], right_id, names_by_id.get(right_id), score)
            for left_id, right_id, score in previous_matches
        ],
        "left_id long, title string, right_id long, name string, score double",
    )
    candidate_dfs = (
        make_df(rows, "right_id long, name string") for rows in (unchanged, old, new)
    )
    new_titles_df = make_df(left[120:], "left_id long, title string")
    candidates = rematch.Offers.after(*candidate_dfs)
    changed_df = rematch.find_changed_matches(
        previous_matches_df, new_titles_df, candidates, "title", "name", 75, "right_id"
    )

    changed_matches = collect_rows(changed_df.select("left_id", "right_id", "score"))
    assert len(left[120:]) + 20 < len(changed_matches) < len(left)
    current_matches = {row[0]: row for row in previous_matches + changed_matches}
    assert sorted(current_matches.values()) == brute_force_best_matches(
        left, unchanged + new, 75
    )


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    old_df = spark.sql(
        "VALUES (1, NULL), (2, 'b'), (2, 'b'), (3, 'c') AS old(id, name)"
    )
    new_df = spark.sql(
        "VALUES (NULL, 1), ('b', 2), ('d', 3), ('d', 3) AS new(name, id)"
    )
    assert sorted(collect_rows(diff_rows(old_df, new_df))) == [
        ("b", 2, -1),
        ("c", 3, -1),
        ("d", 3, 2),
    ]


def test_replace_skips_unchanged_partitions(spark, warehouse):
    def make_ratings(count, votes_expr="id"):
        return spark.range(count).selectExpr(
            "concat('tt', id) AS imdb_id", f"{votes_expr} AS votes"
        )

    warehouse.lay_out(Layout(4))
    warehouse.save("imdb_ratings", make_ratings(80))
    files_before = list_data_files(warehouse.root)
    stale_keys = Allowlist.of(make_ratings(40).select("imdb_id"))
    warehouse.replace("imdb_ratings", stale_keys, make_ratings(40))
    assert list_data_files(warehouse.root) == files_before

    single_change_expr = "IF(id = 7, NULL, id)"
    warehouse.replace("imdb_ratings", stale_keys, make_ratings(40, single_change_expr))
    assert (
        len({file.parent for file in list_data_files(warehouse.root) ^ files_before})
        == 1
    )
    assert_same_rows(
        collect_rows(warehouse.table("imdb_ratings")),
        collect_rows(make_ratings(80, single_change_expr)),
    )
