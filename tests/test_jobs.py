"""Tests for batch job outputs, idempotent reruns and recovery after a failure."""

import csv
import json
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from nightreel import Rules, Study, cli, schemas
from nightreel.jobs import collection, refresh
from nightreel.operators.conform import MissingColumnsError
from nightreel.queries import catalogues, crawl
from nightreel.queries.index import QUERIES
from nightreel.sources.warehouse import Warehouse
from nightreel.study import UnfitWarehouseError
from tests import awkward
from tests.support import (
    SOURCES,
    assert_matches_sql,
    assert_same_rows,
    read_csv_export,
    make_film,
    collect_rows,
    write_inputs,
    write_table,
)

FILM_TABLES = ("films_raw", "films_clean", "films_financial", "film_genres")


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("inputs"), **awkward.TABLES)


@pytest.fixture(scope="module")
def refreshed(spark, folder, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    refresh.full_refresh(Study(spark, folder), warehouse)
    return warehouse


def spy_on_writes(monkeypatch, method_name: str, stop_at: str) -> list[str]:
    """Record the tables a Warehouse method writes, failing once just before writing `stop_at`."""
    write = getattr(Warehouse, method_name)
    written_tables = []
    pending_failures = {stop_at}

    def write_spy(warehouse, name, *args):
        if name in pending_failures:
            pending_failures.clear()
            raise SimulatedJobFailure
        written_tables.append(name)
        return write(warehouse, name, *args)

    monkeypatch.setattr(Warehouse, method_name, write_spy)
    return written_tables


def write_delimited(
    path: Path, name: str, rows: list[dict], leave_out: str = ""
) -> None:
    headers = {
        key: value
        for key, value in SOURCES[name].file_headers.items()
        if key != leave_out
    }
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, delimiter="\t" if path.suffix == ".tsv" else ",")
        writer.writerows(
            [headers.values(), *([row.get(key) for key in headers] for row in rows)]
        )


def test_collection_is_idempotent_and_reports_missing_details(spark, folder, warehouse):
    for _ in range(2):
        films_df = crawl.tmdb_collect_films(spark, folder, warehouse.root)
    assert_matches_sql(films_df, "tmdb_collect_films", folder)
    assert [
        row["id"] for row in read_csv_export(warehouse, "films_without_details")
    ] == ["22"]
    assert read_csv_export(warehouse, "collection_summary")[0]["films"] == str(
        len(awkward.FILMS) + 3
    )
    loaded_df = catalogues.tmdb_load_catalogue(spark, folder, warehouse.root)
    assert loaded_df.filter("id = 20").first().is_financial


def test_collection_resumes_after_partial_commit(spark, folder, warehouse):
    output_dir = Path(warehouse.csv_path(collection.COLLECTED_TABLE))
    staging_dir = output_dir / "_temporary" / "0" / "task_202601010000_0001_m_000001"
    staging_dir.mkdir(parents=True)
    write_delimited(output_dir / "part-0.csv", "tmdb_films", [{"id": 20}])
    write_delimited(staging_dir / "part-1.csv", "tmdb_films", [{"id": 21}])
    films_df = crawl.tmdb_collect_films(spark, folder, warehouse.root)
    assert sorted(collect_rows(films_df.filter("is_new").select("id"))) == [
        (20,),
        (21,),
        (22,),
    ]


def test_missing_collection_is_treated_as_empty(spark, tmp_path, warehouse):
    for name in ("tmdb_pages", "tmdb_details"):
        write_table(tmp_path / f"{name}.parquet", name, awkward.TABLES[name])
    films_df = crawl.tmdb_collect_films(spark, str(tmp_path), warehouse.root)
    assert sorted(collect_rows(films_df.select("id", "is_new"))) == [
        (n, True) for n in (1, 2, 20, 21, 22)
    ]
    assert (
        catalogues.tmdb_load_catalogue(spark, str(tmp_path), warehouse.root).count()
        == 5
    )


def test_unusable_pages_are_reported(spark, folder, warehouse):
    crawl.tmdb_discovered_films(spark, folder, warehouse.root)
    assert {
        row["fetch_no"]: row["reason"]
        for row in read_csv_export(warehouse, "unusable_pages")
    } == {
        **dict.fromkeys("678", "not one complete JSON object"),
        "9": "no results array",
        "10": "no body",
    }


def test_crawl_upsert_is_idempotent(spark, folder, warehouse):
    first_run = collect_rows(crawl.tmdb_refresh_upsert(spark, folder, warehouse.root))
    second_run = collect_rows(crawl.tmdb_refresh_upsert(spark, folder, warehouse.root))
    assert {row[0] for row in first_run if row[-1] == "updated"} == {1, 15}
    assert_same_rows(second_run, [(*row[:-1], "unchanged") for row in first_run])


def test_delimited_and_parquet_inputs_produce_same_tables(
    spark, folder, refreshed, tmp_path
):
    for source in refresh.CATALOGUE_INPUTS:
        suffix = ".tsv" if source.name.startswith("imdb") else ".csv"
        write_delimited(
            tmp_path / (source.name + suffix), source.name, awkward.TABLES[source.name]
        )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    refresh.full_refresh(Study(spark, str(tmp_path)), warehouse)
    for name in refresh.OUTPUTS:
        assert_same_rows(
            collect_rows(warehouse.table(name)), collect_rows(refreshed.table(name))
        )


def test_load_writes_csv_exports_and_reports(spark, folder, warehouse):
    catalogues.tmdb_load_catalogue(spark, folder, warehouse.root)
    for name in ("films_clean", "films_financial"):
        assert (
            len(read_csv_export(warehouse, name)) == warehouse.table(name).count() > 0
        )
    assert len(read_csv_export(warehouse, "filter_funnel")) == 7
    assert [row["id"] for row in read_csv_export(warehouse, "highest_earners")] == [
        "4",
        "3",
        "2",
    ]


@pytest.mark.parametrize(("column", "value"), [("runtime", "long"), ("id", "")])
def test_load_fails_on_malformed_number_even_in_duplicate_row(
    spark, tmp_path, column, value
):
    rows = [make_film(1), make_film(1) | {column: value}]
    write_delimited(tmp_path / "tmdb_films.csv", "tmdb_films", rows)
    with pytest.raises(PySparkException, match=f"malformed number in column {column}"):
        catalogues.tmdb_load_catalogue(spark, str(tmp_path))


def test_ratings_without_titles_skip_fuzzy_matching(spark, tmp_path, warehouse):
    write_table(
        tmp_path / "imdb_title_basics.parquet", "imdb_title_basics", awkward.TITLES
    )
    ratings_path = tmp_path / "imdb_title_ratings.tsv"
    write_delimited(
        ratings_path, "imdb_title_ratings", awkward.RATINGS, leave_out="title"
    )
    rated_df = catalogues.imdb_integrate_ratings(spark, str(tmp_path), warehouse.root)
    assert collect_rows(rated_df.select("match_kind").distinct()) == [("exact",)]
    assert read_csv_export(warehouse, "fuzzy_review") == []
    output_tables = ("imdb_basics", "imdb_rejects", "imdb_unmatched")
    assert sum(warehouse.table(name).count() for name in output_tables) == len(
        awkward.TITLES
    )


@pytest.mark.parametrize(
    ("merge_undated", "slugs"), [(True, ["leap"]), (False, ["leap", "leap-2"])]
)
def test_deduplication_of_undated_titles_is_configurable(
    spark, folder, merge_undated, slugs
):
    movies_df = Study(spark, folder, Rules(merge_undated=merge_undated)).rt_movies
    assert (
        sorted(row.rt_id for row in movies_df.filter("title = 'Leap'").collect())
        == slugs
    )
    stages_df = QUERIES["stage_yield_report"](
        spark, folder, Rules(merge_undated=merge_undated)
    )
    assert stages_df.filter("stage = 'rt_dedup'").first().kept == movies_df.count()


def test_missing_columns_fail_refresh_before_any_write(
    spark, folder, tmp_path, warehouse
):
    input_dir = tmp_path / "inputs"
    shutil.copytree(
        folder, input_dir, ignore=shutil.ignore_patterns("rt_critic_reviews*")
    )
    write_delimited(
        input_dir / "rt_critic_reviews.csv", "rt_critic_reviews", [], "original_score"
    )
    with pytest.raises(MissingColumnsError, match="originalScore"):
        catalogues.warehouse_full_refresh(spark, str(input_dir), warehouse.root)
    assert not Path(warehouse.root).exists()


def test_jsonl_missing_required_key_fails_job_before_any_write(
    spark, tmp_path, warehouse
):
    (tmp_path / "imdb_title_basics.jsonl").write_text(json.dumps(awkward.TITLES[0]))
    (tmp_path / "imdb_title_ratings.jsonl").write_text(
        '{"tconst": "tt1"}\n{"num_votes": null}'
    )
    with pytest.raises(MissingColumnsError, match="columns: average_rating$"):
        catalogues.imdb_integrate_ratings(spark, str(tmp_path), warehouse.root)
    assert not Path(warehouse.root).exists()


def test_stored_tables_match_declared_schemas(refreshed):
    expected_schemas = {
        "films_clean": schemas.FILM,
        "imdb_basics": schemas.IMDB_BASICS,
        "imdb_ratings": schemas.IMDB_RATINGS,
        "rt_movies": schemas.RT_MOVIE,
        "rt_reviews": schemas.RT_REVIEW,
    }
    for name, schema in expected_schemas.items():
        assert refreshed.spark.read.parquet(refreshed.path(name)).schema == schema
    for name, schema in schemas.OUTPUT_SCHEMAS.items():
        assert Warehouse(refreshed.spark, refreshed.root).table(name).schema == schema


def test_restart_with_different_rules_rewrites_all_tables(
    spark, folder, warehouse, monkeypatch
):
    written_tables = spy_on_writes(monkeypatch, "save", stop_at="films_combined")
    with pytest.raises(SimulatedJobFailure):
        catalogues.warehouse_full_refresh(spark, folder, warehouse.root)
    with pytest.raises(UnfitWarehouseError, match="has not finished"):
        Study.open(spark, warehouse.root)
    written_tables.clear()
    catalogues.warehouse_full_refresh(
        spark, folder, warehouse.root, Rules(target_genre="35")
    )
    assert set(written_tables) >= set(refresh.OUTPUTS)
    assert collect_rows(warehouse.table("rt_movies").select("rt_id")) == [("comedy",)]
    assert (
        read_csv_export(warehouse, "rt_rejects")[0]["details"] == "Missing Comedy Genre"
    )


def test_resumed_merge_matches_full_rebuild(
    spark, folder, warehouse, monkeypatch, tmp_path
):
    spy_on_writes(monkeypatch, "append_new", stop_at="films_financial")
    with pytest.raises(SimulatedJobFailure):
        catalogues.warehouse_incremental_refresh(spark, folder, warehouse.root)
    for _ in range(2):
        catalogues.warehouse_incremental_refresh(spark, folder, warehouse.root)

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    for name in ("tmdb_collect_films", "tmdb_load_catalogue", "film_genre_bridge"):
        QUERIES[name](spark, folder, rebuilt.root)
    for name in FILM_TABLES:
        assert_same_rows(
            collect_rows(warehouse.table(name)), collect_rows(rebuilt.table(name))
        )


def test_merged_crawl_appears_in_view_and_survives_reload(
    spark, folder, refreshed, warehouse
):
    def collect_film_ids(df, column="id") -> set[int]:
        return {row[0] for row in df.select(column).collect()}

    shutil.copytree(refreshed.root, warehouse.root)
    merged_ids = collect_film_ids(
        catalogues.warehouse_incremental_refresh(spark, folder, warehouse.root)
    )
    assert merged_ids > collect_film_ids(refreshed.table("films_clean"))
    view_rows = collect_rows(warehouse.table("films_combined"))
    assert (
        collect_film_ids(catalogues.films_combined_view(spark, warehouse.root))
        == merged_ids
    )

    catalogues.tmdb_load_catalogue(spark, folder, warehouse.root)
    assert collect_film_ids(warehouse.table("films_clean")) == merged_ids
    assert collect_film_ids(warehouse.table("film_genres"), "film_id") <= merged_ids
    assert_same_rows(collect_rows(warehouse.table("films_combined")), view_rows)

    warehouse.save("films_clean", refreshed.table("films_clean").filter("id = 1"))
    assert collect_film_ids(catalogues.films_combined_view(spark, warehouse.root)) == {
        1
    }


def test_opening_warehouse_rejects_mismatched_cleaning_rules(spark, refreshed):
    assert Study.open(spark, refreshed.root, Rules(unicorn_roi=1)).films_clean.count()
    with pytest.raises(UnfitWarehouseError, match="min_votes=10"):
        Study.open(spark, refreshed.root, Rules(min_votes=1))


def test_combined_view_is_queryable_with_sql(spark, folder):
    catalogues.films_combined_view(spark, folder)
    counts_df = spark.sql(
        "SELECT count(*), count_if(in_reception) FROM films_combined WHERE title = 'Twin'"
    )
    assert collect_rows(counts_df) == [(9, 6)]


def test_cli_list_run_and_sql_commands(
    spark, folder, refreshed, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert cli.main(["list"]) == 0
    list_output = capsys.readouterr().out
    assert all(name in list_output for name in QUERIES)

    save_args = ["--output", warehouse.root, "--save-result"]
    assert (
        cli.main(
            ["run", "unicorn_films", folder, "--rule", "unicorn_roi=9999", *save_args]
        )
        == 0
    )
    assert warehouse.table("results/unicorn_films").count() == 3

    assert (
        cli.main(["sql", refreshed.root, "SELECT max(genre_name) FROM film_genres"])
        == 0
    )
    assert "Thriller" in capsys.readouterr().out

    assert cli.main(["run", "roi_by_decade", warehouse.root]) == 1
    assert "has no table tmdb_films" in capsys.readouterr().err
