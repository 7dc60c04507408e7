"""Streams end at the batch result, whatever the arrival order, and also after a restart."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from nightreel import Study, schemas
from nightreel.operators.joins import Allowlist
from nightreel.queries import streams
from nightreel.sources.keyed_table import KeyedTable
from nightreel.streaming import reviews
from tests import awkward
from tests.support import (
    LARGE_TABLE_CONFIG,
    assert_matches_sql,
    make_film,
    make_review,
    collect_rows,
    write_inputs,
    write_table,
)

STREAM_SOURCE_TABLES = {
    streams.stream_review_ingest: "rt_critic_reviews",
    streams.stream_running_tomatometer: "rt_critic_reviews",
    streams.stream_monthly_critic_scores: "rt_critic_reviews",
    streams.stream_film_discovery: "tmdb_pages",
    streams.stream_tier_roi: "tmdb_films",
}


@pytest.fixture(scope="module")
def complete(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("complete"), **awkward.TABLES)


def copy_inputs_without(complete: str, table: str, folder: Path) -> str:
    return str(
        shutil.copytree(complete, folder, ignore=shutil.ignore_patterns(f"{table}.*"))
    )


def write_backdated_file(
    folder: str, table: str, number: int, rows: list[dict]
) -> None:
    """Add a file. Each is dated a month before the last, as if restored from an archive."""
    path = Path(folder, f"{table}.parquet", f"{number}.parquet")
    write_table(path, table, rows)
    written = path.stat().st_mtime - number * 30 * 86_400
    os.utime(path, (written, written))


def split_into_reversed_batches(table: str, parts: int) -> list[list[dict]]:
    rows = [
        {"line_no": line_no, **row}
        for line_no, row in enumerate(awkward.TABLES[table], 1)
    ]
    return [rows[part::parts] for part in reversed(range(parts))]


@pytest.mark.parametrize("query", STREAM_SOURCE_TABLES)
def test_deliveries_out_of_order_with_restarts_between(
    spark, complete, tmp_path, warehouse, query
):
    table = STREAM_SOURCE_TABLES[query]
    folder = copy_inputs_without(complete, table, tmp_path / "inputs")
    Path(folder, f"{table}.parquet").mkdir()
    assert collect_rows(query(spark, folder, warehouse.root)) == []
    for number, rows in enumerate(split_into_reversed_batches(table, 3)):
        write_backdated_file(folder, table, number, rows)
        query(spark, folder, warehouse.root)
    assert_matches_sql(query(spark, folder, warehouse.root), query.__name__, complete)


@pytest.mark.parametrize("query", list(STREAM_SOURCE_TABLES)[1:])
def test_a_batch_that_is_stored_but_not_committed_counts_once(
    spark, complete, tmp_path, warehouse, monkeypatch, query
):
    table = STREAM_SOURCE_TABLES[query]
    folder = copy_inputs_without(complete, table, tmp_path / "inputs")
    first, second = split_into_reversed_batches(table, 2)
    write_backdated_file(folder, table, 1, first)
    query(spark, folder, warehouse.root)

    write = KeyedTable._write

    def write_and_die(keyed, *arguments):
        write(keyed, *arguments)
        raise RuntimeError("killed for the test")

    write_backdated_file(folder, table, 2, second)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "_write", write_and_die)
        query(spark, folder, warehouse.root)
    assert_matches_sql(query(spark, folder, warehouse.root), query.__name__, complete)


def test_a_late_first_row_moves_its_film_and_then_removes_it(
    spark, tmp_path, warehouse
):
    arrivals = [
        (make_film(1, line_no=30), ["micro"]),
        (make_film(1, line_no=20, budget=2_000_000), ["low"]),
        (make_film(1, line_no=40), ["low"]),
        (make_film(1, line_no=10, status="Planned"), []),
    ]
    for number, (row, tiers) in enumerate(arrivals):
        write_backdated_file(str(tmp_path), "tmdb_films", number, [row])
        figures = streams.stream_tier_roi(spark, str(tmp_path), warehouse.root)
        assert [found.budget_tier for found in figures.collect()] == tiers


def test_a_running_stream_with_an_allowlist_too_large_to_broadcast(
    spark, complete, tmp_path, warehouse
):
    table = "rt_critic_reviews"
    study = Study(spark, copy_inputs_without(complete, table, tmp_path / "inputs"))
    for number, rows in enumerate(split_into_reversed_batches(table, 2)):
        write_backdated_file(study.inputs.folder, table, number, rows)
    arrivals = study.inputs.stream(schemas.RT_CRITIC_REVIEWS, bytes_per_batch=1)
    allowlist = Allowlist.of(study.rt_movie_ids, broadcast_bytes=0)
    job = reviews.build_running_tomatometer_job(arrivals, allowlist, warehouse)
    running = job.follow("100 milliseconds")
    try:
        running.processAllAvailable()
    finally:
        running.stop()
    assert_matches_sql(job.result(), "stream_running_tomatometer", complete)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_a_movie_that_is_listed_late_has_its_earlier_reviews(
    spark, tmp_path, warehouse, broadcast_bytes
):
    for number, listed in enumerate(["('a')", "('a'), ('b')"]):
        write_backdated_file(
            str(tmp_path),
            "rt_critic_reviews",
            number,
            [make_review(one, str(number)) for one in "abc"],
        )
        arrivals = Study(spark, str(tmp_path)).inputs.stream(schemas.RT_CRITIC_REVIEWS)
        allowlist = Allowlist.of(
            spark.sql(f"VALUES {listed} AS ids(rt_id)"), broadcast_bytes
        )
        figures = reviews.build_running_tomatometer_job(
            arrivals, allowlist, warehouse
        ).catch_up()
    assert sorted(collect_rows(figures)) == [("a", 2, 2, 100.0), ("b", 2, 2, 100.0)]


@pytest.mark.parametrize(
    "make_job", [reviews.review_ingest, reviews.monthly_critic_scores]
)
def test_a_hot_movie_is_split_in_the_allowlist_join(
    spark, configure, tmp_path, warehouse, capsys, make_job
):
    configure(LARGE_TABLE_CONFIG)
    rows = [
        make_review(str(n if n % 3 else 0), str(n), original_score=f"{n}/9")
        for n in range(5000)
    ]
    for number in range(4):
        write_backdated_file(str(tmp_path), "rt_critic_reviews", number, rows)
    arrivals = Study(spark, str(tmp_path)).inputs.stream(schemas.RT_CRITIC_REVIEWS)
    allowlist = Allowlist.of(
        spark.range(5000).selectExpr("string(id) AS rt_id"), broadcast_bytes=0
    )
    running = make_job(arrivals, allowlist, warehouse).follow("100 milliseconds")
    try:
        running.processAllAvailable()
        running.explain()
    finally:
        running.stop()
    assert "skew=true" in capsys.readouterr().out
