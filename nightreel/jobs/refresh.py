"""Fully refresh the warehouse, or incrementally merge a new crawl into its film tables."""

import hashlib
import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightreel import schemas
from nightreel.concurrency import run_concurrently
from nightreel.functions.literals import create_literal_df
from nightreel.jobs import catalogues
from nightreel.jobs.collection import (
    COLLECTED_TABLE,
    append_new_films,
    read_full_collection,
)
from nightreel.operators.dedup import distinct_keys
from nightreel.plans import combined, crawl, tmdb
from nightreel.sources import files
from nightreel.sources.layouts import Layout
from nightreel.sources.ledger import BatchLedger
from nightreel.sources.run_log import Run
from nightreel.sources.warehouse import Warehouse
from nightreel.sources.workspace import materialize
from nightreel.study import LOOKUP_FOLDER, RULES_TABLE, Study

log = logging.getLogger(__name__)

CATALOGUE_INPUTS = (
    schemas.TMDB_FILMS,
    schemas.IMDB_TITLE_BASICS,
    schemas.IMDB_TITLE_RATINGS,
    schemas.RT_MOVIE_LISTINGS,
    schemas.RT_CRITIC_REVIEWS,
)
LOOKUP_INPUTS = (
    schemas.GENRE_CODES,
    schemas.DISTRIBUTOR_TIERS,
    schemas.CULTURAL_TIMELINE,
    schemas.FILM_SUBGENRE_LABELS,
)


class Stage(NamedTuple):
    """A unit of work that is either skipped or rerun in full on restart."""

    name: str
    run: Callable[[Study, Warehouse], object]
    outputs: tuple[str, ...]


def _store_lookups(study: Study, warehouse: Warehouse) -> None:
    """Save the cleaning rules and lookup tables so that analyses can run on the warehouse alone."""
    rules = study.rules.cleaning
    warehouse.save(
        RULES_TABLE,
        create_literal_df(
            study.spark, [rules.values()], **dict.fromkeys(rules, "string")
        ),
    )
    for source in LOOKUP_INPUTS:
        if study.inputs.find(source):
            warehouse.save(
                f"{LOOKUP_FOLDER}/{source.name}.parquet", study.inputs.table(source)
            )


FILMS = Stage(
    "films", catalogues.store_films, ("films_raw", "films_clean", "films_financial")
)
GENRES = Stage("genres", catalogues.store_genres, ("film_genres",))
IMDB = Stage(
    "imdb",
    catalogues.integrate_imdb,
    ("imdb_basics", "imdb_ratings", "imdb_rejects", "imdb_unmatched", "fuzzy_review"),
)
RT_MOVIES = Stage(
    "rt_movies",
    catalogues.store_rt_movies,
    ("rt_movies", "rt_rejects", "rt_missing_year"),
)
RT_REVIEWS = Stage("rt_reviews", catalogues.store_rt_reviews, ("rt_reviews",))
LOOKUPS = Stage("lookups", _store_lookups, ())
COMBINED = Stage("combined", catalogues.store_combined, ("films_combined",))

# These chains are independent of each other. The combined view is built after they all finish.
STAGE_CHAINS = ((FILMS, GENRES), (IMDB,), (RT_MOVIES, RT_REVIEWS), (LOOKUPS,))
OUTPUTS = [
    name
    for chain in (*STAGE_CHAINS, (COMBINED,))
    for stage in chain
    for name in stage.outputs
]


def full_refresh(study: Study, warehouse: Warehouse) -> DataFrame:
    """Rebuild every cleaned table and report, and return their stored row counts."""
    run_stages(study, warehouse)
    return warehouse.row_counts(OUTPUTS)


def run_stages(study: Study, warehouse: Warehouse) -> None:
    """Run the stages of a full refresh, executing independent stages concurrently.

    Each completed stage is recorded under `<root>/_runs`. If the last run was interrupted and the
    inputs and rules are unchanged, its completed stages are skipped. Otherwise all stages rerun.
    """
    study.check(*CATALOGUE_INPUTS)
    warehouse.lay_out(_choose_layout(study))
    run = Run.resume_or_start(warehouse, fingerprint(study, warehouse))

    def run_chain(*stages: Stage) -> None:
        for stage in stages:
            if run.is_done(stage.name) and all(map(warehouse.has, stage.outputs)):
                log.info("keeping finished stage %s", stage.name)
                continue
            stage.run(study, warehouse)
            run.mark_done(stage.name)

    run_concurrently(
        study.spark, (partial(run_chain, *chain) for chain in STAGE_CHAINS)
    )
    run_chain(COMBINED)
    run.finish()


def incremental_refresh(study: Study, warehouse: Warehouse) -> DataFrame:
    """Append newly crawled films to the collection, the four film tables and any stored view.

    Missing tables are built first. `films_raw` tracks which collected films have been loaded and is
    written last, so a restart detects the same new films and appends them only to the tables that
    lack them. Returns each cleaned film with its financial columns and `genre_tags` count.
    """
    study.check(schemas.TMDB_FILMS, schemas.TMDB_PAGES, schemas.TMDB_DETAILS)
    warehouse.lay_out(_choose_layout(study))
    if not all(map(warehouse.has, FILMS.outputs + GENRES.outputs)):
        FILMS.run(study, warehouse)
        GENRES.run(study, warehouse)
    catalogues.refresh_derived_tables(study, warehouse)

    append_new_films(study, warehouse)
    collected = (
        read_full_collection(study, warehouse)
        .filter("is_new")
        .select(schemas.FILM.names)
    )
    new_films = materialize(
        tmdb.standardise_missing_values(warehouse.unseen("films_raw", collected, "id"))
    )
    cleaned = tmdb.clean_films(new_films, study.rules)
    warehouse.append_new("films_clean", cleaned, "id")
    appends = [
        ("films_financial", tmdb.select_financial_films(cleaned, study.rules), "id"),
        ("film_genres", tmdb.build_genre_bridge(cleaned, study.genres), "film_id"),
    ]
    if warehouse.has(combined.VIEW_NAME):
        view_rows = catalogues.build_combined_rows(cleaned, study, warehouse)
        appends.append((combined.VIEW_NAME, view_rows, "id"))
    run_concurrently(
        study.spark, (partial(warehouse.append_new, *args) for args in appends)
    )
    warehouse.append_new("films_raw", new_films, "id")

    financials = warehouse.table("films_financial").select(
        "id", "roi", "decade", "budget_tier"
    )
    genre_counts = (
        warehouse.table("film_genres").groupBy(col("film_id").alias("id")).count()
    )
    films = warehouse.table("films_clean").select("id", "title", "release_date")
    return (
        crawl.with_is_new(films, distinct_keys(study.collection, "id"))
        .join(financials, "id", "left")
        .join(genre_counts.withColumnRenamed("count", "genre_tags"), "id", "left")
        .fillna(0, ["genre_tags"])
    )


def fingerprint(study: Study, warehouse: Warehouse) -> str:
    """Hash the rules, the merged batches, and each input's path, size and modification time."""
    paths = [study.inputs.find(source) for source in CATALOGUE_INPUTS + LOOKUP_INPUTS]
    paths.append(warehouse.csv_path(COLLECTED_TABLE))
    inputs = [
        (path, files.get_file_entry(study.spark, path))
        for path in paths
        if path and files.exists(study.spark, path)
    ]
    state = inputs, study.rules, BatchLedger(warehouse).batches
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def _choose_layout(study: Study) -> Layout:
    paths = map(study.inputs.find, (schemas.TMDB_FILMS, schemas.IMDB_TITLE_BASICS))
    return Layout.for_size(
        max(files.get_file_entry(study.spark, path).size for path in paths if path)
    )
