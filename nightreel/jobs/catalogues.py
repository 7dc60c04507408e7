"""Clean each catalogue and write its tables and reports. Later steps read earlier steps' output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nightreel import schemas
from nightreel.concurrency import run_concurrently
from nightreel.functions.genres import GenreBook
from nightreel.jobs.collection import read_full_collection
from nightreel.operators.conform import conform_to_schema, union_all
from nightreel.operators.joins import Allowlist
from nightreel.plans import audits, combined, finance, imdb, rt, tmdb
from nightreel.sources.warehouse import Warehouse
from nightreel.sources.workspace import materialize
from nightreel.study import IncrementalStudy, Study

# State tables used to update the IMDb ratings linkage incrementally on each delivery.
IMDB_STATE = ("imdb_links", "imdb_candidates")

_IMDB_REPORTS = ("imdb_rejects", "imdb_unmatched", "fuzzy_review")


def store_films(study: Study, warehouse: Warehouse) -> None:
    """Write the raw, clean and financial film tables for the full collection."""
    collection = read_full_collection(study, warehouse)
    raw_films = warehouse.save("films_raw", tmdb.deduplicate_films(collection))
    clean_films = warehouse.save(
        "films_clean", tmdb.clean_films(raw_films, study.rules)
    )
    warehouse.save(
        "films_financial", tmdb.select_financial_films(clean_films, study.rules)
    )


def load_films(study: Study, warehouse: Warehouse) -> DataFrame:
    """Write the film tables with their CSV exports and reports, and return `films_raw`."""
    store_films(study, warehouse)
    financial = warehouse.table("films_financial")
    funnel = audits.filter_funnel(read_full_collection(study, warehouse), study.rules)
    run_concurrently(
        study.spark,
        [
            lambda: warehouse.export("films_clean", warehouse.table("films_clean")),
            lambda: warehouse.export("films_financial", financial),
            lambda: warehouse.note("filter_funnel", funnel),
            lambda: warehouse.note(
                "highest_earners", finance.get_top_films(financial, "revenue", 3)
            ),
        ],
    )
    return warehouse.table("films_raw")


def store_genres(study: Study, warehouse: Warehouse) -> DataFrame:
    """Write the genre bridge table for `films_clean`, log its row count and return it."""
    bridge = tmdb.build_genre_bridge(warehouse.table("films_clean"), study.genres)
    return warehouse.save("film_genres", bridge)


def build_imdb_tables(
    links: DataFrame, titles: DataFrame, genres: GenreBook
) -> dict[str, DataFrame]:
    """Build all tables and reports keyed by IMDb id from standardised titles and their links."""
    rated_titles = imdb.select_rated_titles(links, genres)
    return {
        "imdb_basics": conform_to_schema(rated_titles, schemas.IMDB_BASICS),
        "imdb_ratings": conform_to_schema(rated_titles, schemas.IMDB_RATINGS),
        "imdb_rejects": audits.find_genre_rejects(titles, "imdb_id", genres),
        "imdb_unmatched": audits.find_unmatched_titles(links),
        "fuzzy_review": imdb.build_review_queue(links),
    }


def integrate_imdb(study: Study, warehouse: Warehouse) -> DataFrame:
    """Write the IMDb linkage state, clean tables and reports, and return the rated titles."""
    study = IncrementalStudy(study, warehouse)
    links = warehouse.save("imdb_links", study.imdb_links_with_suggestions)
    tables = build_imdb_tables(links, study.imdb_titles, study.genres)
    tables["imdb_candidates"] = study.imdb_pairs.offers
    write_tasks = (
        partial(
            warehouse.report if name in _IMDB_REPORTS else warehouse.save, name, table
        )
        for name, table in tables.items()
    )
    run_concurrently(study.spark, write_tasks)
    return imdb.select_rated_titles(links, study.genres)


def store_rt_movies(study: Study, warehouse: Warehouse) -> DataFrame:
    """Write the clean RT movies, reports and id allowlist for reviews, and return the movies."""

    def write_movies_and_report() -> None:
        movies = warehouse.save(
            "rt_movies", conform_to_schema(study.rt_movies, schemas.RT_MOVIE)
        )
        warehouse.report("rt_missing_year", audits.find_missing_years(movies))

    rejects = audits.find_genre_rejects(study.rt_listings, "rt_id", study.genres)
    run_concurrently(
        study.spark,
        [
            write_movies_and_report,
            lambda: warehouse.save("rt_movie_ids", study.rt_movie_ids),
            lambda: warehouse.report("rt_rejects", rejects),
        ],
    )
    return warehouse.table("rt_movies")


def store_rt_reviews(study: Study, warehouse: Warehouse) -> DataFrame:
    """Write and return the clean reviews for the movie ids saved by `store_rt_movies`."""
    allowlist = Allowlist.of(warehouse.table("rt_movie_ids"))
    raw_reviews = IncrementalStudy(study, warehouse).raw_reviews
    reviews = warehouse.save(
        "rt_reviews", rt.clean_reviews(raw_reviews, allowlist, study.rules)
    )
    report_review_retention(study, warehouse)
    return reviews


def report_review_retention(study: Study, warehouse: Warehouse) -> None:
    """Report how many of the raw reviews are retained in `rt_reviews`."""
    raw_reviews = IncrementalStudy(study, warehouse).raw_reviews
    warehouse.note(
        "rt_review_yield",
        audits.compute_review_yield(raw_reviews, warehouse.table("rt_reviews")),
    )


def clean_rt(study: Study, warehouse: Warehouse) -> DataFrame:
    """Clean and write the RT movies, then their reviews, and return the clean reviews."""
    study.check(schemas.RT_MOVIE_LISTINGS, schemas.RT_CRITIC_REVIEWS)
    store_rt_movies(study, warehouse)
    return store_rt_reviews(study, warehouse)


def store_combined(study: Study, warehouse: Warehouse) -> DataFrame:
    """Join the three stored catalogues, then write and return the result."""
    view = build_combined_rows(warehouse.table("films_clean"), study, warehouse)
    return warehouse.save(combined.VIEW_NAME, view)


def build_combined_rows(
    clean_films: DataFrame, study: Study, warehouse: Warehouse
) -> DataFrame:
    """Build combined view rows by joining the given films to the stored RT and IMDb tables."""
    films = materialize(
        combined.films_with_rt(clean_films, warehouse.table("rt_movies"))
    )
    return combined.films_combined(films, warehouse.table("imdb_ratings"), study.rules)


def run_standalone_job(
    job: Callable[[Study, Warehouse], DataFrame], study: Study, warehouse: Warehouse
) -> DataFrame:
    """Run one catalogue job outside a full refresh, then rebuild any stale derived tables."""
    result = job(study, warehouse)
    refresh_derived_tables(study, warehouse)
    return result


def refresh_derived_tables(study: Study, warehouse: Warehouse) -> None:
    """Rebuild the genre bridge table and the combined view if they exist and are stale."""
    derived_tables = [
        ("film_genres", ["films_clean"], store_genres),
        (combined.VIEW_NAME, combined.VIEW_SOURCES, store_combined),
    ]
    for name, sources, rebuild in derived_tables:
        if all(map(warehouse.has, [name, *sources])) and warehouse.is_stale(
            name, sources
        ):
            rebuild(study, warehouse)


def export_genre_rejects(study: Study, warehouse: Warehouse) -> DataFrame:
    """Export only the two genre reject reports and return their union with a `source` column."""

    def export(source: str, records: DataFrame) -> DataFrame:
        rejects = audits.find_genre_rejects(records, f"{source}_id", study.genres)
        exported_df = warehouse.export(f"{source}_rejects", rejects)
        labelled_df = exported_df.select(lit(source).alias("source"), "*")
        return labelled_df.withColumnRenamed(f"{source}_id", "source_id")

    tasks = [
        partial(export, "imdb", study.imdb_titles),
        partial(export, "rt", study.rt_listings),
    ]
    return union_all(run_concurrently(study.spark, tasks))
