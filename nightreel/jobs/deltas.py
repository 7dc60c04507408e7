"""Incrementally apply one batch of delivered records to an otherwise up-to-date warehouse.

Stored tables are scanned, but not shuffled or rebuilt. Each step produces the same result as a
full refresh.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from nightreel import schemas
from nightreel.concurrency import run_concurrently
from nightreel.jobs import catalogues
from nightreel.operators.changes import diff_rows
from nightreel.operators.conform import union_all
from nightreel.operators.dedup import distinct_keys, first_per_key
from nightreel.operators.joins import Allowlist, semi_join
from nightreel.plans import combined, imdb, rt, tmdb
from nightreel.plans.combined import TITLE_AND_YEAR
from nightreel.plans.deliveries import ARRIVAL_ORDER, IMDB_FEEDS
from nightreel.sources.ledger import BatchLedger
from nightreel.sources.warehouse import Warehouse
from nightreel.sources.workspace import materialize, tidy
from nightreel.study import IncrementalStudy, Study


def has_superseding_films(ledger: BatchLedger) -> bool:
    """Return whether any film in the latest batch arrived before the existing delivery for its id."""
    if len(ledger.batches) < 2:
        return False
    latest = ledger.latest("tmdb_films")
    earlier = semi_join(ledger.earlier("tmdb_films"), latest, "id")
    first_arrival = F.min(struct(*ARRIVAL_ORDER))
    existing_arrivals = earlier.groupBy("id").agg(first_arrival.alias("standing"))
    arrivals = (
        latest.groupBy("id")
        .agg(first_arrival.alias("new"))
        .join(existing_arrivals, "id")
    )
    return not arrivals.filter("new < standing").isEmpty()


def add_films(study: Study, ledger: BatchLedger) -> DataFrame:
    """Append films with new ids, and return the title and year of those that pass cleaning."""
    warehouse = ledger.warehouse
    delivered = first_per_key(ledger.latest("tmdb_films"), ["id"], ARRIVAL_ORDER)
    new_films = materialize(
        warehouse.unseen("films_raw", delivered.select(schemas.FILM.names), "id")
    )
    cleaned = tmdb.clean_films(new_films, study.rules)
    warehouse.append("films_clean", cleaned)
    appends = {
        "films_raw": new_films,
        "films_financial": tmdb.select_financial_films(cleaned, study.rules),
        "film_genres": tmdb.build_genre_bridge(cleaned, study.genres),
    }
    run_concurrently(
        study.spark, (partial(warehouse.append, *args) for args in appends.items())
    )
    return tmdb.with_release_year_month(cleaned).select(TITLE_AND_YEAR)


def relink_imdb(study: Study, ledger: BatchLedger) -> DataFrame:
    """Replace the rows for the delivered ids and for titles whose best match changes as a result.

    Returns the title and year join keys of cleaned ratings that were inserted, deleted or updated.
    """
    warehouse = ledger.warehouse
    ids = union_all([ledger.latest(feed).select("tconst") for feed in IMDB_FEEDS])
    delivered_ids = Allowlist.of(distinct_keys(ids, "tconst"))
    full = IncrementalStudy(study, warehouse)
    delta = IncrementalStudy(study, warehouse, delivered_ids)
    stored_linkage = imdb.LinkageResult(*map(warehouse.table, catalogues.IMDB_STATE))
    is_searchable = (
        delta.imdb_pairs.is_searchable
        or not delivered_ids.under("rating_id")
        .drop(stored_linkage.candidates)
        .isEmpty()
        or imdb.has_unmatched_ratings(full.imdb_titles, full.raw_ratings)
    )
    links = materialize(
        imdb.find_changed_links(
            stored_linkage, delivered_ids, delta.imdb_pairs, is_searchable, study.rules
        )
    )
    stale_ids = Allowlist.of(
        links.select("imdb_id").union(delivered_ids.keys).distinct()
    )

    tables = catalogues.build_imdb_tables(links, delta.imdb_titles, study.genres) | {
        "imdb_links": links
    }
    changed_ratings = diff_rows(
        stale_ids.keep(warehouse.table("imdb_ratings")), tables["imdb_ratings"]
    )
    affected_keys = materialize(combined.select_with_join_keys(changed_ratings))
    writes = [
        partial(warehouse.replace, name, stale_ids, df) for name, df in tables.items()
    ]
    candidate_args = delivered_ids.under("rating_id"), delta.imdb_pairs.offers
    run_concurrently(
        study.spark,
        [*writes, partial(warehouse.replace, "imdb_candidates", *candidate_args)],
    )
    return affected_keys


def add_reviews(study: Study, ledger: BatchLedger) -> None:
    """Clean and append the latest batch's reviews for movies in `rt_movie_ids`."""
    warehouse = ledger.warehouse
    allowlist = Allowlist.of(warehouse.table("rt_movie_ids"))
    reviews = rt.clean_reviews(ledger.latest("rt_reviews"), allowlist, study.rules)
    warehouse.append("rt_reviews", reviews)
    catalogues.report_review_retention(study, warehouse)


@tidy
def renew_view(study: Study, warehouse: Warehouse, touched: DataFrame) -> None:
    """Recompute the view for the title and year keys in `touched`, rewriting only their partitions."""
    titles = Allowlist.of(distinct_keys(touched, "title"))
    cleaned, ratings, movies = (
        titles.keep(warehouse.table(name)) for name in combined.VIEW_SOURCES
    )
    cleaned = semi_join(tmdb.with_release_year_month(cleaned), touched, *TITLE_AND_YEAR)
    films = materialize(combined.films_with_rt(cleaned, movies))
    view_rows = combined.films_combined(films, ratings, study.rules)
    warehouse.replace(
        combined.VIEW_NAME, Allowlist.of(films.select("id")), view_rows, located=films
    )
