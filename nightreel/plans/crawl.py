"""Transform a saved TMDB crawl: discovery pages listing films, and one detail response per request.

The crawl runs one sweep per release year, then a broad sweep that also finds undated films.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    inline_outer,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from nightreel.functions.genres import join_genre_codes
from nightreel.functions.json_bodies import complete_object
from nightreel.operators.dedup import distinct_keys, first_per_key
from nightreel.plans import tmdb
from nightreel.schemas import (
    DETAIL_BODY,
    DETAIL_FIELDS,
    DISCOVERY_FIELDS,
    FILM,
    build_page_body_schema,
)
from nightreel.sources.workspace import materialize

# The fields of a stored film that change from crawl to crawl.
VOTE_FIELDS = ("popularity", "vote_average", "vote_count")


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages without a parsable results array, each with a `reason`."""
    page = complete_object("body", build_page_body_schema(["id"]))
    reason = (
        when(expr("coalesce(body, '') = ''"), "no body")
        .when(isnull(page), "not one complete JSON object")
        .otherwise("no results array")
    )
    return (
        pages.filter(isnull(page["results"])).withColumn("reason", reason).drop("body")
    )


def explode_page_results(
    pages: DataFrame, fields: list[str] = DISCOVERY_FIELDS
) -> DataFrame:
    """Return one row per result with a non-null id, with the given fields and page metadata.

    To deduplicate, keep the row with the lowest `precedence`: a film's last occurrence in the year
    sweep or, failing that, its first in the broad sweep. Pages from any other sweep are ignored.
    """
    results = complete_object("body", build_page_body_schema(fields))["results"]
    precedence = expr(
        "IF(sweep = 'year',"
        " named_struct('sweep', 0, 'page', -1 - fetch_no, 'place', -place),"
        " named_struct('sweep', 1, 'page', fetch_no, 'place', place)) AS precedence"
    )
    return (
        pages.filter("sweep IN ('year', 'broad')")
        .select(
            "sweep",
            "fetch_no",
            "fetched_at",
            posexplode(results).alias("place", "film"),
        )
        .filter("film.id IS NOT NULL")
        .select("film.*", "sweep", "fetch_no", "fetched_at", precedence)
    )


def discovered_films(pages: DataFrame) -> DataFrame:
    """Deduplicate page results by film id, keeping the selected row's `sweep` and `fetch_no`."""
    deduplicated = first_per_key(explode_page_results(pages), ["id"], ["precedence"])
    return deduplicated.select(*DISCOVERY_FIELDS, "sweep", "fetch_no")


def flatten_details(details: DataFrame) -> DataFrame:
    """Extract the seven detail fields from each film's first successful, complete response."""
    detail = complete_object("body", DETAIL_BODY)
    valid_responses = details.filter("http_status = 200").select(
        "film_id", "fetch_no", inline(array_compact(array(detail)))
    )
    flattened = valid_responses.selectExpr(
        "film_id",
        "fetch_no",
        "coalesce(budget, 0) AS budget",
        "coalesce(revenue, 0) AS revenue",
        "runtime",
        "concat_ws('|', production_companies.name) AS production_companies",
        "concat_ws('|', production_countries.iso_3166_1) AS production_countries",
        "concat_ws('|', array_remove(spoken_languages.iso_639_1, '')) AS spoken_languages",
        "coalesce(status, '') AS status",
    )
    return first_per_key(flattened, ["film_id"], ["fetch_no"]).drop("fetch_no")


def build_new_films(
    discovered: DataFrame, details: DataFrame, stored: DataFrame
) -> DataFrame:
    """Build collection rows for the discovered films whose `id` is not stored yet.

    Only those films' raw `details` are parsed. A film without a valid response is kept, with all
    seven detail fields null.
    """
    new_films = materialize(
        discovered.join(distinct_keys(stored, "id"), "id", "left_anti")
    )
    new_details = details.join(
        new_films.selectExpr("id AS film_id"), "film_id", "left_semi"
    )
    return _build_collection_rows(
        new_films, flatten_details(new_details), "left"
    ).select(FILM.names)


def build_film_upserts(
    stored: DataFrame, discovered: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the films that a crawl inserts or updates, with their merged values and `outcome`.

    A stored film has its vote fields updated, and its details backfilled if it has none.
    """
    crawled = materialize(
        tmdb.standardise_missing_values(
            _build_collection_rows(discovered, details, "full")
        )
    )
    # If the crawl is small, Spark broadcasts its ids and avoids shuffling the stored table.
    existing = stored.select(FILM.names).join(crawled.select("id"), "id", "left_semi")
    is_new = expr("old.id IS NULL")
    use_new_details = expr("old.id IS NULL OR (old.status IS NULL AND has_details)")

    def merge_column(name: str) -> Column:
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        if name in VOTE_FIELDS:
            return coalesce(new, old).alias(name)
        use_new_value = use_new_details if name in DETAIL_FIELDS else is_new
        return when(use_new_value, new).otherwise(old).alias(name)

    return (
        crawled.alias("new")
        .join(existing.alias("old"), expr("new.id = old.id"), "left")
        .filter("is_discovered OR old.id IS NOT NULL")
        .select(
            struct(*map(merge_column, FILM.names)).alias("after"),
            struct("old.*").alias("before"),
            when(is_new, "inserted").otherwise("updated").alias("outcome"),
        )
        .filter("NOT after <=> before")
        .select("after.*", "outcome")
    )


def compute_sweep_coverage(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Count pages, discovered films and new films per sweep and year, with TMDB's reported total."""
    group_keys = ["sweep", "sweep_year"]
    page = complete_object("body", build_page_body_schema(["id"]))
    # A page without results keeps one row, and each page is counted on its first row only.
    results = pages.select(*group_keys, inline_outer(array(page))).select(
        *group_keys,
        "total_results",
        isnull("results").alias("is_unusable"),
        posexplode_outer("results.id").alias("place", "id"),
    )
    per_film = results.groupBy(*group_keys, "id").agg(
        expr("count_if(coalesce(place, 0) = 0) AS pages"),
        count_if("is_unusable").alias("unusable_pages"),
        count("id").alias("sightings"),
        expr("max(total_results) FILTER (WHERE NOT is_unusable) AS reported_total"),
    )
    return (
        with_is_new(per_film, distinct_keys(stored, "id"))
        .groupBy(group_keys)
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("unusable_pages").alias("unusable_pages"),
            F.sum("sightings").alias("sightings"),
            count("id").alias("films"),
            expr("count_if(is_new AND id IS NOT NULL) AS new_films"),
            F.max("reported_total").alias("reported_total"),
        )
    )


def with_is_new(films: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Add `is_new`, true where the film's `id` is not in `stored_ids`, which must be distinct."""
    existing_ids = stored_ids.withColumn("is_new", lit(False))
    return films.join(existing_ids, "id", "left").fillna(True, ["is_new"])


def _build_collection_rows(
    discovered: DataFrame, details: DataFrame, how: str
) -> DataFrame:
    films = discovered.withColumns(
        {"genre_ids": join_genre_codes(col("genre_ids")), "is_discovered": lit(True)}
    )
    film_details = details.withColumnRenamed("film_id", "id").withColumn(
        "has_details", lit(True)
    )
    flags = ["is_discovered", "has_details"]
    return (
        films.join(film_details, "id", how)
        .select(*FILM.names, *flags)
        .fillna(False, flags)
    )
