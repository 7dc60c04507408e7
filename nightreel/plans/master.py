"""Build one master record per film by merging the highest-priority record from each catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, expr

from nightreel.functions.dates import UNKNOWN_YEAR
from nightreel.functions.numbers import number
from nightreel.operators.conform import union_all
from nightreel.operators.joins import semi_join
from nightreel.plans import tmdb
from nightreel.schemas import LINE_NO

# Sources in priority order, each with the source-specific fields it adds to a master record.
_SOURCE_FIELDS = {
    "tmdb": ("tmdb_id", "budget", "revenue"),
    "imdb": ("imdb_id", "imdb_vote_average", "imdb_vote_count"),
    "rt": ("rt_id", "tomatometer", "audience_score", "director", "distributor"),
}
_SHARED_FIELDS = ("title", "release_year", "runtime")


def union_source_records(
    tmdb_films: DataFrame,
    imdb_titles: DataFrame,
    imdb_ratings: DataFrame,
    rt_listings: DataFrame,
) -> DataFrame:
    """Union all catalogues' in-genre records into a common schema, with unknown values as null.

    Within a catalogue, the record with the lowest `precedence` takes priority.
    """
    tmdb_records = tmdb.with_release_year_month(tmdb_films).selectExpr(
        "'tmdb' AS source",
        "string(id) AS source_key",
        *_SHARED_FIELDS,
        "id AS tmdb_id",
        "nullif(budget, 0) AS budget",
        "nullif(revenue, 0) AS revenue",
        "vote_count AS votes",
        "id AS place",
    )
    year = expr("release_date_year AS release_year")
    runtime = number("runtime_minutes")
    votes = imdb_ratings.selectExpr(
        "imdb_id", "vote_average AS imdb_vote_average", "vote_count AS imdb_vote_count"
    )
    imdb_records = (
        imdb_titles.filter("in_genre")
        .select("imdb_id", "title", year, runtime.alias("runtime"))
        .join(votes, "imdb_id", "left")
        .selectExpr(
            "*", "'imdb' AS source", "imdb_id AS source_key", "imdb_vote_count AS votes"
        )
    )
    numeric_columns = (
        number(name).alias(name)
        for name in ("runtime", "tomatometer", "audience_score")
    )
    rt_records = (
        rt_listings.filter("in_genre")
        .select(
            "title", year, "rt_id", "director", "distributor", LINE_NO, *numeric_columns
        )
        .withColumnRenamed(LINE_NO, "place")
        .selectExpr("*", "'rt' AS source", "string(place) AS source_key")
    )
    derived_columns = {
        "record_id": concat_ws(":", "source", "source_key"),
        "release_year": expr(f"nullif(release_year, {UNKNOWN_YEAR})"),
        "runtime": expr("nullif(runtime, 0)"),
        "precedence": expr(
            "(votes IS NULL AS unvoted, ~votes AS fewer, place, source_key)"
        ),
    }
    return (
        union_all([tmdb_records, imdb_records, rt_records])
        .withColumns(derived_columns)
        .drop("votes", "place")
    )


def build_master_records(members: DataFrame) -> DataFrame:
    """Merge source records into one master record per `cluster_id`.

    Title, year and runtime are coalesced across each catalogue's highest-priority record.
    `is_ambiguous` flags clusters with multiple TMDB films or IMDb titles. Partial aggregation
    before the shuffle lets this handle clusters of any size.
    """
    preferred_records = [
        expr(
            f"min_by(({', '.join(_SHARED_FIELDS + fields)}), precedence)"
            f" FILTER (WHERE source = '{source}') AS {source}"
        )
        for source, fields in _SOURCE_FIELDS.items()
    ]
    is_ambiguous = expr("count(tmdb_id) > 1 OR count(imdb_id) > 1 AS is_ambiguous")
    shared_columns = (
        f"coalesce({', '.join(f'{source}.{name}' for source in _SOURCE_FIELDS)}) AS {name}"
        for name in _SHARED_FIELDS
    )
    source_columns = (
        f"{source}.{name} AS {name}"
        for source in _SOURCE_FIELDS
        for name in _SOURCE_FIELDS[source]
    )
    return (
        members.groupBy("cluster_id")
        .agg(count("*").alias("cluster_size"), *preferred_records, is_ambiguous)
        .selectExpr(
            "cluster_id",
            "cluster_size",
            *shared_columns,
            *source_columns,
            "is_ambiguous",
        )
    )


def build_crosswalk(members: DataFrame) -> DataFrame:
    """Map each source record to the `cluster_id` of its master record."""
    return members.select("record_id", "source", "source_key", "cluster_id")


def find_ambiguous_members(members: DataFrame, master: DataFrame) -> DataFrame:
    """Return the records in ambiguous clusters, with the fields needed for manual review."""
    ambiguous_members = semi_join(members, master.filter("is_ambiguous"), "cluster_id")
    return ambiguous_members.select(
        "cluster_id", "record_id", *_SHARED_FIELDS, "rt_id", "director"
    )
