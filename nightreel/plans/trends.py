"""Compute trends in production countries and co-genres (genres that co-occur with the target).

Films are pre-aggregated, so windows and joins process only counts per year, genre or country.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    format_string,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    try_element_at,
    when,
    year,
)

from nightreel.functions.dates import decade_label, iso_day
from nightreel.functions.genres import GenreBook
from nightreel.functions.literals import typed_literal
from nightreel.functions.statistics import percentage
from nightreel.functions.text import pipe_list
from nightreel.plans import tmdb
from nightreel.sources.workspace import materialize

MAX_MIXED_GENRES = 22

_MAX_YEAR = 9999
_ANY_GENRE = ""


def explode_countries(films: DataFrame) -> DataFrame:
    """Explode films to one row per distinct production `country`, defaulting to `unknown`."""
    countries = array_distinct(pipe_list("production_countries"))
    return films.withColumn("country", explode_outer(countries)).fillna(
        "unknown", ["country"]
    )


def compute_country_share(films: DataFrame) -> DataFrame:
    """Count dated films per decade and country, with each count's share of the decade's sum."""
    dated = films.withColumn("decade", _decade_or_null()).filter("decade IS NOT NULL")
    counts = (
        explode_countries(dated)
        .groupBy("decade", "country")
        .agg(count("*").alias("films"))
    )
    return counts.withColumn("share_pct", _window_share("films", "decade"))


def co_genre_share(films: DataFrame, genres: GenreBook) -> DataFrame:
    """Compute each co-genre's share of all co-genre tags, the baseline for subgenre cycles."""
    tags = tmdb.explode_genres(
        _count_by_genre_list(films), genres, with_target=False, repeats=True
    )
    counts = tags.groupBy("genre_name").agg(F.sum("films").alias("tags"))
    return counts.withColumn("share_pct", _window_share("tags"))


def compute_tag_density(films: DataFrame, genres: GenreBook) -> DataFrame:
    """Summarise tags per film in one row, with and without the target and excluded genres."""
    genre_lists = _count_by_genre_list(films).withColumns(
        {
            "tags": size(genres.names("genre_ids")),
            "co_tags": size(genres.names("genre_ids", with_target=False)),
            "is_excluded": array_contains(
                pipe_list("genre_ids"), genres.rules.excluded_genre
            ),
        }
    )
    per_film = {
        "films": "1",
        "tags": "tags",
        "tagged_films": "int(tags > 0)",
        "co_genre_tags": "co_tags",
        "tv_movie_films": "int(is_excluded)",
    }
    agg_exprs = [
        f"coalesce(sum(films * {expr}), 0) AS {name}" for name, expr in per_film.items()
    ]
    return genre_lists.selectExpr(*agg_exprs).selectExpr(
        "*",
        "try_divide(tags + tv_movie_films, films) AS tags_per_film",
        "try_divide(co_genre_tags, films) AS co_genres_per_film",
    )


def compute_subgenre_cycles(films: DataFrame, genres: GenreBook) -> DataFrame:
    """Compute each co-genre's share per decade, its baseline share and their ratio, `lift`.

    The baseline includes undated films, which go through the same aggregation with a null decade.
    """
    counts = (
        _count_by_genre_list(films, _decade_or_null().alias("decade"))
        .withColumn("names", genres.names("genre_ids", with_target=False))
        .select("*", posexplode("names").alias("place", "genre_name"))
        .groupBy("decade", "genre_name")
        .agg(
            F.expr(
                "sum(IF(array_position(names, genre_name) = place + 1, films, 0)) AS films"
            ),
            F.sum("films").alias("tags"),
        )
    )
    baseline = percentage(_window_total("tags", "genre_name"), _window_total("tags"))
    return (
        counts.withColumns(
            {"share_pct": _window_share("films", "decade"), "baseline_pct": baseline}
        )
        .filter("decade IS NOT NULL")
        .withColumn("lift", F.expr("share_pct / baseline_pct"))
        .drop("tags")
    )


def clean_events(timeline: DataFrame) -> DataFrame:
    """Drop events with an invalid year range and clamp the rest. A null end becomes `_MAX_YEAR`."""
    events = timeline.filter("start_year <= coalesce(end_year, start_year)")
    return events.selectExpr(
        "event_id",
        "event_name",
        "greatest(start_year, 0) AS start_year",
        f"least(end_year, {_MAX_YEAR}) AS end_year",
    )


def overlay_timeline(cycles: DataFrame, timeline: DataFrame) -> DataFrame:
    """Left join the subgenre cycles to the events that overlap each decade."""
    event_decades = (
        clean_events(timeline)
        .filter("start_year <= end_year")
        .selectExpr(
            "*", "explode(sequence(start_year div 10, end_year div 10)) AS tens"
        )
        .withColumn("decade", format_string("%03d0s", "tens"))
    )
    return cycles.join(event_decades, "decade", "left").select(
        "decade", "genre_name", "event_id", "event_name", "films", "share_pct", "lift"
    )


def count_genres_by_year(films: DataFrame, genres: GenreBook) -> DataFrame:
    """Count each release year's total `films` and its `genre_films` for each co-genre.

    Every year has a row for every co-genre, even when the count is 0.
    """
    genre_lists = _count_by_genre_list(
        films, year(iso_day("release_date")).alias("year")
    )
    co_genre_names = typed_literal(
        [genre.name for genre in genres.co_genres], "array<string>"
    )
    return (
        genre_lists.filter("year IS NOT NULL")
        .withColumn("names", genres.names("genre_ids"))
        .withColumn("genre_name", explode(co_genre_names))
        .groupBy("year", "genre_name")
        .agg(
            F.sum("films").alias("films"),
            F.expr(
                "sum(IF(array_contains(names, genre_name), films, 0)) AS genre_films"
            ),
        )
    )


def compute_event_lift(
    films: DataFrame, timeline: DataFrame, genres: GenreBook
) -> DataFrame:
    """Compare each co-genre's share of releases during an event with its share in other years."""
    yearly_counts = count_genres_by_year(films, genres)
    genre_totals = yearly_counts.groupBy("genre_name").agg(
        F.sum("films").alias("all_films"), F.sum("genre_films").alias("all_genre_films")
    )
    co_genre_names = typed_literal(
        [genre.name for genre in genres.co_genres], "array<string>"
    )
    events = clean_events(timeline).withColumn("event_genre", explode(co_genre_names))
    join_condition = F.expr(
        "event_genre = genre_name AND year BETWEEN start_year AND end_year"
    )
    event_counts = (
        events.join(yearly_counts, join_condition, "left")
        .groupBy("event_id", col("event_genre").alias("genre_name"))
        .agg(
            F.expr("coalesce(sum(films), 0) AS event_films"),
            F.expr("coalesce(sum(genre_films), 0) AS genre_films"),
        )
    )
    outside_pct = percentage(
        F.expr("all_genre_films - genre_films"), F.expr("all_films - event_films")
    )
    return (
        event_counts.join(genre_totals.filter("all_genre_films > 0"), "genre_name")
        .select(
            *event_counts.columns,
            percentage("genre_films", "event_films").alias("during_pct"),
            outside_pct.alias("outside_pct"),
        )
        .withColumn("lift", try_divide("during_pct", "outside_pct"))
    )


def find_frequent_genre_sets(
    films: DataFrame, genres: GenreBook, min_per_mille: int = 2
) -> DataFrame:
    """Find frequent itemsets of two or more co-genres, with their support and lift.

    `min_per_mille` is the minimum support per 1,000 films. Subsets are enumerated per distinct
    genre set rather than per film, so after the first aggregation the cost depends only on the
    genre list. The support of the empty set is the total film count.
    """
    if len(genres.co_genres) > MAX_MIXED_GENRES:
        raise ValueError(f"mixes can be listed for at most {MAX_MIXED_GENRES} genres")
    names = sort_array(array_distinct(genres.names("genre_ids", with_target=False)))
    genre_sets = (
        _count_by_genre_list(films)
        .groupBy(names.alias("names"))
        .agg(F.sum("films").alias("films"))
    )
    support_counts = materialize(
        genre_sets.selectExpr(
            "*", "explode(sequence(0L, shiftleft(1L, size(names)) - 1)) AS choice"
        )
        .selectExpr(
            "filter(names, (name, place) -> getbit(choice, place) = 1) AS mix", "films"
        )
        .groupBy("mix")
        .agg(F.sum("films").alias("films"))
    )
    support_lookup = support_counts.filter("size(mix) < 2").selectExpr(
        "map_from_entries(collect_list((concat_ws('', mix), films)))"
    )
    return (
        support_counts.filter("size(mix) > 1")
        .withColumn("holding", support_lookup.scalar())
        .withColumn("total", try_element_at("holding", lit(_ANY_GENRE)))
        .filter(f"1000 * films >= {min_per_mille:d} * total")
        .selectExpr(
            "array_join(mix, '|') AS genres",
            "size(mix) AS genre_count",
            "films",
            "100D * films / total AS support_pct",
            "aggregate(mix, films / total, (lift, name) -> lift * total / holding[name]) AS lift",
        )
    )


def _count_by_genre_list(films: DataFrame, *group_cols: Column) -> DataFrame:
    """Count films per distinct genre list, so each list is parsed once rather than per film."""
    return films.groupBy(*group_cols, "genre_ids").agg(count("*").alias("films"))


def _decade_or_null() -> Column:
    return when(isnotnull(iso_day("release_date")), decade_label("release_date"))


def _window_total(count_col: str, *partition_cols: str) -> Column:
    return F.sum(count_col).over(Window.partitionBy(*partition_cols))


def _window_share(count_col: str, *partition_cols: str) -> Column:
    return percentage(count_col, _window_total(count_col, *partition_cols))
