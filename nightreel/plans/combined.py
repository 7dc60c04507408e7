"""Join the three catalogues. They share no id, so the join key is the exact title and year.

A film matches at most one RT movie, but any number of IMDb titles. Only the combined view lists
those pairs. Analyses use one row per film, weighted by its number of pairs, so a common title
shared by many films and many IMDb titles does not cause a join explosion.

`films` always refers to the result of `films_with_rt`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from nightreel.functions.dates import UNKNOWN_YEAR, decade_label
from nightreel.functions.finance import roi
from nightreel.operators.joins import many_to_many_join, skew_join
from nightreel.plans import tmdb
from nightreel.rules import DEFAULT_RULES, Rules

VIEW_NAME = "films_combined"
VIEW_SOURCES = ("films_clean", "imdb_ratings", "rt_movies")
TITLE_AND_YEAR = ["title", "release_year"]

_FILM_COLUMNS = [
    "id",
    "title",
    "release_date",
    "original_language",
    "production_countries",
    "genre_ids",
    "budget",
    "revenue",
]
_MOVIE_COLUMNS = ["rt_id", "tomatometer", "audience_score", "distributor"]
_HAS_BOTH_SCORES = "critic_audience_delta IS NOT NULL"


def select_with_join_keys(catalogue: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `TITLE_AND_YEAR` and `columns` from clean IMDb or RT rows where both keys are known."""
    joinable = catalogue.filter(
        f"title IS NOT NULL AND release_date_year <> {UNKNOWN_YEAR}"
    )
    return joinable.select("title", expr("release_date_year AS release_year"), *columns)


def films_with_rt(clean_films: DataFrame, rt_movies: DataFrame) -> DataFrame:
    """Left-join each clean film to its RT movie for analysis, flagging matches with `has_rt`."""
    films = tmdb.with_release_year_month(clean_films.select(_FILM_COLUMNS))
    movies = select_with_join_keys(
        rt_movies, *_MOVIE_COLUMNS, lit(True).alias("has_rt")
    )
    return skew_join(films, movies, TITLE_AND_YEAR, "left").withColumns(
        {
            "has_rt": isnotnull("has_rt"),
            "critic_audience_delta": expr("tomatometer - audience_score"),
        }
    )


def films_combined(
    films: DataFrame, imdb_ratings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per film and matching IMDb title, retaining films missing from a catalogue."""
    titles = select_with_join_keys(
        imdb_ratings,
        "imdb_id",
        expr("vote_average AS imdb_vote_average"),
        expr("vote_count AS imdb_vote_count"),
    )
    has_enough_votes = f"coalesce(imdb_vote_count > {rules.reception_votes:d}, false)"
    return many_to_many_join(films, titles, TITLE_AND_YEAR).select(
        "id",
        "title",
        "release_date",
        "release_year",
        "release_month",
        "original_language",
        "production_countries",
        "budget",
        "revenue",
        roi(col("budget"), col("revenue")).alias("roi"),
        "imdb_id",
        "imdb_vote_average",
        "imdb_vote_count",
        *_MOVIE_COLUMNS,
        "critic_audience_delta",
        expr(f"{_HAS_BOTH_SCORES} AND {has_enough_votes} AS in_reception"),
    )


def filter_scored_films(films: DataFrame) -> DataFrame:
    """Return the films whose RT movie has both a critic and an audience score."""
    return films.filter(_HAS_BOTH_SCORES)


def reception_films(
    films: DataFrame, imdb_ratings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the scored films with IMDb matches above the vote threshold, counted in `view_rows`."""
    eligible_titles = select_with_join_keys(
        imdb_ratings.filter(col("vote_count") > rules.reception_votes)
    )
    match_counts = eligible_titles.groupBy(TITLE_AND_YEAR).agg(
        count("*").alias("view_rows")
    )
    return skew_join(filter_scored_films(films), match_counts, TITLE_AND_YEAR, "inner")


def compute_match_coverage(
    films: DataFrame, imdb_ratings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count, per decade, the films matched in each catalogue and those with several IMDb matches."""
    match_counts = (
        select_with_join_keys(imdb_ratings, "vote_count")
        .groupBy(TITLE_AND_YEAR)
        .agg(count("*").alias("namesakes"), F.max("vote_count").alias("most_votes"))
    )
    conditions = {
        "films": "true",
        "with_imdb": "has_imdb",
        "with_rt": "has_rt",
        "with_both": "has_imdb AND has_rt",
        "with_neither": "NOT (has_imdb OR has_rt)",
        "multiplied": "namesakes > 1",
        "reception_films": f"{_HAS_BOTH_SCORES} AND most_votes > {rules.reception_votes:d}",
    }
    return (
        skew_join(films, match_counts, TITLE_AND_YEAR, "left")
        .withColumn("has_imdb", isnotnull("namesakes"))
        .groupBy(decade_label("release_date").alias("decade"))
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
