"""Transform the raw TMDB collection into the loaded, clean, financial and genre tables."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    month,
    when,
)

from nightreel.functions.dates import decade_label, iso_day, year_or_unknown
from nightreel.functions.finance import budget_tier, roi
from nightreel.functions.genres import GenreBook
from nightreel.functions.text import TMDB_NULL_TOKENS
from nightreel.operators.conform import replace_null_tokens
from nightreel.operators.dedup import first_per_key
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.schemas import FILM, LINE_NO


def cleaning_filters(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the predicates that a clean film must satisfy, in reporting order."""
    return {
        "status": col("status") == rules.released_status,
        "date": F.expr("release_date <> ''"),
        "title": F.expr("title <> ''"),
        "votes": col("vote_count") >= rules.min_votes,
    }


def finance_filters(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the additional predicates that a film must satisfy for financial analysis."""
    return {name: col(name) > rules.money_floor for name in ("budget", "revenue")}


def is_clean(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a film is released and has a release date, a title and enough votes."""
    return reduce(and_, cleaning_filters(rules).values())


def has_finances(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether budget and revenue both exceed the threshold for placeholder values."""
    return reduce(and_, finance_filters(rules).values())


def standardise_missing_values(films: DataFrame) -> DataFrame:
    """Standardise missing values to null for strings and 0 for budget and revenue."""
    return replace_null_tokens(films, TMDB_NULL_TOKENS).fillna(0, ["budget", "revenue"])


def deduplicate_films(collection: DataFrame) -> DataFrame:
    """Deduplicate by film id, keeping the first row, and standardise missing values."""
    return standardise_missing_values(
        first_per_key(collection, ["id"], [LINE_NO]).select(FILM.names)
    )


def clean_films(films: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the loaded films that pass all cleaning filters."""
    return films.filter(is_clean(rules))


def select_financial_films(films: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select clean films with valid financials and add `roi`, `decade` and `budget_tier`."""
    return films.filter(has_finances(rules)).withColumns(_finance_columns(rules))


def classify_films(films: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `is_clean`, `is_financial` and the finance columns (null unless `is_financial`)."""
    clean_condition = is_clean(rules)
    flagged = films.withColumns(
        {
            "is_clean": coalesce(clean_condition, lit(False)),
            "is_financial": coalesce(clean_condition & has_finances(rules), lit(False)),
        }
    )
    is_financial = col("is_financial")
    return flagged.withColumns(
        {
            name: when(is_financial, expr)
            for name, expr in _finance_columns(rules).items()
        }
    )


def build_genre_bridge(films: DataFrame, genres: GenreBook) -> DataFrame:
    """Return one row per film and genre tag. Drop unknown and excluded codes; keep duplicates."""
    tags = inline(genres.from_codes("genre_ids")).alias("genre_id", "genre_name")
    return films.select(col("id").alias("film_id"), tags)


def explode_genres(
    films: DataFrame,
    genres: GenreBook,
    *,
    with_target: bool = True,
    repeats: bool = False
) -> DataFrame:
    """Explode films to one row per `genre_name`, avoiding the shuffle of a bridge table join."""
    names = genres.names("genre_ids", with_target=with_target)
    return films.withColumn(
        "genre_name", explode(names if repeats else array_distinct(names))
    )


def with_release_year_month(films: DataFrame) -> DataFrame:
    """Add `release_year` and `release_month`, which are 0 and null for missing or invalid dates."""
    date = iso_day("release_date")
    return films.withColumns(
        {"release_year": year_or_unknown(date), "release_month": month(date)}
    )


def _finance_columns(rules: Rules) -> dict[str, Column]:
    budget = col("budget")
    return {
        "roi": roi(budget, col("revenue")),
        "decade": decade_label("release_date"),
        "budget_tier": budget_tier(budget, rules),
    }
