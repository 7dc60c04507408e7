"""Clean the scraped Rotten Tomatoes movie listings, then the reviews of the retained movies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, when

from nightreel.functions.dates import UNKNOWN_YEAR, source_timestamp, year_or_unknown
from nightreel.functions.genres import GenreBook, serialised_genres
from nightreel.functions.numbers import digits_as_number, number
from nightreel.functions.scores import normalized_score, score_form
from nightreel.functions.text import RT_NULL_TOKENS, flag
from nightreel.operators.conform import replace_null_tokens
from nightreel.operators.dedup import distinct_keys, first_per_key
from nightreel.operators.joins import Allowlist
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.schemas import LINE_NO, RT_MOVIE, RT_REVIEW

# Map source column names to their names in the clean schemas.
LISTING_RENAMES = {
    "id": "rt_id",
    "tomato_meter": "tomatometer",
    "release_date_theaters": "release_date",
    "runtime_minutes": "runtime",
    "genre": "genres",
    "box_office": "revenue",
}
REVIEW_RENAMES = {"id": "rt_id", "publicatio_name": "publication_name"}


def standardise_listings(
    listings: DataFrame, genres: GenreBook, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Standardise column names and nulls; add `release_date_year` (0 if unknown) and `in_genre`."""
    release_ts = source_timestamp("release_date_theaters", rules.date_formats)
    enriched = listings.withColumns(
        {
            "release_date_year": year_or_unknown(release_ts),
            "in_genre": genres.lists_target("genre"),
        }
    )
    return replace_null_tokens(enriched, RT_NULL_TOKENS).withColumnsRenamed(
        LISTING_RENAMES
    )


def movie_dedup_keys(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the SQL expressions that form the deduplication key for movie listings."""
    undated_slug = f"IF(release_date_year = {UNKNOWN_YEAR}, rt_id, NULL)"
    return [
        "title",
        "release_date_year",
        *([] if rules.merge_undated else [undated_slug]),
    ]


def clean_movies(
    listings: DataFrame, genres: GenreBook, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate and cast target-genre listings, keeping the first per key and its `line_no`."""
    dedup_keys = [expr(key) for key in movie_dedup_keys(rules)]
    movies = first_per_key(listings.filter("in_genre"), dedup_keys, [LINE_NO])
    typed_cols = {
        name: number(name) for name in ("runtime", "audience_score", "tomatometer")
    }
    typed_cols["revenue"] = digits_as_number("revenue")
    typed_cols["genre_ids"] = serialised_genres(genres.from_labels("genres"))
    return movies.withColumns(typed_cols).select(*RT_MOVIE.names, LINE_NO)


def get_movie_ids(listings: DataFrame) -> DataFrame:
    """Return the distinct `rt_id` values of target-genre listings, including dropped duplicates."""
    return distinct_keys(listings.filter("in_genre"), "rt_id")


def standardise_reviews(reviews: DataFrame) -> DataFrame:
    """Rename raw review columns and replace null tokens, leaving the values as strings."""
    return replace_null_tokens(reviews, RT_NULL_TOKENS).withColumnsRenamed(
        REVIEW_RENAMES
    )


def cast_reviews(
    reviews: DataFrame, *extra_cols: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cast standardised reviews to the clean schema, prepending any `extra_cols`."""
    typed_cols = {
        "creation_date": source_timestamp("creation_date", rules.date_formats),
        "is_top_critic": flag("is_top_critic"),
        "normalized_score": normalized_score("original_score"),
    }
    return reviews.withColumns(typed_cols).select(*extra_cols, *RT_REVIEW.names)


def clean_reviews(
    reviews: DataFrame, allowlist: Allowlist, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter raw reviews to allowlisted movies and cast them. Duplicate reviews are preserved."""
    return cast_reviews(allowlist.keep_early(standardise_reviews(reviews)), rules=rules)


def count_reviews_per_movie(reviews: DataFrame) -> DataFrame:
    """Count raw reviews per `rt_id`. Reviews with a null id form one group."""
    return (
        standardise_reviews(reviews).groupBy("rt_id").agg(count("*").alias("reviews"))
    )


def profile_raw_scores(reviews: DataFrame) -> DataFrame:
    """Return each distinct raw score with its format, normalised value and review count."""
    score_counts = reviews.groupBy("original_score").agg(count("*").alias("reviews"))
    return (
        replace_null_tokens(score_counts, RT_NULL_TOKENS)
        .dropna()
        .select(
            "original_score",
            score_form("original_score").alias("score_form"),
            normalized_score("original_score").alias("normalized_score"),
            "reviews",
        )
    )


def profile_raw_dates(
    listings: DataFrame, reviews: DataFrame, formats: Sequence[str]
) -> DataFrame:
    """Count each distinct raw date and report whether a default or fallback format parses it."""
    dates = listings.selectExpr(
        "'listings' AS source", "release_date_theaters AS date_text"
    ).union(reviews.selectExpr("'reviews'", "creation_date"))
    parse_status = (
        when(isnotnull(source_timestamp("date_text")), "default")
        .when(isnotnull("parsed_at"), "further")
        .otherwise("unparsed")
    )
    return (
        dates.filter(~col("date_text").isin(*RT_NULL_TOKENS))
        .groupBy("source", "date_text")
        .agg(count("*").alias("records"))
        .withColumn("parsed_at", source_timestamp("date_text", formats))
        .select(
            "source",
            "date_text",
            "records",
            parse_status.alias("date_form"),
            "parsed_at",
        )
    )
