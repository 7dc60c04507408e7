"""Filter IMDb titles to the target genre and link them to ratings by id, then by fuzzy title."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull, lit

from nightreel.functions.genres import GenreBook, serialised_genres
from nightreel.functions.numbers import number, parse_integer_or_zero
from nightreel.functions.text import IMDB_NULL_TOKENS
from nightreel.operators.conform import replace_null_tokens, union_all
from nightreel.operators.fuzzy import best_match_join
from nightreel.operators.joins import Allowlist, semi_join, anti_join
from nightreel.operators.rematch import Offers, find_changed_matches
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.sources.workspace import materialize_and_measure

# Maps column names in the IMDb dump to their names in the clean tables.
TITLE_RENAMES = {"tconst": "imdb_id", "primary_title": "title"}

_TITLE_COLUMNS = ["imdb_id", "title", "release_date_year", "genres", "runtime_minutes"]


class IdMatchResult(NamedTuple):
    """The result of matching titles and ratings by id.

    Attributes:
        exact: titles joined to the rating with the same id.
        unrated: titles with no id match.
        offers: fuzzy match candidates, i.e. unmatched ratings with a non-null title.
        has_offers: whether `offers` is non-empty.
        is_searchable: whether fuzzy matching applies; can be true even with no candidates.
    """

    exact: DataFrame
    unrated: DataFrame
    offers: DataFrame
    has_offers: bool
    is_searchable: bool


class LinkageResult(NamedTuple):
    """The output of `link_ratings` with suggestions enabled, and the candidates it considered."""

    links: DataFrame
    candidates: DataFrame


def cast_titles(basics: DataFrame) -> DataFrame:
    """Conform raw titles to have `imdb_id`, `title` and `release_date_year` (0 if unknown)."""
    typed = basics.withColumn(
        "release_date_year", parse_integer_or_zero("start_year", "int")
    )
    return replace_null_tokens(typed, IMDB_NULL_TOKENS).withColumnsRenamed(
        TITLE_RENAMES
    )


def standardise_titles(basics: DataFrame, genres: GenreBook) -> DataFrame:
    """Cast all titles and flag those in the target genre with `in_genre`."""
    return cast_titles(basics.withColumn("in_genre", genres.lists_target("genres")))


def match_by_id(titles: DataFrame, ratings: DataFrame) -> IdMatchResult:
    """Match in-genre titles to ratings by id. One full join also yields the unmatched rows."""
    inputs = (titles, ratings)
    has_title_column = "title" in ratings.columns
    titles = titles.filter("in_genre").select(_TITLE_COLUMNS)
    ratings = replace_null_tokens(ratings, IMDB_NULL_TOKENS).selectExpr(
        "tconst AS rating_id",
        f"{'title' if has_title_column else 'string(NULL)'} AS best_match",
        "average_rating",
        "num_votes",
    )
    # The ids share a prefix, so the join sorts much faster with their hash as the first join key.
    join_condition = expr("hash(imdb_id) = hash(rating_id) AND imdb_id = rating_id")
    joined, metrics = materialize_and_measure(
        titles.withColumn("is_title", lit(True))
        .join(ratings, join_condition, "full")
        .filter("is_title OR best_match IS NOT NULL"),
        candidates=count_if(isnull("is_title")),
    )
    exact = joined.filter("is_title AND rating_id IS NOT NULL").drop("is_title")
    unrated = joined.filter("is_title AND rating_id IS NULL").select(_TITLE_COLUMNS)
    candidates = joined.filter("is_title IS NULL")
    has_candidates = bool(metrics["candidates"])
    is_searchable = has_candidates or has_unmatched_ratings(*inputs)
    return IdMatchResult(
        exact,
        unrated,
        candidates.select(ratings.columns),
        has_candidates,
        is_searchable,
    )


def has_unmatched_ratings(titles: DataFrame, ratings: DataFrame) -> bool:
    """Return whether `ratings` has a `title` column and an id that matches no in-genre title."""
    title_ids = titles.filter("in_genre").selectExpr("imdb_id AS tconst")
    return (
        "title" in ratings.columns
        and not ratings.join(title_ids, "tconst", "left_anti").isEmpty()
    )


def link_ratings(
    id_matches: IdMatchResult, rules: Rules = DEFAULT_RULES, *, suggest: bool = False
) -> DataFrame:
    """Return one row per title, with its rating and how it was matched.

    `match_kind` is `exact` for an id match. Other titles are matched to the candidate with the
    most similar title: `fuzzy` if its `score` reaches `rules.match_score`, otherwise null.
    `needs_review` flags the titles for which fuzzy matching failed. With `suggest`, they keep the
    best candidate in `best_match` if it scores at least `rules.review_score`.
    """
    if id_matches.has_offers:
        min_score = rules.suggestion_score if suggest else rules.match_score
        fuzzy_results = best_match_join(
            id_matches.unrated,
            id_matches.offers,
            "title",
            "best_match",
            min_score,
            tie_break=["rating_id"],
        )
    else:
        fuzzy_results = id_matches.unrated.withColumn("score", expr("double(NULL)"))
    links = _with_match_kind(id_matches.exact, fuzzy_results, rules)
    return links.withColumn("needs_review", _needs_review(id_matches.is_searchable))


def find_changed_links(
    stored: LinkageResult,
    changed_ids: Allowlist,
    id_matches: IdMatchResult,
    is_searchable: bool,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally recompute links for `changed_ids` and any other titles that may be affected.

    `id_matches` holds the current titles and ratings for those ids. All other data is assumed
    unchanged since the linkage was stored. A record redelivered with the same title reuses its
    previous fuzzy match result. `is_searchable` applies to the whole catalogue.
    """
    non_exact_links = stored.links.filter("match_kind IS DISTINCT FROM 'exact'")
    previous_results = non_exact_links.drop("match_kind", "needs_review")
    title_ids = changed_ids.under("imdb_id")
    rating_ids = changed_ids.under("rating_id")
    join_keys = ["imdb_id", "title"]
    match_lookup = title_ids.keep(previous_results).select(
        *join_keys, *id_matches.offers.columns, "score"
    )
    reused = id_matches.unrated.join(match_lookup, join_keys)

    replaced = rating_ids.keep(stored.candidates).select(id_matches.offers.columns)
    candidates = Offers.after(
        rating_ids.drop(stored.candidates), replaced, id_matches.offers
    )
    existing_results = title_ids.drop(previous_results).unionByName(reused)
    new_titles = id_matches.unrated.join(match_lookup, join_keys, "left_anti")
    rematched = find_changed_matches(
        existing_results,
        new_titles,
        candidates,
        "title",
        "best_match",
        rules.suggestion_score,
        "rating_id",
    )

    # All unmatched titles enter the review queue when the first unmatched rating appears, and
    # leave it when the last one is gone.
    review_changes = title_ids.drop(
        non_exact_links.filter(col("needs_review") != _needs_review(is_searchable))
    )
    carried_over = reused.union(review_changes.select(reused.columns))
    fuzzy_results = rematched.unionByName(anti_join(carried_over, rematched, "imdb_id"))
    links = _with_match_kind(id_matches.exact, fuzzy_results, rules)
    return links.withColumn("needs_review", _needs_review(is_searchable))


def prune_unrated_titles(id_matches: IdMatchResult, films: DataFrame) -> IdMatchResult:
    """Drop unrated titles that cannot join to any film, to avoid costly fuzzy matching on them."""
    film_keys = films.selectExpr("title", "release_year AS release_date_year")
    return id_matches._replace(
        unrated=semi_join(id_matches.unrated, film_keys, *film_keys.columns)
    )


def select_rated_titles(links: DataFrame, genres: GenreBook) -> DataFrame:
    """Return the titles that have a rating, with typed vote columns and a serialised genre list."""
    return links.filter("match_kind IS NOT NULL").select(
        "imdb_id",
        "title",
        "release_date_year",
        serialised_genres(genres.from_labels("genres")).alias("genre_ids"),
        number("runtime_minutes").alias("runtime"),
        number("average_rating").alias("vote_average"),
        parse_integer_or_zero("num_votes", "bigint").alias("vote_count"),
        "match_kind",
    )


def select_fuzzy_matches(links: DataFrame) -> DataFrame:
    """Return the fuzzy matches, each with the matched title and its similarity score."""
    fuzzy = links.filter("match_kind = 'fuzzy'")
    return fuzzy.select("imdb_id", "title", "rating_id", "best_match", "score")


def build_review_queue(links: DataFrame) -> DataFrame:
    """Return the titles needing manual review, each with a suggested match or `''` and score 0."""
    queue = links.filter("needs_review").select(
        "imdb_id", "title", "best_match", "score"
    )
    return queue.fillna({"best_match": "", "score": 0.0})


def _with_match_kind(
    exact: DataFrame, fuzzy_results: DataFrame, rules: Rules
) -> DataFrame:
    match_kind_expr = f"IF(score >= {rules.match_score:d}, 'fuzzy', NULL) AS match_kind"
    exact_links = exact.selectExpr("*", "'exact' AS match_kind")
    return union_all([exact_links, fuzzy_results.selectExpr("*", match_kind_expr)])


def _needs_review(is_searchable: bool) -> Column:
    return expr(f"{is_searchable} AND title IS NOT NULL AND match_kind IS NULL")
