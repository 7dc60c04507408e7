"""Data-quality reports: what each stage dropped, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    rlike,
    when,
    xxhash64,
)

from nightreel.functions.dates import UNKNOWN_YEAR
from nightreel.functions.genres import (
    GenreBook,
    join_genre_codes,
    split_labels,
    serialised_genres,
)
from nightreel.functions.literals import typed_literal
from nightreel.functions.statistics import percentage
from nightreel.functions.text import SPACE
from nightreel.operators.conform import union_all
from nightreel.operators.joins import Allowlist, skew_join, anti_join
from nightreel.operators.profile import profile_columns
from nightreel.plans import rt, tmdb
from nightreel.plans.combined import TITLE_AND_YEAR, select_with_join_keys
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.schemas import LINE_NO

# Sentinel values that TMDB uses for "unknown".
FILM_PLACEHOLDERS = {
    "budget": 0,
    "revenue": 0,
    "runtime": 0,
    "original_language": "xx",
    "spoken_languages": "xx",
}

# The (error type, details) attached to the records in each error log.
GENRE_REJECT = ("Genre Filter", "Missing {genre} Genre")
UNMATCHED_TITLE = ("Unmatched Record", "No rating entry found after exact + fuzzy join")
MISSING_YEAR = (
    "Missing Release Year",
    "release_date unparseable or null — join on title+year will fail",
)


def filter_funnel(collection: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the films remaining and removed after deduplication and after each successive filter."""
    steps = tmdb.cleaning_filters(rules) | tmdb.finance_filters(rules)
    steps_passed = lit(len(steps))
    for step_no, predicate in reversed(list(enumerate(steps.values()))):
        steps_passed = when(predicate, steps_passed).otherwise(step_no)
    films = collection.groupBy("id").agg(
        count("*").alias("copies"), min_by(steps_passed, LINE_NO).alias("steps_passed")
    )
    step_names = ["loaded", *steps]
    count_exprs = ", ".join(
        f"count_if(steps_passed >= {step_no})" for step_no in range(len(step_names))
    )
    return (
        films.selectExpr(f"array(coalesce(sum(copies), 0), {count_exprs}) AS counts")
        .select("counts", posexplode(lit(step_names)).alias("step_no", "step"))
        .selectExpr(
            "step_no",
            "step",
            "counts[step_no + 1] AS remaining",
            "counts[step_no] - counts[step_no + 1] AS removed",
        )
    )


def collection_summary(collection: DataFrame) -> DataFrame:
    """Return one row with the row count, date range as text, and non-zero budget and revenue counts."""
    return collection.selectExpr(
        "count(*) AS films",
        "coalesce(min(nullif(release_date, '')), 'N/A') AS min_date",
        "coalesce(max(nullif(release_date, '')), 'N/A') AS max_date",
        "count_if(budget <> 0) AS with_budget",
        "count_if(revenue <> 0) AS with_revenue",
    )


def compute_stage_yield(
    titles: DataFrame,
    ratings: DataFrame,
    links: DataFrame,
    listings: DataFrame,
    reviews: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the records that each stage of the IMDb and RT jobs receives, keeps and drops."""
    exact_count = "count_if(match_kind = 'exact')"
    movie_count = f"count(DISTINCT IF(in_genre, struct({', '.join(rt.movie_dedup_keys(rules))}), NULL))"
    allowed_ids = rt.get_movie_ids(listings).withColumn("is_allowed", lit(True))
    stage_counts = [
        _count_by_stage(titles, imdb_genre=("count(*)", "count_if(in_genre)")),
        _count_by_stage(ratings, imdb_ratings=("count(*)", "0")),
        _count_by_stage(
            links,
            imdb_ratings=("0", exact_count),
            imdb_exact=("count(*)", exact_count),
            imdb_fuzzy=(f"count(*) - {exact_count}", "count_if(match_kind = 'fuzzy')"),
        ),
        _count_by_stage(
            listings,
            rt_genre=("count(*)", "count_if(in_genre)"),
            rt_dedup=("count_if(in_genre)", movie_count),
        ),
        _count_by_stage(
            rt.count_reviews_per_movie(reviews).join(allowed_ids, "rt_id", "left"),
            rt_reviews=("sum(reviews)", "sum(reviews) FILTER (WHERE is_allowed)"),
        ),
    ]
    return (
        union_all(stage_counts)
        .groupBy("stage")
        .agg(
            *(
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in ("total", "kept")
            )
        )
        .withColumns(
            {"dropped": expr("total - kept"), "kept_pct": percentage("kept", "total")}
        )
    )


def compute_review_yield(raw_reviews: DataFrame, rt_reviews: DataFrame) -> DataFrame:
    """Return one row with the number of reviews read, the number kept and the percentage kept."""
    counts = rt_reviews.select(count("*").alias("kept")).select(
        raw_reviews.select(count("*")).scalar().alias("read"), "kept"
    )
    return counts.withColumn("kept_pct", percentage("kept", "read"))


def find_genre_rejects(
    records: DataFrame, id_column: str, genres: GenreBook
) -> DataFrame:
    """Return the standardised IMDb titles or RT listings that are outside the target genre."""
    error_type, details = GENRE_REJECT
    rejects = records.filter("NOT in_genre").selectExpr(
        id_column, "title AS original_title"
    )
    return _with_error_details(
        rejects, error_type, details.format(genre=genres.target.name)
    )


def find_unmatched_titles(links: DataFrame) -> DataFrame:
    """Return the IMDb titles in the target genre that have no matching rating."""
    return _with_error_details(
        links.filter("match_kind IS NULL").select("imdb_id", "title"), *UNMATCHED_TITLE
    )


def find_unmatched_ratings(
    ratings: DataFrame, titles: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the ratings whose id matches no title in the genre, with their fuzzy match counts.

    The `reason` is `other_genre` if the id exists in `titles`, and `unlisted` for a retired id.
    """
    title_ids = titles.selectExpr("imdb_id AS rating_id", "in_genre")
    fuzzy_counts = links.filter("match_kind = 'fuzzy'").groupBy("rating_id").count()
    return (
        ratings.selectExpr("tconst AS rating_id")
        .join(title_ids, "rating_id", "left")
        .filter("in_genre IS NOT TRUE")
        .join(fuzzy_counts, "rating_id", "left")
        .selectExpr(
            "rating_id",
            "IF(in_genre IS NULL, 'unlisted', 'other_genre') AS reason",
            "coalesce(count, 0) AS fuzzy_matches",
        )
    )


def find_missing_years(rt_movies: DataFrame) -> DataFrame:
    """Return the clean RT movies with no release year, which can never be joined to a film."""
    undated = rt_movies.filter(f"release_date_year = {UNKNOWN_YEAR}")
    return _with_error_details(undated.select("rt_id", "title"), *MISSING_YEAR)


def build_genre_mapping(
    titles: DataFrame, listings: DataFrame, genres: GenreBook
) -> DataFrame:
    """Return the genre codes that each IMDb title and RT listing maps to."""
    records = _union_genre_lists(titles, listings).withColumn(
        "mapped", genres.from_labels("genres")
    )
    codes = col("mapped.id")
    return records.select(
        "source",
        "record_key",
        serialised_genres("mapped").alias("genre_ids"),
        join_genre_codes(codes).alias("code_list"),
        array_contains(codes, int(genres.target.code)).alias("is_horror"),
    )


def find_unmapped_tokens(
    titles: DataFrame, listings: DataFrame, genres: GenreBook
) -> DataFrame:
    """Return the genre tokens that the mapping drops, with the number of records affected."""
    genre_lists = (
        _union_genre_lists(titles, listings).groupBy("source", "genres").count()
    )
    known_labels = typed_literal(
        ["", *(g.label.lower() for g in genres.genres if g.label)], "array<string>"
    )
    return (
        genre_lists.withColumns(
            {
                "tokens": split_labels("genres"),
                "in_genre": genres.lists_target("genres"),
            }
        )
        .withColumn("token", explode(array_except("tokens", known_labels)))
        .withColumn("repeats", expr("size(tokens) - size(array_remove(tokens, token))"))
        .groupBy("source", "token")
        .agg(
            expr("sum(count * repeats) AS occurrences"),
            expr("sum(count) AS records"),
            expr("sum(IF(in_genre, count, 0)) AS horror_records"),
        )
    )


def find_duplicate_titles(
    clean_films: DataFrame, imdb_ratings: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the (title, year) keys that occur more than once within a catalogue.

    `unknown_year` records are usually different films; `same_year` records are usually duplicates.
    """
    year_expr = "release_date_year AS release_year"
    records = union_all(
        [
            tmdb.with_release_year_month(clean_films).selectExpr(
                "'tmdb' AS source", *TITLE_AND_YEAR, "string(id) AS id"
            ),
            imdb_ratings.selectExpr(
                "'imdb' AS source", "title", year_expr, "imdb_id AS id"
            ),
            listings.filter("in_genre").selectExpr(
                "'rt' AS source", "title", year_expr, "rt_id AS id"
            ),
        ]
    )
    return (
        records.filter("title IS NOT NULL")
        .groupBy("source", *TITLE_AND_YEAR)
        .agg(count("*").alias("records"), count_distinct("id").alias("distinct_ids"))
        .filter("records > 1")
        .selectExpr(
            "*",
            f"IF(release_year = {UNKNOWN_YEAR}, 'unknown_year', 'same_year') AS kind",
        )
    )


def find_join_misses(clean_films: DataFrame, rt_movies: DataFrame) -> DataFrame:
    """Return the films with no RT match whose title appears in RT one year earlier or later.

    TMDB uses the first release worldwide and RT the US release, so foreign films often fail to join.
    """
    movies = select_with_join_keys(rt_movies, "rt_id")
    adjacent_years = movies.selectExpr(
        "title", "rt_id", "release_year AS rt_year", "explode(array(-1, 1)) AS year_gap"
    ).withColumn("release_year", expr("rt_year - year_gap"))
    films = tmdb.with_release_year_month(clean_films).filter(
        f"release_year <> {UNKNOWN_YEAR}"
    )
    near_matches = skew_join(films, adjacent_years, TITLE_AND_YEAR, "inner")
    near_matches = near_matches.select(
        "id", *TITLE_AND_YEAR, "rt_id", "rt_year", "year_gap"
    )
    return anti_join(near_matches, movies, *TITLE_AND_YEAR)


def profile_films(clean_films: DataFrame) -> DataFrame:
    """Profile each column of the clean films: nulls, placeholders, distinct values and range."""
    return profile_columns(clean_films, FILM_PLACEHOLDERS)


def find_budget_without_revenue(clean_films: DataFrame) -> DataFrame:
    """Return the films with a budget but no revenue, mostly direct-to-streaming releases."""
    return clean_films.filter("budget > 0 AND revenue = 0").select(
        "id", "title", "release_date", "budget"
    )


def find_orphan_reviews(
    reviews: DataFrame, listings: DataFrame, rt_movies: DataFrame
) -> DataFrame:
    """Return the movie ids in the raw reviews that match no clean movie, each with a `reason`."""
    # A single aggregation over the union pre-aggregates hot keys in each table before any shuffle.
    id_references = union_all(
        [
            rt.standardise_reviews(reviews).selectExpr("rt_id", "true AS is_review"),
            listings.select("rt_id", "in_genre"),
            rt_movies.selectExpr("rt_id", "rt_id IS NOT NULL AS is_clean"),
        ]
    )
    reason = """CASE
        WHEN rt_id IS NULL THEN 'no_id'
        WHEN bool_or(in_genre) THEN 'deduplicated'
        WHEN count(in_genre) > 0 THEN 'other_genre'
        ELSE 'unlisted'
    END AS reason"""
    return (
        id_references.groupBy("rt_id")
        .agg(
            expr(reason),
            count_if("is_review").alias("reviews"),
            count_if("is_clean").alias("clean_movies"),
        )
        .filter("reviews > 0 AND clean_movies = 0")
        .drop("clean_movies")
    )


def find_copied_reviews(reviews: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Return the review texts for allowlisted movies that appear under at least two critic names.

    Reviews are prefiltered to duplicate hashes, which avoids grouping unique reviews by full text.
    """
    allowed_reviews = allowlist.keep(reviews.filter("review_text IS NOT NULL"))
    hashed = allowed_reviews.withColumn("hash", xxhash64("review_text"))
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    return (
        skew_join(hashed, duplicate_hashes, ["hash"], "left_semi")
        .filter(rlike("review_text", lit(f"[^{SPACE}]")))
        .groupBy("review_text")
        .agg(
            count("*").alias("reviews"),
            count_distinct("critic_name").alias("critics"),
            count_distinct("rt_id").alias("movies"),
            F.min("creation_date").alias("first_date"),
        )
        .filter("critics > 1")
    )


def _union_genre_lists(titles: DataFrame, listings: DataFrame) -> DataFrame:
    return union_all(
        [
            titles.selectExpr("'imdb' AS source", "imdb_id AS record_key", "genres"),
            listings.selectExpr(
                "'rt' AS source", f"string({LINE_NO}) AS record_key", "genres"
            ),
        ]
    )


def _with_error_details(records: DataFrame, error_type: str, details: str) -> DataFrame:
    return records.withColumns({"error_type": lit(error_type), "details": lit(details)})


def _count_by_stage(df: DataFrame, **stages: tuple[str, str]) -> DataFrame:
    """Return one row per stage in a single pass, given SQL aggregates for its `total` and `kept`."""
    stage_structs = ", ".join(
        f"('{stage}' AS stage, bigint({total_expr}) AS total, bigint({kept_expr}) AS kept)"
        for stage, (total_expr, kept_expr) in stages.items()
    )
    return df.selectExpr(f"array({stage_structs}) AS stages").selectExpr(
        "inline(stages)"
    )
