"""Data quality audits of what the cleaning jobs drop, map and fail to match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightreel.functions.dates import FALLBACK_FORMATS
from nightreel.jobs import catalogues, integrity, refresh
from nightreel.plans import audits, rt
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.schemas import TMDB_FILMS
from nightreel.sources.warehouse import Warehouse
from nightreel.study import Study


def tmdb_filter_funnel(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the films removed by each cleaning and finance filter."""
    return audits.filter_funnel(Study(spark, folder).collection, rules)


def tmdb_collection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the collection's size, date range and financial data coverage."""
    return audits.collection_summary(Study(spark, folder).collection)


def film_column_profile(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Profile each column of the clean films."""
    return audits.profile_films(Study.open(spark, folder, rules).films_clean)


def budget_without_revenue(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the clean films with a budget but no revenue."""
    return audits.find_budget_without_revenue(
        Study.open(spark, folder, rules).films_clean
    )


def genre_text_mapping(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map IMDb and RT genre lists to TMDB codes, and flag the target genre."""
    study = Study(spark, folder, rules)
    return audits.build_genre_mapping(
        study.imdb_titles, study.rt_listings, study.genres
    )


def unmapped_genre_tokens(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the genre tokens that the mapping drops."""
    study = Study(spark, folder, rules)
    return audits.find_unmapped_tokens(
        study.imdb_titles, study.rt_listings, study.genres
    )


def review_score_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct raw critic score with its normalised value on a 0-100 scale."""
    return rt.profile_raw_scores(Study(spark, folder).raw_reviews)


def source_date_normalization(
    spark: SparkSession, folder: str, formats: Sequence[str] = FALLBACK_FORMATS
) -> DataFrame:
    """Parse each distinct RT date string and report which ones need a fallback format."""
    study = Study(spark, folder)
    return rt.profile_raw_dates(study.raw_listings, study.raw_reviews, formats)


def stage_yield_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the records retained and dropped at each stage of the IMDb and RT jobs."""
    study = Study(spark, folder, rules)
    imdb_tables = study.imdb_titles, study.raw_ratings, study.imdb_links
    return audits.compute_stage_yield(
        *imdb_tables, study.rt_listings, study.raw_reviews, rules
    )


def genre_reject_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a report per catalogue of the records rejected by the genre filter."""
    return catalogues.export_genre_rejects(
        Study(spark, folder, rules), Warehouse(spark, output)
    )


def imdb_unmatched_log(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the titles that have no rating after both exact and fuzzy matching."""
    unmatched = audits.find_unmatched_titles(Study(spark, folder, rules).imdb_links)
    return Warehouse(spark, output).export("imdb_unmatched", unmatched)


def imdb_unclaimed_ratings(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the ratings unmatched by the id join, and how many titles fuzzy-match each one."""
    study = Study(spark, folder, rules)
    return audits.find_unmatched_ratings(
        study.raw_ratings, study.imdb_titles, study.imdb_links
    )


def rt_missing_year_log(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the clean RT movies that have no valid release year."""
    undated = audits.find_missing_years(Study.open(spark, folder, rules).rt_movies)
    return Warehouse(spark, output).export("rt_missing_year", undated)


def duplicate_title_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate (title, year) keys, separating true duplicates from films of unknown year."""
    study = Study(spark, folder, rules)
    return audits.find_duplicate_titles(
        study.films_clean, study.imdb_ratings, study.rt_listings
    )


def rt_join_miss_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the films that fail to join to RT only because the release years differ by one."""
    study = Study.open(spark, folder, rules)
    return audits.find_join_misses(study.films_clean, study.rt_movies)


def orphan_review_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report why orphan reviews have no matching movie in the clean RT table."""
    study = Study(spark, folder, rules)
    return audits.find_orphan_reviews(
        study.raw_reviews, study.rt_listings, study.rt_movies
    )


def copied_review_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find review texts that are duplicated across multiple critics."""
    study = Study.open(spark, folder, rules)
    return audits.find_copied_reviews(study.joinable_reviews, study.review_allowlist)


def warehouse_integrity_check(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate a warehouse's columns, keys, values and joins. Build it first if inputs are raw."""
    study = Study(spark, folder, rules)
    warehouse = Warehouse(spark, folder)
    if study.inputs.find(TMDB_FILMS):
        warehouse = Warehouse(spark, output)
        refresh.full_refresh(study, warehouse)
    return integrity.check_warehouse(warehouse)
