"""Streaming queries that incrementally update tables from the available Parquet files.

Subsequent calls with the same `output` process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from nightreel import schemas
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.sources.warehouse import Warehouse
from nightreel.streaming import films, reviews
from nightreel.study import Study


def stream_review_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean incoming reviews and append those for the target genre exactly once."""
    study = Study(spark, folder, rules)
    review_stream = study.inputs.stream(schemas.RT_CRITIC_REVIEWS)
    warehouse = Warehouse(spark, output)
    job = reviews.review_ingest(review_stream, study.review_allowlist, warehouse, rules)
    return job.catch_up()


def stream_running_tomatometer(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update each movie's share of fresh reviews, deduplicating re-scraped reviews."""
    study = Study(spark, folder, rules)
    review_stream = study.inputs.stream(schemas.RT_CRITIC_REVIEWS)
    job = reviews.build_running_tomatometer_job(
        review_stream, study.review_allowlist, Warehouse(spark, output)
    )
    return job.catch_up()


def stream_monthly_critic_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update monthly review counts and mean scores for top critics and other critics."""
    study = Study(spark, folder, rules)
    review_stream = study.inputs.stream(schemas.RT_CRITIC_REVIEWS)
    warehouse = Warehouse(spark, output)
    job = reviews.monthly_critic_scores(
        review_stream, study.review_allowlist, warehouse, rules
    )
    return job.catch_up()


def stream_film_discovery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest record per film from incoming pages and flag uncollected films."""
    study = Study(spark, folder)
    page_stream = study.inputs.stream(schemas.TMDB_PAGES)
    return films.build_film_discovery_job(
        page_stream, study.collection, Warehouse(spark, output)
    ).catch_up()


def stream_tier_roi(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update ROI by budget tier as new film records arrive."""
    film_stream = Study(spark, folder).inputs.stream(schemas.TMDB_FILMS)
    return films.build_tier_roi_job(
        film_stream, Warehouse(spark, output), rules
    ).catch_up()
