"""Ingest a saved TMDB crawl into the film collection."""

from pyspark.sql import DataFrame, SparkSession

from nightreel.jobs import collection
from nightreel.plans import crawl
from nightreel.sources.warehouse import Warehouse
from nightreel.study import Study


def tmdb_discovered_films(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge both crawl passes into one record per film, and report pages that yielded no films."""
    study = Study(spark, folder)
    Warehouse(spark, output).export("unusable_pages", crawl.unusable_pages(study.pages))
    return study.discovered_films


def tmdb_flatten_details(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each film's nested detail response into the collection's seven detail columns."""
    return Study(spark, folder).film_details


def tmdb_sweep_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the number of films crawled for each year with the total reported by TMDB."""
    study = Study(spark, folder)
    return crawl.compute_sweep_coverage(study.pages, study.collection)


def tmdb_collect_films(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append newly discovered films and their details to the collection, without duplicates."""
    return collection.collect_films(Study(spark, folder), Warehouse(spark, output))


def tmdb_refresh_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Atomically upsert a crawl: update votes, backfill failed detail fetches, insert new films."""
    return collection.upsert_crawl(Study(spark, folder), Warehouse(spark, output))
