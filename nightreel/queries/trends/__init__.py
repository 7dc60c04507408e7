"""Trends in subgenres and production countries over time."""

from pyspark.sql import DataFrame, SparkSession

from nightreel.plans import trends
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.study import Study


def co_genre_share(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the baseline distribution of genres that co-occur with the target genre."""
    study = Study.open(spark, folder, rules)
    return trends.co_genre_share(study.films_clean, study.genres)


def tag_density(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the number of genre tags per film in `films_clean`."""
    study = Study.open(spark, folder, rules)
    return trends.compute_tag_density(study.films_clean, study.genres)


def compute_subgenre_share_by_decade(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each co-occurring genre's share per decade with its baseline."""
    study = Study.open(spark, folder, rules)
    return trends.compute_subgenre_cycles(study.films_clean, study.genres)


def timeline_overlay(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join cultural events to the genre counts of the decades they overlap."""
    study = Study.open(spark, folder, rules)
    cycles = trends.compute_subgenre_cycles(study.films_clean, study.genres)
    return trends.overlay_timeline(cycles, study.timeline)


def compute_event_subgenre_lift(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each genre's lift during a cultural event relative to other years."""
    study = Study.open(spark, folder, rules)
    return trends.compute_event_lift(study.films_clean, study.timeline, study.genres)


def production_geography(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each country's share of film production by decade."""
    return trends.compute_country_share(Study.open(spark, folder, rules).films_clean)


def find_frequent_genre_combinations(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find genre combinations that frequently co-occur with the target genre."""
    study = Study.open(spark, folder, rules)
    return trends.find_frequent_genre_sets(study.films_clean, study.genres)
