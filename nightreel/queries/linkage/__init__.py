"""Link records without a shared ID using normalised keys, fuzzy titles and transitive matches."""

from pyspark.sql import DataFrame, SparkSession

from nightreel.jobs.master import store_master_catalogue
from nightreel.plans import combined, imdb, match_quality
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.sources.warehouse import Warehouse
from nightreel.study import Study


def imdb_fuzzy_matches(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fuzzy-match titles to ratings when the join on ID finds no match."""
    return imdb.select_fuzzy_matches(Study(spark, folder, rules).imdb_links)


def imdb_fuzzy_review_queue(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export titles whose best match is below the acceptance threshold for manual review."""
    queue = imdb.build_review_queue(
        Study(spark, folder, rules).imdb_links_with_suggestions
    )
    return (
        Warehouse(spark, output)
        .export("fuzzy_review", queue)
        .fillna("", ["best_match"])
    )


def imdb_match_threshold_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate title matches at each similarity threshold, using IDs as ground truth."""
    return match_quality.evaluate_thresholds(
        Study(spark, folder, rules).imdb_pairs, rules
    )


def catalogue_match_coverage(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report match coverage and fan-out by decade for the join on title and year."""
    study = Study.open(spark, folder, rules)
    films = study.link_catalogues()
    return combined.compute_match_coverage(films, study.imdb_ratings_of(films), rules)


def film_master_catalogue(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the three catalogues and save one master record per film, plus an ID crosswalk."""
    return store_master_catalogue(Study(spark, folder, rules), Warehouse(spark, output))
