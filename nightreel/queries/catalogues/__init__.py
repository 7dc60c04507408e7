"""Clean the TMDB, IMDb and RT catalogues, individually or together, and write the results."""

from pyspark.sql import DataFrame, SparkSession

from nightreel.jobs import catalogues, merge, publish, refresh
from nightreel.jobs.catalogues import run_standalone_job
from nightreel.plans import combined, tmdb
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.sources.warehouse import Warehouse
from nightreel.study import Study


def tmdb_load_catalogue(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the loaded, clean and financial tables; return every film with its classification."""
    films = run_standalone_job(
        catalogues.load_films, Study(spark, folder, rules), Warehouse(spark, output)
    )
    return tmdb.classify_films(films, rules)


def film_genre_bridge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the film-genre bridge table from `films_clean`, which is built first if missing."""
    study = Study(spark, folder, rules)
    warehouse = Warehouse(spark, output)
    if not warehouse.has("films_clean"):
        warehouse.save("films_clean", study.films_clean)
    return catalogues.store_genres(study, warehouse)


def imdb_integrate_ratings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Filter IMDb titles to the target genre, match their ratings and write tables and reports."""
    return run_standalone_job(
        catalogues.integrate_imdb, Study(spark, folder, rules), Warehouse(spark, output)
    )


def rt_clean_movies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Filter RT movies to the target genre, then deduplicate, cast and write them."""
    return run_standalone_job(
        catalogues.store_rt_movies,
        Study(spark, folder, rules),
        Warehouse(spark, output),
    )


def rt_clean_reviews(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean RT movies and then their reviews, normalising all scores to a common scale."""
    return run_standalone_job(
        catalogues.clean_rt, Study(spark, folder, rules), Warehouse(spark, output)
    )


def films_combined_view(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the catalogues on title and year, and register the temp view `films_combined`."""
    view = Study.open(spark, folder, rules).films_combined
    view.createOrReplaceTempView(combined.VIEW_NAME)
    return view


def warehouse_full_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild all cleaned tables and reports, resuming any interrupted run."""
    return refresh.full_refresh(Study(spark, folder, rules), Warehouse(spark, output))


def warehouse_incremental_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add a crawl's new films to the existing film tables without rebuilding them."""
    return refresh.incremental_refresh(
        Study(spark, folder, rules), Warehouse(spark, output)
    )


def warehouse_delivery_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge each feed's landed files into the warehouse exactly once, and report rejections."""
    return merge.merge_deliveries(Study(spark, folder, rules), Warehouse(spark, output))


def analysis_tables_publish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the ten analysis tables that answer the study's seven questions."""
    return publish.publish_analyses(
        Study.open(spark, folder, rules), Warehouse(spark, output)
    )
