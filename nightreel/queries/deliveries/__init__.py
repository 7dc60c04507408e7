"""Validate, convert and load the files in the `landed_files` table."""

from pyspark.sql import DataFrame, SparkSession

from nightreel.jobs.deliveries import convert_imdb_dumps, load_film_files, unpack_feed
from nightreel.plans import deliveries
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.sources.landed import validate_files
from nightreel.sources.warehouse import Warehouse
from nightreel.study import Study


def landed_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file's compression, encoding and required columns, and count its records."""
    return validate_files(Study(spark, folder).landed_files)


def imdb_tsv_to_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert IMDb TSV dumps to CSV, keeping every value as a string."""
    return convert_imdb_dumps(
        Study(spark, folder).landed_files, Warehouse(spark, output)
    )


def imdb_basics_file_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read mixed-format title dumps into one typed table, and report rejected files."""
    files = Study(spark, folder).landed_files
    return deliveries.imdb_titles(
        unpack_feed(files, "imdb_basics", Warehouse(spark, output))
    )


def imdb_ratings_file_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read mixed-format rating dumps into one typed table, and report rejected files."""
    files = Study(spark, folder).landed_files
    return deliveries.imdb_ratings(
        unpack_feed(files, "imdb_ratings", Warehouse(spark, output))
    )


def rt_review_file_scan(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Read review files into the clean review schema, and report rejected files."""
    files = Study(spark, folder).landed_files
    return deliveries.rt_reviews(
        unpack_feed(files, "rt_reviews", Warehouse(spark, output)), rules
    )


def tmdb_csv_typed_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load film files with strict type checks, accepting or rejecting each file as a whole."""
    return load_film_files(Study(spark, folder).landed_files, Warehouse(spark, output))
