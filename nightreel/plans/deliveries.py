"""Parse delivered files into typed tables, with per-feed rules for nulls and invalid values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, struct, when
from pyspark.sql.types import NumericType

from nightreel.functions.numbers import parse_number, number, parse_integer_or_zero
from nightreel.functions.text import IMDB_NULL_TOKENS, RT_NULL_TOKENS
from nightreel.operators.conform import replace_null_tokens, union_all
from nightreel.operators.dedup import first_per_key
from nightreel.operators.joins import anti_join
from nightreel.plans import imdb, rt, tmdb
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.schemas import FILM
from nightreel.sources.landed import UnpackedFiles

IMDB_FEEDS = ("imdb_basics", "imdb_ratings")

# Sort keys for delivered records, which are ordered after the table's existing rows.
ARRIVAL_ORDER = ("landed_at", "file_name", "record_no")


def find_rejected_files(files: UnpackedFiles) -> DataFrame:
    """Return the files that cannot be loaded, each with its `status` and `reason`."""
    rejection_expr = """CASE
        WHEN status = 'unreadable' THEN (status, flaw AS reason)
        WHEN status = 'missing_columns' THEN (status, concat('lacks ', missing_columns) AS reason)
        WHEN feed = 'tmdb_films' AND encoding <> 'utf-8'
            THEN ('encoding' AS status, 'not UTF-8' AS reason)
    END AS refusal"""
    rejected = files.verdicts().selectExpr("file_name", rejection_expr).dropna()
    return rejected.select("file_name", "refusal.*")


def parse_imdb_feed(files: UnpackedFiles, feed: str) -> DataFrame:
    r"""Parse an IMDb feed into its standard columns as strings, preserving IMDb's `\N` token."""
    records = files.records(feed, only_complete=False)
    return replace_null_tokens(records.drop("encoding", *ARRIVAL_ORDER), RT_NULL_TOKENS)


def imdb_titles(files: UnpackedFiles) -> DataFrame:
    """Return typed titles of all genres from the complete title files."""
    titles = imdb.cast_titles(files.records("imdb_basics"))
    runtime = number("runtime_minutes").alias("runtime")
    return titles.select(
        "file_name", "imdb_id", "title", "release_date_year", runtime, "genres"
    )


def imdb_ratings(files: UnpackedFiles) -> DataFrame:
    """Return typed ratings from the complete rating files."""
    return replace_null_tokens(files.records("imdb_ratings"), IMDB_NULL_TOKENS).select(
        "file_name",
        col("tconst").alias("imdb_id"),
        number("average_rating").alias("vote_average"),
        parse_integer_or_zero("num_votes", "bigint").alias("vote_count"),
    )


def rt_reviews(files: UnpackedFiles, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return reviews from the complete review files in the clean schema, unfiltered by movie."""
    return rt.cast_reviews(
        rt.standardise_reviews(files.records("rt_reviews")), "file_name", rules=rules
    )


def film_records(files: UnpackedFiles) -> DataFrame:
    """Return typed records from complete UTF-8 film files, with any validation error in `fault`."""
    numeric_columns = {
        field.name: parse_number(field.name, field.dataType)
        for field in FILM
        if isinstance(field.dataType, NumericType)
    }

    def flag_malformed(name: str) -> Column:
        return when(
            expr(f"{name} IS NOT NULL AND typed.{name} IS NULL"), f"malformed {name}"
        )

    error = coalesce(when(isnull("id"), "no id"), *map(flag_malformed, numeric_columns))
    records = (
        files.records("tmdb_films")
        .filter("encoding = 'utf-8'")
        .withColumn(
            "typed",
            struct(*(value.alias(name) for name, value in numeric_columns.items())),
        )
    )
    fields = [
        f"typed.{name}" if name in numeric_columns else name for name in FILM.names
    ]
    return records.select(*ARRIVAL_ORDER, *fields, error.alias("fault"))


def find_invalid_film_files(records: DataFrame) -> DataFrame:
    """Return the film files with an invalid record, each with its first error as the `reason`."""
    invalid_records = records.filter("fault IS NOT NULL")
    return first_per_key(invalid_records, ["file_name"], ["record_no"]).selectExpr(
        "file_name",
        "'bad_record' AS status",
        "concat('record ', record_no, ': ', fault) AS reason",
    )


def select_valid_films(records: DataFrame) -> DataFrame:
    """Return the first record per id and file, excluding files with any invalid record."""
    accepted = anti_join(records, records.filter("fault IS NOT NULL"), "file_name")
    films = first_per_key(accepted, ["id", "file_name"], ["record_no"])
    return tmdb.standardise_missing_values(films.drop("fault"))


def upsert_imdb_records(dump: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert the latest delivered record for each id into an IMDb dump, replacing entire rows."""
    records_with_id = delivered.filter(~col("tconst").isin(*IMDB_NULL_TOKENS))
    latest = first_per_key(
        records_with_id, ["tconst"], [desc(name) for name in ARRIVAL_ORDER]
    )
    return union_all([anti_join(dump, records_with_id, "tconst"), latest]).select(
        dump.columns
    )


def with_additions(table: DataFrame, delivered: DataFrame) -> DataFrame:
    """Append all delivered records to a table without deduplicating."""
    return table.unionByName(delivered.select(table.columns))
