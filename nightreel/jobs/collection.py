"""Incrementally load crawled films into the TMDB collection.

The collection consists of the input table, which is never rewritten, followed by the films that
previous runs appended as CSV under the output root, and then the films from merged deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nightreel import schemas
from nightreel.concurrency import run_concurrently
from nightreel.functions.text import TMDB_NULL_TOKENS
from nightreel.operators.conform import create_empty_df, replace_null_tokens, union_all
from nightreel.operators.dedup import first_per_key
from nightreel.plans import audits, crawl, deliveries
from nightreel.sources import files
from nightreel.sources.delimited import read_csv, write_csv
from nightreel.sources.keyed_table import KeyedTable
from nightreel.sources.ledger import BatchLedger
from nightreel.sources.warehouse import Warehouse, get_isolated_staging_options
from nightreel.study import Study

COLLECTED_TABLE = "collected_films"

# Appended and delivered films sort after all input lines. Ids are unique within each group.
_APPENDED_LINE = 2**63 - 2
_DELIVERED_LINE = 2**63 - 1


def read_full_collection(
    study: Study, warehouse: Warehouse, *, may_be_absent: bool = False
) -> DataFrame:
    """Union the input, appended and delivered films. `is_new` is true only for appended films."""
    spark = study.spark
    path = warehouse.csv_path(COLLECTED_TABLE)
    has_appended = files.exists(spark, path)
    if (may_be_absent or has_appended) and not study.inputs.find(schemas.TMDB_FILMS):
        input_films = create_empty_df(spark, schemas.TMDB_FILMS.schema)
    else:
        input_films = study.collection
    dfs = [input_films.selectExpr("*", "false AS is_new")]
    if has_appended:
        line_expr = f"{_APPENDED_LINE} AS {schemas.LINE_NO}"
        dfs.append(
            read_csv(spark, path, schemas.FILM).selectExpr(
                "*", line_expr, "true AS is_new"
            )
        )
    if (ledger := BatchLedger(warehouse)).batches:
        delivered = first_per_key(
            ledger.table("tmdb_films"), ["id"], deliveries.ARRIVAL_ORDER
        )
        line_expr = f"{_DELIVERED_LINE} AS {schemas.LINE_NO}"
        dfs.append(
            delivered.selectExpr(*schemas.FILM.names, line_expr, "false AS is_new")
        )
    return union_all(dfs)


def append_new_films(study: Study, warehouse: Warehouse) -> None:
    """Append the crawled films that are not yet in the collection.

    New films are identified against the stored data, so a rerun after an interruption at any point
    adds exactly the films that are still missing.
    """
    existing_films = read_full_collection(study, warehouse, may_be_absent=True)
    new_films = crawl.build_new_films(
        study.discovered_films, study.details, existing_films
    )
    write_csv(
        new_films,
        warehouse.csv_path(COLLECTED_TABLE),
        "append",
        **get_isolated_staging_options(),
    )


def collect_films(study: Study, warehouse: Warehouse) -> DataFrame:
    """Append newly crawled films, write two audit reports, and return the full collection."""
    append_new_films(study, warehouse)
    collection = read_full_collection(study, warehouse).drop(schemas.LINE_NO)
    # A valid details response always includes a budget, even if it is 0.
    without_details = collection.filter("is_new AND budget IS NULL").select(
        "id", "title"
    )
    run_concurrently(
        study.spark,
        [
            lambda: warehouse.export("films_without_details", without_details),
            lambda: warehouse.note(
                "collection_summary", audits.collection_summary(collection)
            ),
        ],
    )
    return replace_null_tokens(collection, TMDB_NULL_TOKENS)


def upsert_crawl(study: Study, warehouse: Warehouse) -> DataFrame:
    """Upsert the crawl into `films_current`, which is initialised from the raw films.

    Only changed rows are written, as a single atomic revision. Returns every film with its
    `outcome` for this run: `inserted`, `updated` or `unchanged`.
    """
    schema = schemas.record(*schemas.FILM, outcome=schemas.TEXT, revision=schemas.INT)
    table = KeyedTable(study.spark, warehouse.path("films_current"), schema, ["id"])
    if table.next_revision() == 0:
        table.replace(study.films_raw, 0)

    revision = table.next_revision()
    changes = crawl.build_film_upserts(
        table.read(), study.discovered_films, study.film_details
    )
    table.upsert(changes.withColumn("revision", lit(revision)), revision)
    return table.read().selectExpr(
        *schemas.FILM.names,
        f"IF(revision = {revision}, outcome, 'unchanged') AS outcome",
    )
