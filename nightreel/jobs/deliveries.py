"""Convert and load delivered files. Rejected files are reported without failing the job."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nightreel.concurrency import run_concurrently
from nightreel.functions.literals import create_literal_df
from nightreel.functions.records import is_tab_separated
from nightreel.functions.text import RT_NULL_TOKENS
from nightreel.operators.conform import (
    conform_to_schema,
    create_empty_df,
    replace_null_tokens,
    union_all,
)
from nightreel.plans import deliveries
from nightreel.schemas import CONVERTED_DUMP, FEEDS, FILM
from nightreel.sources.delimited import DelimitedFiles
from nightreel.sources.files import exists
from nightreel.sources.landed import UnpackedFiles
from nightreel.sources.warehouse import Warehouse
from nightreel.sources.workspace import materialize

log = logging.getLogger(__name__)


def unpack_feed(files: DataFrame, feed: str, warehouse: Warehouse) -> UnpackedFiles:
    """Unpack the feed's files, and list rejected files with their reasons in `<feed>_refused`."""
    unpacked = UnpackedFiles(files.filter(col("feed") == feed))
    warehouse.export(f"{feed}_refused", deliveries.find_rejected_files(unpacked))
    return unpacked


def convert_imdb_dumps(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Convert the tab-separated IMDb files to one CSV export per feed, and return their rows."""
    is_dump = col("feed").isin(*deliveries.IMDB_FEEDS) & is_tab_separated("file_name")
    dumps = UnpackedFiles(files.filter(is_dump))
    unreadable = deliveries.find_rejected_files(dumps).filter("status = 'unreadable'")

    def convert(feed: str) -> DataFrame:
        records = deliveries.parse_imdb_feed(dumps, feed)
        return _export_dump(
            feed, records.withColumnsRenamed(FEEDS[feed].headers), warehouse
        )

    tasks = [partial(convert, feed) for feed in deliveries.IMDB_FEEDS]
    *converted, _ = run_concurrently(
        warehouse.spark,
        [*tasks, lambda: warehouse.export("imdb_dumps_unreadable", unreadable)],
    )
    return union_all(converted)


def convert_dump_files(
    basics_path: str, ratings_path: str, warehouse: Warehouse
) -> DataFrame:
    r"""Convert IMDb's two TSV dumps to CSV with their original headers, and return the written rows.

    Each path is a file or a directory of files, of any size. `\N` is kept as text, and other null
    tokens become empty fields. Missing or empty dumps are listed in the `imdb_dumps_unreadable`
    report. A dump overwrites its previous export only if it has a header.
    """
    spark = warehouse.spark

    def convert(feed: str, path: str) -> tuple[DataFrame, str | None]:
        if not exists(spark, path):
            return create_empty_df(spark, CONVERTED_DUMP), "missing"
        dump = DelimitedFiles(spark, path)
        if dump.is_empty:
            return create_empty_df(spark, CONVERTED_DUMP), "empty"
        records = dump.table({header: header for header in dump.headers()})
        exported = _export_dump(
            feed, replace_null_tokens(records, RT_NULL_TOKENS), warehouse
        )
        return exported, "no records" if exported.isEmpty() else None

    paths = basics_path, ratings_path
    tasks = (partial(convert, *dump) for dump in zip(deliveries.IMDB_FEEDS, paths))
    converted, reasons = zip(*run_concurrently(spark, tasks))
    errors = [
        (path, "unreadable", reason) for path, reason in zip(paths, reasons) if reason
    ]
    for path, _, reason in errors:
        log.warning("%s: %s", path, reason)
    report = create_literal_df(
        spark, errors, file_name="string", status="string", reason="string"
    )
    warehouse.export("imdb_dumps_unreadable", report)
    return union_all(converted)


def load_film_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save the records from valid film files as `landed_films`, and return them."""
    unpacked = UnpackedFiles(files.filter("feed = 'tmdb_films'"))
    records = materialize(deliveries.film_records(unpacked))
    rejected = union_all(
        [
            deliveries.find_rejected_files(unpacked),
            deliveries.find_invalid_film_files(records),
        ]
    )
    accepted = deliveries.select_valid_films(records).select("file_name", *FILM.names)
    films, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.save("landed_films", accepted),
            lambda: warehouse.export("tmdb_films_refused", rejected),
        ],
    )
    return films


def _export_dump(feed: str, records: DataFrame, warehouse: Warehouse) -> DataFrame:
    header_to_column = {header: name for name, header in FEEDS[feed].headers.items()}
    exported = warehouse.export(f"{feed}_converted", records).withColumnsRenamed(
        header_to_column
    )
    return conform_to_schema(exported.withColumn("feed", lit(feed)), CONVERTED_DUMP)
