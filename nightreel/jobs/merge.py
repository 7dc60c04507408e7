"""Merge delivered files from all four feeds into a warehouse, processing each file exactly once."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, sha2

from nightreel import schemas
from nightreel.concurrency import run_concurrently
from nightreel.jobs import catalogues, deltas, refresh
from nightreel.operators.conform import union_all
from nightreel.operators.dedup import distinct_keys
from nightreel.operators.joins import Allowlist, anti_join
from nightreel.plans import deliveries
from nightreel.sources.landed import UnpackedFiles
from nightreel.sources.ledger import BatchLedger
from nightreel.sources.run_log import Run
from nightreel.sources.warehouse import Warehouse
from nightreel.sources.workspace import discard, materialize, tidy
from nightreel.study import Study

_ROWS_BEFORE = "deliveries/rows_before"


class _DeltaHandler(NamedTuple):
    """Maps a set of feeds to the function that applies their records and the stages it updates."""

    feeds: tuple[str, ...]
    apply: Callable[[Study, BatchLedger], DataFrame | None]
    stages: tuple[refresh.Stage, ...]


_FILMS = _DeltaHandler(
    ("tmdb_films",), deltas.add_films, (refresh.FILMS, refresh.GENRES)
)
_IMDB = _DeltaHandler(deliveries.IMDB_FEEDS, tidy(deltas.relink_imdb), (refresh.IMDB,))
_REVIEWS = _DeltaHandler(("rt_reviews",), deltas.add_reviews, (refresh.RT_REVIEWS,))


def merge_deliveries(study: Study, warehouse: Warehouse) -> DataFrame:
    """Ingest new files and update the outputs to match a full refresh.

    A file is new unless a file with the same name was accepted, or one with the same name and
    content was rejected. A rejected file can therefore be corrected and redelivered.

    Files are unpacked concurrently with any pending refresh, and their records are then committed
    to the ledger atomically. Each catalogue updates only the affected rows. After an interruption,
    unfinished stages are rebuilt from the inputs and the ledger, so a restart does not create
    duplicate rows.

    Returns each output's count before any delivery (`rows_before`) and its current `row_count`.
    The `deliveries_refused` report lists every file that is still rejected, with the reason.
    """
    study.check(*refresh.CATALOGUE_INPUTS, schemas.LANDED_FILES)
    ledger = BatchLedger(warehouse)
    setup_tasks = partial(_sync_outputs, study, ledger), partial(
        _stage_new_files, study.landed_files, ledger
    )
    _, staged_files = run_concurrently(study.spark, setup_tasks)

    tasks = [partial(_report_rejected_files, ledger)]
    if staged_files is not None:
        ledger.commit(staged_files)
        discard(staged_files)
        tasks.append(partial(_apply_latest_batch, study, ledger))
    run_concurrently(study.spark, tasks)

    baseline_counts = warehouse.table(_ROWS_BEFORE).withColumnRenamed(
        "row_count", "rows_before"
    )
    return baseline_counts.join(warehouse.row_counts(refresh.OUTPUTS), "output_name")


def _sync_outputs(study: Study, ledger: BatchLedger) -> None:
    """Refresh the outputs if they are out of sync with the inputs and committed batches."""
    warehouse = ledger.warehouse
    last_run = Run.latest(warehouse)
    current_fingerprint = refresh.fingerprint(study, warehouse)
    is_current = (
        last_run
        and last_run.is_finished
        and last_run.fingerprint == current_fingerprint
    )
    if not (is_current and all(map(warehouse.has, catalogues.IMDB_STATE))):
        refresh.run_stages(study, warehouse)
    if not ledger.batches:
        warehouse.save(_ROWS_BEFORE, warehouse.row_counts(refresh.OUTPUTS))


def _report_rejected_files(ledger: BatchLedger) -> None:
    if ledger.batches:
        manifest = ledger.files().drop("digest").distinct()
        rejected = anti_join(manifest, manifest.filter("reason IS NULL"), "file_name")
        ledger.warehouse.export("deliveries_refused", rejected)


def _find_new_files(landed: DataFrame, ledger: BatchLedger) -> DataFrame:
    digest = sha2(concat(sha2("file_bytes", 256), "file_name"), 256)
    if not ledger.batches:
        return landed.withColumn("digest", digest)
    manifest = ledger.files()
    accepted = Allowlist.of(
        distinct_keys(manifest.filter("reason IS NULL"), "file_name")
    )
    rejected = Allowlist.of(
        distinct_keys(manifest.filter("reason IS NOT NULL"), "digest")
    )
    return rejected.drop(accepted.drop(landed).withColumn("digest", digest))


@tidy
def _stage_new_files(landed: DataFrame, ledger: BatchLedger) -> DataFrame | None:
    """Stage the records from new files and return the file manifest, or None if no files are new."""
    new_files = _find_new_files(landed, ledger)
    if new_files.isEmpty():
        return None
    unpacked = UnpackedFiles(new_files)
    readers = {feed: partial(unpacked.records, feed) for feed in schemas.FEEDS}
    readers["tmdb_films"] = partial(deliveries.film_records, unpacked)
    records = dict(
        zip(readers, run_concurrently(new_files.sparkSession, readers.values()))
    )
    films = materialize(records["tmdb_films"])
    records["tmdb_films"] = deliveries.select_valid_films(films)
    rejected = union_all(
        [
            deliveries.find_rejected_files(unpacked),
            deliveries.find_invalid_film_files(films),
        ]
    )
    manifest = new_files.select("file_name", "feed", "digest").join(
        rejected, "file_name", "left"
    )
    writes = partial(materialize, manifest.distinct()), partial(ledger.stage, records)
    return run_concurrently(landed.sparkSession, writes)[0]


def _apply_latest_batch(study: Study, ledger: BatchLedger) -> None:
    warehouse = ledger.warehouse
    run = Run.resume_or_start(warehouse, refresh.fingerprint(study, warehouse))
    for stage in refresh.RT_MOVIES, refresh.LOOKUPS:
        run.mark_done(stage.name)

    def apply_delta(handler: _DeltaHandler) -> DataFrame | None:
        is_empty = all(ledger.latest(feed).isEmpty() for feed in handler.feeds)
        affected_keys = None if is_empty else handler.apply(study, ledger)
        for stage in handler.stages:
            run.mark_done(stage.name)
        return affected_keys

    # Film deltas are append-only. If a film is superseded, the refresh rebuilds the tables and view.
    handlers = (
        (_IMDB, _REVIEWS)
        if deltas.has_superseding_films(ledger)
        else (_FILMS, _IMDB, _REVIEWS)
    )
    results = run_concurrently(
        study.spark, (partial(apply_delta, handler) for handler in handlers)
    )
    if _FILMS in handlers:
        if affected_keys := [keys for keys in results if keys is not None]:
            deltas.renew_view(study, warehouse, union_all(affected_keys))
        run.mark_done(refresh.COMBINED.name)
    refresh.run_stages(study, warehouse)
