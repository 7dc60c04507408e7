"""Streaming jobs over TMDB discovery pages and film collection rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    element_at,
    lit,
    min_by,
    shiftright,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import DecimalType

from nightreel.functions.shipping import shipped
from nightreel.operators.conform import union_all
from nightreel.operators.dedup import distinct_keys
from nightreel.plans import crawl, tmdb
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.schemas import BIGINT, BOOLEAN, DOUBLE, LINE_NO, TEXT, record
from nightreel.sources.keyed_table import KeyedTable
from nightreel.sources.warehouse import Warehouse
from nightreel.sources.workspace import materialize
from nightreel.streaming.job import StreamJob

TIER_ROI = record(
    budget_tier=TEXT,
    films=BIGINT,
    avg_roi=DOUBLE,
    adjusted_films=BIGINT,
    adjusted_avg_roi=DOUBLE,
    roi_cents=DecimalType(38, 0),
    adjusted_roi_cents=DecimalType(38, 0),
)

_OBSERVATION_FIELDS = ["title", "release_date", "popularity", "vote_count"]
_TIER_SUM_COLUMNS = ["films", "roi_cents", "adjusted_films", "adjusted_roi_cents"]

# Bucket adjacent ids into one state entry to avoid a Python call per film.
_STATE_BUCKET_BITS = 12
_FILM_STATE_DTYPE = np.dtype(
    [("id", "<i8"), (LINE_NO, "<i8"), ("tier", "<i2"), ("roi", "<f8")]
)
_MAX_LINE_NO = 2**63 - 1


def build_film_discovery_job(
    pages: DataFrame, stored_films: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that upserts each film's preferred observation, count, time range and `is_new`."""
    name = "discovered_films"
    films = (
        crawl.explode_page_results(pages, ["id", *_OBSERVATION_FIELDS])
        .groupBy("id")
        .agg(
            min_by(struct(*_OBSERVATION_FIELDS, "sweep"), "precedence").alias("winner"),
            count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .select("id", "winner.*", "sightings", "first_seen", "last_seen")
    )
    stored_ids = materialize(distinct_keys(stored_films, "id"))
    schema = record(*films.schema, is_new=BOOLEAN)
    table = KeyedTable(warehouse.spark, warehouse.path(name), schema, ["id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(crawl.with_is_new(batch_df, stored_ids), batch_id)

    writer = films.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(name, warehouse, writer, table.read)


def build_tier_roi_job(
    collection: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Build a job that incrementally aggregates ROI by budget tier.

    A late row with a lower `line_no` replaces its film, which may then change tier or drop out.
    The stateful operator therefore retracts the film's old contribution and emits the new one,
    so the cost of a batch depends only on its size. ROI is summed in integer hundredths, so
    retractions leave no rounding error.
    """
    name = "tier_roi"
    films = tmdb.classify_films(collection, rules).select(
        "id",
        coalesce(LINE_NO, lit(_MAX_LINE_NO)).alias(LINE_NO),
        zeroifnull(array_position(lit(rules.tier_names), col("budget_tier"))).alias(
            "tier"
        ),
        zeroifnull("roi").alias("roi"),
    )
    changes = (
        films.mapInArrow(_deduplicate_per_batch, films.schema)
        .withColumn("shelf", shiftright("id", _STATE_BUCKET_BITS))
        .groupBy("shelf")
        .applyInPandasWithState(
            _update_bucket_state,
            "tier int, roi double, sign long",
            "films binary",
            "update",
            "NoTimeout",
        )
        .withColumn("budget_tier", element_at(lit(rules.tier_names), col("tier")))
    )
    table = KeyedTable(warehouse.spark, warehouse.path(name), TIER_ROI, ["budget_tier"])

    roi_cents_expr = "CAST(sign * rint(roi * 100) AS DECIMAL(28, 0))"
    non_outlier_expr = f"roi <= {rules.unicorn_roi}"
    deltas = changes.selectExpr(
        "budget_tier",
        "sign AS films",
        f"{roi_cents_expr} AS roi_cents",
        f"IF({non_outlier_expr}, sign, 0) AS adjusted_films",
        f"IF({non_outlier_expr}, {roi_cents_expr}, 0) AS adjusted_roi_cents",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            union_all([batch_df, table.read(before=batch_id)])
            .groupBy("budget_tier")
            .agg(*(F.sum(column).alias(column) for column in _TIER_SUM_COLUMNS))
            .where("films > 0")
            .selectExpr(
                "*",
                "double(roi_cents) / 100 / films AS avg_roi",
                "try_divide(double(adjusted_roi_cents) / 100, adjusted_films) AS adjusted_avg_roi",
            )
        )
        table.replace(totals, batch_id)

    def read_result() -> DataFrame:
        return table.read().drop("roi_cents", "adjusted_roi_cents")

    writer = deltas.writeStream.outputMode("update").foreachBatch(merge_batch)
    return StreamJob(name, warehouse, writer, read_result)


def _find_first_row_indices(ids: np.ndarray, line_numbers: np.ndarray) -> np.ndarray:
    """Return the index of each id's row with the lowest line number. Ties go to the earlier row."""
    order = np.argsort(line_numbers, kind="stable")
    return order[np.unique(ids[order], return_index=True)[1]]


@shipped
def _deduplicate_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop null ids and deduplicate each Arrow batch by id to reduce skew before the shuffle."""
    for batch in batches:
        valid_rows = batch.filter(batch["id"].is_valid())
        yield valid_rows.take(
            _find_first_row_indices(
                valid_rows["id"].to_numpy(), valid_rows[LINE_NO].to_numpy()
            )
        )


@shipped
def _update_bucket_state(
    _: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store the first row per id in a bucket's state and yield changes to financial films.

    Retracted rows have sign -1 and inserted rows have sign +1.
    """
    state_rows = np.frombuffer(state.get[0] if state.exists else b"", _FILM_STATE_DTYPE)
    for pdf in arrivals:
        fields = [pdf[name] for name in _FILM_STATE_DTYPE.names]
        rows = np.concatenate(
            [state_rows, np.rec.fromarrays(fields, dtype=_FILM_STATE_DTYPE)]
        )
        first_indices = _find_first_row_indices(rows["id"], rows[LINE_NO])
        sign = np.bincount(first_indices, minlength=len(rows)) - (
            np.arange(len(rows)) < len(state_rows)
        )
        changes = pd.DataFrame({"tier": rows["tier"], "roi": rows["roi"], "sign": sign})
        yield changes[(sign != 0) & (rows["tier"] > 0)]
        state_rows = rows[first_indices]
    state.update((state_rows.tobytes(),))
