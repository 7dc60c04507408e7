"""Exact deduplication that compares only texts with matching fingerprints.

Each partition aggregates its text fingerprints into counting quotient filters, one per fingerprint
shard. Each shard's filters are merged losslessly, and texts with a fingerprint count above one are
compared byte for byte. All other texts are guaranteed to be unique.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from nightreel.llm import tasks
from nightreel.llm.kernels.quotient_filter import QuotientFilter
from nightreel.llm.storage import stored
from nightreel.operators.joins import Allowlist, skew_join

WHITE_SPACE = " \t\n\v\f\r"

# Maximum number of shards a filter is split into per step, to avoid tiny shards.
FAN_OUT = 256

_FILTER_ENTRIES = 1 << 20
_FILTER_SCHEMA = "shard long, filter binary"


def find_duplicate_groups(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they match after removing ASCII whitespace, and the digest is computed
    on this normalised text. Null text is treated as empty. Each group keeps the longest original
    text, breaking ties by smallest id, nulls last. Identical rows are ordinary duplicates, so
    exactly one row per group is kept. Lowering `fingerprint_bits` adds comparisons but never
    changes the result. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    texts = tasks.select_texts(docs)
    flagged = _find_duplicate_fingerprints(texts, fingerprint_bits).join(
        texts.withColumn("fingerprint", _fingerprint(fingerprint_bits)), "left"
    )
    rows = stored(
        flagged.withColumn("normal", _normalised_text()).select(
            "doc_id",
            _dedup_priority(monotonically_increasing_id()).alias("preference"),
            sha2("normal", 256).alias("text_sha256"),
            when(col("listed"), col("normal")).alias("suspect"),
        )
    )
    candidates = rows.filter("suspect IS NOT NULL")
    groups = candidates.groupBy("text_sha256", "suspect").agg(
        F.min("preference").alias("best"), count("*").alias("group_size")
    )
    verified = skew_join(
        candidates.drop("suspect"), groups.drop("suspect"), ["text_sha256"], "inner"
    )
    unique = rows.filter("suspect IS NULL").selectExpr(
        "*", "preference AS best", "1L AS group_size"
    )
    return verified.unionByName(unique.drop("suspect")).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "preference = best AS kept",
        "text_sha256",
    )


def remove_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all columns unchanged."""
    duplicate_fingerprints = _find_duplicate_fingerprints(
        tasks.select_texts(docs), fingerprint_bits
    )
    rows = tasks.select_texts(docs, struct("*").alias("row")).withColumn(
        "fingerprint", _fingerprint(fingerprint_bits)
    )
    deduplicated = (
        duplicate_fingerprints.keep(rows)
        .groupBy("fingerprint", _normalised_text())
        .agg(min_by("row", _dedup_priority(xxhash64("text"))).alias("row"))
    )
    return (
        duplicate_fingerprints.drop(rows)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _normalised_text() -> Column:
    text = col("text")
    for space in WHITE_SPACE:
        text = replace(text, lit(space))
    return text.cast("binary")


def _fingerprint(bits: int) -> Column:
    if not 2 <= bits <= 64:
        raise ValueError("a fingerprint has from 2 to 64 bits")
    return shiftrightunsigned(xxhash64(_normalised_text()), 64 - bits)


def _dedup_priority(tie_break: Column) -> Column:
    """Build a sort key that is lowest for the row to keep."""
    return struct(
        (-length("text")).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        tie_break.alias("tie_break"),
    )


def _find_duplicate_fingerprints(texts: DataFrame, bits: int) -> Allowlist:
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, tasks.num_partitions(texts.count(), _FILTER_ENTRIES))
    levels = tasks.get_fan_out_levels(num_shards, FAN_OUT)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        return (
            _shard_filter(QuotientFilter.of(batch, bits), levels[0])
            for batch in _batch_fingerprints(batches)
        )

    def reshard(target_shards: int, group: pa.Table) -> tasks.Columns:
        return _shard_filter(_merged(group), target_shards)

    def find_duplicates(shard: pa.Table) -> tasks.Columns:
        fingerprints, counts = _merged(shard).entries()
        return [fingerprints[counts > 1].view(np.int64)]

    filters = tasks.map_partitions(
        texts.select(_fingerprint(bits)), build_filters, _FILTER_SCHEMA
    )
    for source_shards, target_shards in pairwise(levels):
        salted = filters.withColumn(
            "team", pmod(F.hash("filter"), lit(levels[-1] // source_shards))
        )
        filters = tasks.map_groups(
            salted, ["shard", "team"], partial(reshard, target_shards), _FILTER_SCHEMA
        )
    return Allowlist.of(
        tasks.map_groups(filters, ["shard"], find_duplicates, "fingerprint long")
    )


def _shard_filter(quotient_filter: QuotientFilter, num_shards: int) -> tasks.Columns:
    shards = quotient_filter.split(num_shards)
    return list(shards), [shard.to_bytes() for shard in shards.values()]


def _merged(group: pa.Table) -> QuotientFilter:
    return QuotientFilter.merged(
        [*map(QuotientFilter.from_bytes, group["filter"].to_pylist())]
    )


def _batch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in batches, each sized for one set of filters."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch.column(0).to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= _FILTER_ENTRIES:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
