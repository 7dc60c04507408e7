"""Exact top-k inner product search using vector-approximation files (VA-files).

Vectors and queries are hash-partitioned into blocks of bounded size, and each vector block gets its
own VA-file. A tile pairs one file with one query block. It scans the quantized cells to bound each
distance and emits the few candidates that may be among a query's nearest neighbours. Tiles never
read the candidates' exact vectors.

Candidates are then reranked in lower-bound order, across many blocks at once. Scoring the first few
gives each query a k-th distance, and the rest are scored only if their lower bound does not exceed
it. This guarantees an exact result.

Files are scanned in rounds of increasing size, and each query's k-th distance is the pruning
threshold for the next round. The number of candidates therefore grows logarithmically with the
table size. No broadcast is forced, so the query set can scale with the table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import astuple
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from nightreel.llm import tasks
from nightreel.llm.kernels.approximation_file import (
    ApproximationFile,
    exact_scores,
    from_bytes,
    to_bytes,
)
from nightreel.llm.storage import stored
from nightreel.operators.conform import union_all
from nightreel.operators.joins import skew_join
from nightreel.operators.ranking import top_per_group
from nightreel.sources.workspace import discard, materialize

BLOCK_VALUES = 1 << 21

_MIN_ROW_VALUES = 32
# Queries are not quantized, so they use smaller blocks than the VA-files do.
_QUERY_BLOCKS_PER_FILE = 8
_INITIAL_READS_PER_RESULT = 2
_ROUND_GROWTH_FACTOR = 8


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    bits: int = 6,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for up to `k` top matches per query.

    Both inputs need `vec_id` and `embedding`. A query never matches a row with its own id, and ties
    go to the smaller id. For cosine similarity, normalize the vectors to unit length first. If both
    inputs hold integers, scores are exact and saturate at the int64 limits. Otherwise they are
    doubles.

    Rows with a null id or vector, or a null or non-finite component, are skipped. Shorter vectors
    are zero-padded. Duplicate rows can each be returned, while duplicate queries are deduplicated.
    Different queries that share an id are ranked separately.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and a cell has from 1 to 8 bits")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    kind = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def encode_va_file(block: pa.Table, matrix: np.ndarray) -> bytes:
        va_file = ApproximationFile.of(block["vec_id"].to_numpy(), matrix, bits)
        return to_bytes(block["key"].to_numpy(), *astuple(va_file))

    vector_rows = materialize(
        _with_key_and_width(
            _prune_duplicate_vectors(_filter_valid_vectors(vectors, kind), k)
        )
    )
    query_rows = materialize(
        _with_key_and_width(_filter_valid_vectors(queries, kind).distinct())
    )
    va_files, num_files = _blocks(vector_rows, encode_va_file, block_values)
    intermediates = [vector_rows, query_rows]
    if num_files > _ROUND_GROWTH_FACTOR:
        intermediates.append(va_files := stored(va_files))
    top_k, file_range = None, range(0)
    while file_range.stop < num_files:
        file_range = range(
            file_range.stop,
            min(num_files, _ROUND_GROWTH_FACTOR * max(file_range.stop, 1)),
        )
        candidates = stored(
            _hopefuls(
                va_files,
                file_range,
                _with_distance_thresholds(query_rows, top_k, k),
                k,
                block_values,
            )
        )
        intermediates.append(
            top_k := _rerank_candidates(
                candidates,
                top_k,
                partial(_score_pairs, vector_rows, query_rows, kind),
                k,
            )
        )
        discard(candidates)
    for df in intermediates[:-1]:
        discard(df)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, kind: str) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id)", f"cast(embedding AS array<{kind}>) AS vector"
    )
    is_finite = "x IS NOT NULL AND abs(double(x)) < double('inf')"
    return typed.filter(f"vec_id IS NOT NULL AND forall(vector, x -> {is_finite})")


def _prune_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the first 2k copies of each vector, at most k per id. The rest cannot reach the top k."""
    capped_per_id = top_per_group(rows, ["vector", "vec_id"], ["vec_id"], k).drop(
        "place"
    )
    return top_per_group(capped_per_id, ["vector"], ["vec_id"], 2 * k).drop("place")


def _with_key_and_width(rows: DataFrame) -> DataFrame:
    """Add a surrogate `key` (unique once materialized) and a power-of-two size bucket, `width`."""
    width = expr(
        f"shiftleft(1L, int(ceil(log2(greatest(size(vector), {_MIN_ROW_VALUES})))))"
    )
    return rows.withColumns({"key": monotonically_increasing_id(), "width": width})


def _with_distance_thresholds(
    asked: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add each query's current k-th distance as its pruning threshold, `bar`."""
    if top_k is None:
        return asked.withColumn("bar", lit(math.inf))
    thresholds = top_k.filter(col("rank") == k).selectExpr(
        "query AS key", "-double(score) AS bar"
    )
    return asked.join(thresholds, "key", "left").fillna(math.inf, ["bar"])


def _hopefuls(
    va_files: DataFrame, file_range: range, asked: DataFrame, k: int, block_values: int
) -> DataFrame:
    def encode_queries(block: pa.Table, matrix: np.ndarray) -> bytes:
        return to_bytes(
            *(block[name].to_numpy() for name in ("key", "bar", "vec_id")), matrix
        )

    def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for tile in (row for batch in batches for row in batch.to_struct_array()):
            query_keys, thresholds, *query_arrays = from_bytes(tile["queries"].as_py())
            keys, *file_fields = from_bytes(tile["file"].as_py())
            va_file = ApproximationFile(*file_fields)
            results = list(va_file.scan(*query_arrays, k, thresholds))
            indices, lower_bounds = map(np.concatenate, zip(*results))
            repeated_query_keys = query_keys.repeat(
                [len(result.rows) for result in results]
            )
            yield repeated_query_keys, keys[indices], va_file.ids[indices], lower_bounds

    query_blocks, num_query_blocks = _blocks(
        asked, encode_queries, max(block_values // _QUERY_BLOCKS_PER_FILE, 1)
    )
    tiles = (
        va_files.filter(col("block").between(file_range[0], file_range[-1]))
        .selectExpr(
            "block AS i",
            f"explode(sequence(0L, {num_query_blocks - 1}L)) AS j",
            "data AS file",
        )
        .join(
            query_blocks.selectExpr(
                f"explode(sequence({file_range[0]}L, {file_range[-1]}L)) AS i",
                "block AS j",
                "data AS queries",
            ).hint("merge"),
            ["i", "j"],
        )
    )
    return tasks.map_partitions(
        tiles, scan_tiles, "query long, key long, vec_id long, lower double"
    )


def _blocks(
    rows: DataFrame, encode: Callable[..., bytes], block_values: int
) -> tuple[DataFrame, int]:
    """Hash rows into blocks and serialize each block's rows and vector matrix with `encode`.

    Return a DataFrame with one row per block, and the block count. Each width (at most 27) gets
    separate blocks, so short vectors are not padded to the length of long ones.
    """
    block_id, num_blocks = lit(0).cast("long"), 0
    for width, count in rows.groupBy("width").count().collect():
        num_buckets = tasks.num_partitions(count * width, block_values)
        bucket = num_blocks + pmod(xxhash64("key"), lit(num_buckets))
        block_id = when(col("width") == width, bucket).otherwise(block_id)
        num_blocks = num_blocks + num_buckets

    def encode_block(group: pa.Table) -> tasks.Columns:
        group = group.sort_by("vec_id")
        vectors = group["vector"].combine_chunks()
        values = vectors.flatten().to_numpy()
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(group), lengths.max()), values.dtype)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = values
        return group["block"][:1], [encode(group, matrix)]

    bucketed = rows.withColumn("block", block_id)
    return tasks.map_groups(
        bucketed, ["block"], encode_block, "block long, data binary"
    ), max(num_blocks, 1)


def _rerank_candidates(
    candidates: DataFrame,
    top_k: DataFrame | None,
    score_fn: Callable[[DataFrame], DataFrame],
    k: int,
) -> DataFrame:
    """Merge the candidates into each query's `top_k` from earlier rounds and materialize it."""
    sort_columns = ["lower", "vec_id", "key"]
    initial_reads = _INITIAL_READS_PER_RESULT * k
    initial_scores = materialize(
        score_fn(
            top_per_group(candidates, ["query"], sort_columns, initial_reads).drop(
                "place"
            )
        )
    )
    scored = initial_scores.withColumn("read", struct(*sort_columns))
    scored = scored if top_k is None else union_all([scored, top_k.drop("rank")])
    thresholds = scored.groupBy("query").agg(
        expr(
            f"get(sort_array(collect_list((-double(score) AS lower, vec_id))), {k - 1}) AS bar"
        ),
        F.max("read").alias("last_read"),
    )
    unscored = candidates.join(thresholds, "query").filter(
        struct(*sort_columns) > col("last_read")
    )
    within_threshold = unscored.filter("(lower, vec_id) <= bar").select(
        candidates.columns
    )
    all_scores = scored.drop("read").unionByName(score_fn(within_threshold))
    top_k = materialize(
        top_per_group(all_scores, ["query"], [desc("score"), "vec_id"], k, "rank")
    )
    discard(initial_scores)
    return top_k


def _score_pairs(
    rows: DataFrame, asked: DataFrame, kind: str, pairs: DataFrame
) -> DataFrame:
    """Join the candidate pairs to their exact vectors and add `query_id` and `score`."""
    passthrough_columns = [*pairs.columns, "query_id"]

    def score_batch(batch: pa.RecordBatch) -> tasks.Columns:
        operands = (batch[name].flatten().to_numpy() for name in ("ours", "theirs"))
        scores = exact_scores(*operands, batch["ours"].value_lengths().to_numpy())
        return *batch.select(passthrough_columns).columns, scores

    queries = asked.selectExpr(
        "key AS query", "vec_id AS query_id", "vector AS question"
    )
    joined = (
        skew_join(pairs, rows.select("key", "vector"), ["key"], "inner")
        .join(queries, "query")
        .selectExpr(
            *passthrough_columns,
            "slice(question, 1, size(vector)) AS ours",
            "slice(vector, 1, size(question)) AS theirs",
        )
    )
    schema = f"{joined.select(passthrough_columns).schema.toDDL()}, score {kind}"
    return tasks.map_partitions(
        joined, lambda batches: map(score_batch, batches), schema
    )
