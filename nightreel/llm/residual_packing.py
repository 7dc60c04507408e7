"""Best-fit bin packing of documents into sequences, splitting only oversized documents.

Each partition packs its own documents. Nearly full bins are final, so their tokens are never
shuffled. Underfull bins go through a tree merge: each node repacks its children's bins by best fit
and promotes those that are still underfull to its parent. The tree merge works on sizes only; the
tokens of the merged bins move once, at the end.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    reduce,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    zeroifnull,
)

from nightreel.llm import tasks
from nightreel.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
)
from nightreel.llm.kernels.best_fit import best_fit
from nightreel.llm.kernels.chunk_memo import append_end_id
from nightreel.llm.kernels.library_encoders import id_encoder
from nightreel.llm.storage import stored
from nightreel.operators.conform import union_all
from nightreel.sources.workspace import discard, materialize, materialize_and_measure

POOL_BYTES = 32 << 20
FAN_IN = 16
MAX_PROMOTED_BINS = 16_384

_BINS_PER_BATCH = 512
_PIECE_FIELDS = ("doc_id", "piece", "start", "length", "offset")
_BIN_SCHEMA = (
    "n_tokens long, ids binary,"
    " pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>"
)
_ITEM_SCHEMA = "node long, bins array<long>, n_tokens long, climbs boolean"
_SEQUENCE_COLUMNS = ["sequence_id", "n_tokens", "ids", "pieces"]


def pack_best_fit(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    min_fill_ratio: float = 0.99,
    fan_in: int = FAN_IN,
    climbing_bins: int = MAX_PROMOTED_BINS,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into one row per sequence: `sequence_id`, `n_tokens`, `ids` and `pieces`.

    `ids` holds little-endian unsigned 32-bit integers, without padding. Each piece has a `doc_id`,
    an index `piece`, its `start` and `length` in the document and its `offset` in the sequence.
    `end_id` is appended to each document's token ids. A document is split only if it exceeds
    `capacity`, in which case every piece after the first fills a sequence.

    Null text is treated as empty and yields only `end_id`. Every row is a document, even if its id
    is null or duplicated, and documents of equal length are packed in row order. Text is never
    truncated, other columns are ignored, and empty input produces empty output.

    Args:
        docs: the documents to pack.
        tokenizer_file: path to a tokenizer definition for the `tokenizers` library.
        end_id: the end-of-document token id.
        capacity: the maximum number of tokens per sequence.
        min_fill_ratio: the fraction of `capacity` at which a bin is final.
        fan_in: the number of children per node of the merge tree, whose leaves are the partitions.
        climbing_bins: the maximum number of bins a node promotes, emptiest first, which bounds its
            parent's memory. The rest are emitted as they are: anything that fits them also fits
            the emptier bins, and at most one bin per node is half empty.
        pool_bytes: the number of bytes of a partition's text to buffer and pack at a time.
    """
    if capacity < 1 or fan_in < 2:
        raise ValueError(
            "packing needs a capacity of at least 1 and a fan-in of at least 2"
        )
    min_tokens = min_fill_ratio * capacity
    local_bins = _pack_partitions(
        tasks.select_texts(docs), tokenizer_file, end_id, capacity, pool_bytes
    )
    bins = stored(
        local_bins.withColumns(
            {"sequence_id": monotonically_increasing_id(), "node": spark_partition_id()}
        )
    )
    underfull = bins.filter(col("n_tokens") < min_tokens)
    merge_func = partial(_merge_node, capacity, min_tokens, climbing_bins)
    merged = _concat_bins(underfull, _tree_merge(underfull, merge_func, fan_in))
    return (
        bins.filter(col("n_tokens") >= min_tokens)
        .select(_SEQUENCE_COLUMNS)
        .unionByName(merged)
    )


def _pack_partitions(
    texts: DataFrame, tokenizer_file: str, end_id: int, capacity: int, pool_bytes: int
) -> DataFrame:
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder = tasks.WorkerLocal(texts.sparkSession, id_encoder, tokenizer_json)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        doc_ids, documents, buffered_bytes = [], [], 0
        for batch in tasks.rebatch(batches, min(pool_bytes, tasks.BATCH_BYTES)):
            ids, offsets = append_end_id(encoder.get().encode(batch["text"]), end_id)
            doc_ids.append(batch["doc_id"])
            documents += np.split(ids, offsets[1:-1])
            buffered_bytes += batch["text"].nbytes + tasks.ROW_BYTES * len(batch)
            if buffered_bytes >= pool_bytes:
                yield from _pack_pool(pa.concat_arrays(doc_ids), documents, capacity)
                doc_ids, documents, buffered_bytes = [], [], 0
        if documents:
            yield from _pack_pool(pa.concat_arrays(doc_ids), documents, capacity)

    return tasks.map_partitions(texts, pack_partition, _BIN_SCHEMA)


def _pack_pool(
    doc_ids: pa.Array, documents: list[np.ndarray], capacity: int
) -> Iterator[tasks.Columns]:
    doc_lengths = np.array([len(ids) for ids in documents])
    piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_idx = segment_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    end = doc_lengths[doc_idx] - capacity * (
        np.diff(piece_offsets)[doc_idx] - 1 - piece_idx
    )
    start = np.maximum(end - capacity, 0)

    packed_order, bin_bounds = best_fit(end - start, capacity)
    for first_bin in range(0, len(bin_bounds) - 1, _BINS_PER_BATCH):
        bounds = bin_bounds[first_bin : first_bin + _BINS_PER_BATCH + 1]
        indices, bin_offsets = packed_order[bounds[0] : bounds[-1]], bounds - bounds[0]
        lengths = end[indices] - start[indices]
        token_offsets = lengths_to_offsets(lengths)
        offset = (
            token_offsets[:-1] - token_offsets[bin_offsets][segment_ids(bin_offsets)]
        )
        fields = (
            doc_ids.take(doc_idx[indices]),
            piece_idx[indices].astype(np.int32),
            start[indices],
            lengths,
            offset,
        )
        ids = np.concatenate(
            [documents[doc_idx[i]][start[i] : end[i]] for i in indices]
        )
        pieces = to_list_array(
            pa.StructArray.from_arrays(fields, _PIECE_FIELDS), bin_offsets
        )
        yield np.diff(token_offsets[bin_offsets]), to_binary_array(
            ids, token_offsets[bin_offsets]
        ), pieces


def _tree_merge(underfull: DataFrame, merge_func: partial, fan_in: int) -> DataFrame:
    """Map each underfull bin to the `merged_id` of its final sequence."""
    items, metrics = materialize_and_measure(
        underfull.select("node", array("sequence_id").alias("bins"), "n_tokens"),
        last_node=zeroifnull(F.max("node")),
    )
    levels = [items]
    finalized = []
    num_nodes = metrics["last_node"] + 1
    while num_nodes > 1 or not finalized:
        parents = items.withColumn("node", expr(f"node div {fan_in:d}"))
        levels.append(
            materialize(tasks.map_groups(parents, ["node"], merge_func, _ITEM_SCHEMA))
        )
        finalized.append(levels[-1].filter("NOT climbs"))
        items = levels[-1].filter("climbs")
        num_nodes = tasks.num_partitions(num_nodes, fan_in)
    assignments = materialize(
        union_all([*finalized, items]).select(
            array_min("bins").alias("merged_id"), explode("bins").alias("sequence_id")
        )
    )
    for level in levels:
        discard(level)
    return assignments


def _merge_node(
    capacity: int, enough: float, climbing_bins: int, items: pa.Table
) -> tasks.Columns:
    bin_ids = items["bins"].combine_chunks()
    sizes = items["n_tokens"].to_numpy()
    id_order = np.argsort(bin_ids.values.to_numpy()[bin_ids.offsets.to_numpy()[:-1]])
    packed_order, bounds = best_fit(sizes[id_order], capacity)
    order = id_order[packed_order]
    bin_ids = bin_ids.take(order)
    n_tokens = np.add.reduceat(sizes[order], bounds[:-1])
    is_promoted = n_tokens < enough
    is_promoted[np.argsort(n_tokens, kind="stable")[climbing_bins:]] = False
    node = np.full(len(n_tokens), items["node"][0].as_py())
    return (
        node,
        to_list_array(bin_ids.values, bin_ids.offsets.to_numpy()[bounds]),
        n_tokens,
        is_promoted,
    )


def _concat_bins(bins: DataFrame, assignments: DataFrame) -> DataFrame:
    """Concatenate each merged sequence's bins. A group holds at most one sequence's tokens."""
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("merged_id").orderBy("sequence_id")
    )
    shifted = transform(
        "pieces", lambda x: x.withField("offset", x.offset + col("shift"))
    )
    parts = sort_array(collect_list(struct("shift", "ids", shifted.alias("pieces"))))
    return (
        bins.join(assignments, "sequence_id")
        .withColumn("shift", running_total - col("n_tokens"))
        .groupBy(col("merged_id").alias("sequence_id"))
        .agg(F.sum("n_tokens").alias("n_tokens"), parts.alias("parts"))
        .withColumn("ids", reduce("parts.ids", lit(b""), lambda acc, x: concat(acc, x)))
        .withColumn("pieces", flatten("parts.pieces"))
        .select(_SEQUENCE_COLUMNS)
    )
