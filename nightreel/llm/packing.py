"""Hierarchical multi-length packing of documents into training sequences.

Documents are hash-partitioned into bounded-size pools, which also mixes their sources. Each pool
assigns documents to the smallest context size that fits, packs each tier, fills gaps in long
windows from the shorter tiers, and groups windows with similar attention cost into training steps.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lit, octet_length, pmod, xxhash64

from nightreel.llm import tasks
from nightreel.llm.kernels.arrays import (
    to_binary_array,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
)
from nightreel.llm.kernels.chunk_memo import append_end_id
from nightreel.llm.kernels.library_encoders import id_encoder
from nightreel.llm.kernels.tier_packing import PoolPacker, Window

TIERS = (256, 1024, 4096)
POOL_BYTES = 8 << 20

_WINDOWS_PER_BATCH = 256
_PIECE_FIELDS = ("doc_id", "start", "length", "offset", "doc_tokens")
_SEQUENCE_SCHEMA = (
    "sequence_id long, window int, step_id long, worker int, ids binary,"
    f" pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    workers: int = 8,
    cut_to_fill: bool = True,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence: `sequence_id`, `window`, `step_id`, `worker`, `ids` and `pieces`.

    `ids` are little-endian unsigned 32-bit integers, without padding. A piece records its `doc_id`,
    its `start` and `length` within that document's `doc_tokens`, and its `offset` in the sequence.
    All windows in a step have the same size, and each worker's token budget is the longest tier.

    A document is encoded as its token ids followed by `end_id`. It is split if it exceeds the
    longest tier or, with `cut_to_fill`, to fill a gap that no whole document fits. With that
    option, only a pool's last sequence can be underfilled. Only its last step can be incomplete.

    Null text is treated as empty, so it encodes to just `end_id`. Every row is packed, even if its
    id is null or duplicated. The result does not depend on row order or partitioning.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    sizes = sorted(set(tiers))
    if (
        workers < 1
        or not sizes
        or sizes[0] < 1
        or any(sizes[-1] % size for size in sizes)
    ):
        raise ValueError(
            "packing needs workers, and tiers that all divide the longest one"
        )
    texts = tasks.select_texts(docs)
    tokenizer_config = Path(tokenizer_file).read_text("utf-8")
    encoder = tasks.WorkerLocal(docs.sparkSession, id_encoder, tokenizer_config)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for pool_id, pool_batches in _group_by_pool(batches):
            next_sequence_id = next_step_id = pool_id << 32
            # A pool only needs splitting when it is skewed by a heavily duplicated row.
            for chunk in tasks.rebatch(pool_batches, 2 * pool_bytes):
                documents = []
                for batch in tasks.rebatch([chunk]):
                    token_ids, offsets = append_end_id(
                        encoder.get().encode(batch["text"]), end_id
                    )
                    documents += np.split(token_ids, offsets[1:-1])
                packer = PoolPacker(
                    [len(token_ids) for token_ids in documents], sizes, cut_to_fill
                )
                windows = list(packer.windows(workers))
                for start in range(0, len(windows), _WINDOWS_PER_BATCH):
                    window_batch = windows[start : start + _WINDOWS_PER_BATCH]
                    yield _build_sequence_rows(
                        window_batch,
                        documents,
                        chunk["doc_id"],
                        next_sequence_id + start,
                        next_step_id,
                    )
                next_sequence_id += len(windows)
                next_step_id += windows[-1].step + 1

    total_bytes = texts.agg(
        F.sum(octet_length("text").cast("long") + tasks.ROW_BYTES)
    ).first()[0]
    row_hash = xxhash64("doc_id", "text")
    pooled = texts.withColumn(
        "pool", pmod(row_hash, lit(tasks.num_partitions(total_bytes, pool_bytes)))
    )
    partitioned = pooled.repartition("pool").sortWithinPartitions(
        "pool", "doc_id", "text"
    )
    return tasks.map_partitions(partitioned, pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its sequence's columns and `ids` sliced to that piece."""
    pieces = sequences.select("*", inline("pieces")).drop("pieces")
    return pieces.withColumn(
        "ids", expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    )


def _group_by_pool(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["pool"].to_numpy())), len(batch)]
        )
    )
    return groupby(runs, lambda run: run["pool"][0].as_py())


def _build_sequence_rows(
    windows: list[Window],
    documents: list[np.ndarray],
    doc_ids: pa.Array,
    first_sequence_id: int,
    first_step_id: int,
) -> tasks.Columns:
    sizes, steps, workers, contents = zip(*windows)
    pieces = [piece for content in contents for piece in content]
    doc_idx, start, length = np.array(pieces).T
    piece_offsets = lengths_to_offsets([len(content) for content in contents])
    token_offsets = lengths_to_offsets(length)
    offset = (
        token_offsets[:-1] - token_offsets[piece_offsets][segment_ids(piece_offsets)]
    )
    fields = (
        doc_ids.take(doc_idx),
        start,
        length,
        offset,
        [len(documents[i]) for i in doc_idx],
    )
    token_ids = np.concatenate(
        [
            documents[piece.doc][piece.start : piece.start + piece.length]
            for piece in pieces
        ]
    )
    return (
        first_sequence_id + np.arange(len(windows)),
        np.array(sizes),
        first_step_id + np.array(steps),
        np.array(workers),
        to_binary_array(token_ids, token_offsets[piece_offsets]),
        to_list_array(pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_offsets),
    )
