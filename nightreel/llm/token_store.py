"""On-disk storage for a tokenized corpus, with one compressed wavelet matrix per shard.

Each shard is one file containing its bit planes, rank directory, alphabet and document list. The
same structure serves document reads, single-token lookups, counts and occurrence searches. Shards
are single-row Parquet files, so Spark commits them safely on any file system even when tasks are
retried, and the document list can be read without loading the bit planes.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from nightreel.llm import tasks
from nightreel.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
)
from nightreel.llm.kernels.chunk_memo import append_end_id
from nightreel.llm.kernels.library_encoders import id_encoder
from nightreel.llm.kernels.wavelet_matrix import WaveletMatrix
from nightreel.llm.storage import lean_execution
from nightreel.sources.workspace import LARGE_ROW_WRITE_OPTIONS

SHARD_BYTES = 8 << 20

# `part` is the doc_id range partition, and `part_start` is the shard's token offset within it.
_SHARD_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " alphabet array<long>, planes binary, directory binary"
)


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> "TokenStore":
    """Tokenize documents, append `end_id` to each, and write to a new folder in `doc_id` order.

    Each shard covers about `shard_bytes` of text. Documents are never split, so a longer one makes
    a larger shard. Null text is treated as empty and yields only `end_id`. Rows with duplicate ids
    are all written, ordered by text hash, and null ids sort last. Other columns are ignored, and
    empty input produces an empty store.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder = tasks.WorkerLocal(docs.sparkSession, id_encoder, tokenizer_json)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        part_start = 0
        for shard in tasks.rebatch(batches, shard_bytes):
            encoded = (
                encoder.get().encode(batch["text"]) for batch in tasks.rebatch([shard])
            )
            id_arrays, offsets = zip(
                *(append_end_id(tokens, end_id) for tokens in encoded)
            )
            ids, lengths = np.concatenate(id_arrays), np.concatenate(
                [*map(np.diff, offsets)]
            )
            alphabet, planes, directory = WaveletMatrix.build(ids)
            list_cols = [
                to_list_array(arr, [0, len(arr)])
                for arr in (shard["doc_id"], lengths, alphabet)
            ]
            yield shard["part"][:1], [part_start], [len(ids)], *list_cols, [planes], [
                directory
            ]
            part_start += len(ids)

    sort_keys = asc_nulls_last("doc_id"), col("tie_break")
    sorted_docs = (
        tasks.select_texts(docs, xxhash64(tasks.sanitise_text()).alias("tie_break"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    writer = tasks.map_partitions(sorted_docs, build_shards, _SHARD_SCHEMA).write
    with lean_execution(docs.sparkSession):
        writer.options(**LARGE_ROW_WRITE_OPTIONS, maxRecordsPerFile=1).parquet(folder)
    return TokenStore(docs.sparkSession, folder)


class TokenStore:
    """Reader for the output of `write_tokens`. Positions are corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""

        def read_shard(shard: _Shard) -> tasks.Columns:
            ids = to_binary_array(shard.matrix.ids(), shard.offsets)
            return (
                shard.doc_ids,
                shard.start + shard.offsets[:-1],
                np.diff(shard.offsets),
                ids,
            )

        return self._map(
            self._shards,
            read_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Look up the `token_id` at each valid `position`, skipping other partitions' files."""
        requested = np.array(positions, np.int64)
        parts = list(self._part_starts)
        starts = np.array(list(self._part_starts.values()))
        matching_parts = {
            parts[idx - 1] for idx in starts.searchsorted(requested, "right") if idx
        }

        def read_shard(shard: _Shard) -> tasks.Columns:
            in_shard = requested[
                (shard.start <= requested)
                & (requested < shard.start + shard.matrix.size)
            ]
            return in_shard, shard.matrix.access(in_shard - shard.start)

        shards = self._shards.filter(col("part").isin(matching_parts))
        return self._map(shards, read_shard, "position long, token_id long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id` without decoding any shards.

        An id that does not occur has a count of 0. An empty store returns no rows.
        """
        unique_ids = sorted(set(token_ids))

        def read_shard(shard: _Shard) -> tasks.Columns:
            return unique_ids, [shard.matrix.count(token) for token in unique_ids]

        shard_counts = self._map(
            self._shards, read_shard, "token_id long, occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each `position` of a token, with its `doc_id` and `offset` in that document."""

        def read_shard(shard: _Shard) -> tasks.Columns:
            positions = shard.matrix.occurrences(token_id)
            doc_idx = shard.offsets.searchsorted(positions, "right") - 1
            return (
                shard.start + positions,
                shard.doc_ids.take(doc_idx),
                positions - shard.offsets[doc_idx],
            )

        return self._map(
            self._shards, read_shard, "position long, doc_id long, offset long"
        )

    @cached_property
    def _part_starts(self) -> dict[int, int]:
        """The starting token offset of each range partition. Collects one row per write task."""
        totals = sorted(self._shards.groupBy("part").sum("n_tokens").collect())
        starts = accumulate((total for _, total in totals), initial=0)
        return {part: start for (part, _), start in zip(totals, starts)}

    def _map(
        self,
        shards: DataFrame,
        read_shard: Callable[[_Shard], tasks.Columns],
        schema: str,
    ) -> DataFrame:
        part_starts = self._part_starts

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                matrix = WaveletMatrix(
                    row["n_tokens"].as_py(),
                    row["alphabet"].values.to_numpy(),
                    row["planes"].as_py(),
                    row["directory"].as_py(),
                )
                start = part_starts[row["part"].as_py()] + row["part_start"].as_py()
                offsets = lengths_to_offsets(row["doc_tokens"].values.to_numpy())
                yield read_shard(_Shard(start, row["doc_ids"].values, offsets, matrix))

        return tasks.map_partitions(shards, read_partition, schema)
