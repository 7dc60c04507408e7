"""Byte-level BPE encoding and decoding using a rank file, without a shuffle."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from nightreel.llm import tasks
from nightreel.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
)
from nightreel.llm.kernels.chunk_memo import ChunkCache
from nightreel.llm.kernels.rank_queue import PairMerger, parse_ranks

# Pre-tokenizer regex for the 50k vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()

_IDS_PER_BATCH = 1 << 20


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize each document, returning one row per input row with `doc_id` and token `ids`.

    Each pattern match is encoded independently, with no special tokens. Merges use a bucket queue
    keyed by rank, so a million-byte pre-token costs no more per byte than a word. Letter and number
    classes follow Unicode 16.0, so the ids match tiktoken's for any character.

    Null text produces no tokens. Null document ids and duplicate rows are preserved.
    Text is never truncated, other columns are ignored, and empty input produces empty output.
    """

    def build_encoder(ranks: dict[bytes, int]) -> ChunkCache:
        return ChunkCache(
            PairMerger(ranks, pattern).encode, may_cut=pattern == SPLIT_PATTERN
        )

    encoder = tasks.WorkerLocal(
        docs.sparkSession, build_encoder, parse_ranks(Path(rank_file).read_bytes())
    )

    def encode_batch(batch: pa.RecordBatch) -> tasks.Columns:
        encoded = encoder.get().encode(batch["text"])
        return batch["doc_id"], to_list_array(encoded.values, encoded.offsets)

    return tasks.map_texts(
        tasks.select_texts(docs), encode_batch, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode token ids to bytes, returning one row per input row with `doc_id`, `ids` and `decoded`.

    A null array is treated as empty. Null or unknown token ids decode to the replacement character.
    Null document ids and duplicate rows are preserved. Arrays are never truncated, other columns
    are ignored, and empty input produces empty output.
    """

    def build_vocabulary(ranks: dict[bytes, int]) -> pa.Array:
        rank_to_token = {rank: token for token, rank in ranks.items()}
        token_bytes = [
            rank_to_token.get(rank, UNKNOWN) for rank in range(max(rank_to_token) + 2)
        ]
        return pa.array(token_bytes, pa.large_binary())

    ranks = parse_ranks(Path(rank_file).read_bytes())
    vocabulary = tasks.WorkerLocal(encoded.sparkSession, build_vocabulary, ranks)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.rebatch(batches, _IDS_PER_BATCH, by="ids"):
            token_bytes = vocabulary.get()
            ids = batch["ids"].flatten().fill_null(-1).to_numpy().view("u4")
            data, token_offsets = to_byte_buffer(
                token_bytes.take(ids.clip(max=len(token_bytes) - 1))
            )
            offsets = token_offsets[
                lengths_to_offsets(pc.list_value_length(batch["ids"]).to_numpy())
            ]
            yield batch["doc_id"], batch["ids"], to_binary_array(data, offsets)

    ids = coalesce("ids", array()).cast("array<int>").alias("ids")
    input_df = encoded.select(col("doc_id").cast("long").alias("doc_id"), ids)
    return tasks.map_partitions(
        input_df, decode_partition, "doc_id long, ids array<int>, decoded binary"
    )
