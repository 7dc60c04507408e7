"""Corpus-wide counts of hashed word n-grams, joined back to the documents that contain them.

One row per n-gram would shuffle many times the corpus size. Instead, texts are tokenized once into
materialized blocks of words. Each block sends its distinct keys, pre-aggregated and compressed, as
requests partitioned by key range. Each range sums the counts and responds to every block with only
the totals, in request order. A hot key that occurs in every document thus costs one entry per
block. When there are too many ranges for each to get a sizeable part of a block, intermediate
relays aggregate many blocks' requests for a wide range and forward them to the finer ranges.

Keys are 64-bit hashes. Colliding n-grams are counted together, which affects one in twenty million
at a trillion distinct n-grams.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from nightreel.llm import tasks
from nightreel.llm.kernels import arrays
from nightreel.llm.kernels.words import split_words
from nightreel.llm.storage import stored, store_with_sums

_REQUEST_SCHEMA = "asker long, key_range long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, key_range long, totals binary, n_keys long"
_BEFORE_TEXT = np.uint64(1)
_END_OF_TEXT = np.uint64(2)


@dataclass(frozen=True)
class TaskSizes:
    """Per-task limits on data size and fan-out. These do not affect results.

    The defaults need no relays up to 4 billion words, and one relay level up to 17 trillion.
    """

    block_bytes: int = 6 << 20
    range_keys: int = 1 << 20
    fan_out: int = 4096


@dataclass
class Block:
    """A batch of whole documents, each with its non-text columns, word hashes and an end marker."""

    documents: pa.StructArray
    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialize a block from one stored row."""
        return cls(
            row["documents"][0].values,
            np.frombuffer(row["vocabulary"][0].as_py(), np.uint64),
            arrays.unpack(row["codes"][0].as_py()).astype(np.int32),
            arrays.lengths_to_offsets(row["lengths"][0].values.to_numpy()),
        )

    def ngrams(self, size: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, left-padded at the start of a text."""
        keys = word_hashes = self.vocabulary[self.codes]
        for _ in range(size - 1):
            keys = (
                arrays.mix64(arrays.lag_in_segment(keys, self.offsets, _BEFORE_TEXT))
                + word_hashes
            )
        return keys


@dataclass(frozen=True)
class NgramTotals:
    """The materialized responses for each block, and the number of keys with a non-zero total."""

    answers: DataFrame
    distinct: int


class WordBlocks:
    """A corpus tokenized into stored blocks. Non-text columns are retained and must be small."""

    def __init__(
        self,
        texts: DataFrame,
        normalize: Callable[[pa.Array], pa.Array],
        sizes: TaskSizes = TaskSizes(),
    ):
        def build_block(batch: pa.RecordBatch) -> tasks.Columns:
            words = split_words(normalize(batch["text"]))
            codes = np.insert(words.codes + 1, words.offsets[1:], 0)
            return (
                arrays.to_list_array(
                    batch.drop_columns("text").to_struct_array(), [0, len(batch)]
                ),
                [np.append(_END_OF_TEXT, words.hashes()).tobytes()],
                [arrays.pack(codes)],
                arrays.to_list_array(np.diff(words.offsets) + 1, [0, len(batch)]),
                [len(codes)],
                [len(batch)],
            )

        schema = (
            f"documents array<{texts.drop('text').schema.simpleString()}>, vocabulary binary,"
            " codes binary, lengths array<long>, n_tokens long, n_documents long"
        )
        blocks = tasks.map_texts(texts, build_block, schema, sizes.block_bytes)
        self.table, sums = store_with_sums(
            blocks.withColumn("block", monotonically_increasing_id()),
            "n_tokens",
            "n_documents",
        )
        self.n_tokens = sums["n_tokens"]
        self.n_documents = sums["n_documents"]
        self._sizes = sizes

    def total(
        self, count_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> NgramTotals:
        """Sum counts by key across all blocks.

        `count_fn` must return a block's distinct keys in ascending order, and their counts.
        """
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        min_ranges = max(
            parallelism, tasks.num_partitions(self.n_tokens, self._sizes.range_keys)
        )
        levels = tasks.get_fan_out_levels(min_ranges, self._sizes.fan_out)

        def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                yield _build_requests(
                    row["block"][0], *count_fn(Block.of(row)), levels[0]
                )

        requests = tasks.map_partitions(self.table, emit_requests, _REQUEST_SCHEMA)
        responses, sums = store_with_sums(_resolve_requests(requests, levels), "n_keys")
        return NgramTotals(responses.drop("n_keys"), sums["n_keys"])

    def map_with_totals(
        self,
        totals: Sequence[NgramTotals],
        map_fn: Callable[[Block, list[np.ndarray]], tasks.Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `map_fn` to each block and its keys' global counts from each entry of `totals`."""
        total_indices = range(len(totals))

        def process_block(block: pa.Table, responses: pa.Table) -> tasks.Columns:
            key_totals = [
                _concat_totals(responses.filter(pc.equal(responses["tally"], i)))
                for i in total_indices
            ]
            return map_fn(Block.of(block), key_totals)

        tagged = (
            total.answers.withColumn("tally", lit(i)) for i, total in enumerate(totals)
        )
        responses = reduce(DataFrame.union, tagged)
        return tasks.map_cogroups(
            self.table.groupBy("block"),
            responses.groupBy("asker"),
            process_block,
            schema,
        )


def _resolve_requests(requests: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Recursively compute the responses to requests partitioned into `levels[0]` key ranges."""
    if len(levels) == 1:
        return tasks.map_groups(
            requests, ["key_range"], _build_responses, _RESPONSE_SCHEMA
        )

    def forward_requests(asked: pa.Table) -> tasks.Columns:
        keys, counts, _ = _unpack_requests(asked)
        return _build_requests(
            asked["relay"][0], *arrays.sum_by_key(keys, counts), levels[1]
        )

    relays_per_range = levels[-1] // levels[0]
    relay_id = expr(
        f"key_range * {relays_per_range} + pmod(xxhash64(asker), {relays_per_range})"
    )
    relayed = stored(requests.withColumn("relay", relay_id))
    responses = _resolve_requests(
        tasks.map_groups(relayed, ["relay"], forward_requests, _REQUEST_SCHEMA),
        levels[1:],
    )
    return tasks.map_cogroups(
        relayed.groupBy("relay"),
        responses.groupBy("asker"),
        _build_responses,
        _RESPONSE_SCHEMA,
    )


def _build_requests(
    requester_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> tasks.Columns:
    key_range = (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    starts = np.flatnonzero(arrays.run_start_mask(key_range))
    return (
        pa.repeat(requester_id, len(starts)),
        key_range[starts],
        [arrays.pack_sorted(part) for part in np.split(keys, starts[1:])],
        [arrays.pack(part) for part in np.split(counts, starts[1:])],
    )


def _build_responses(asked: pa.Table, replies: pa.Table | None = None) -> tasks.Columns:
    """Return each request's totals, summed over `asked` or, for a relay, taken from `replies`."""
    keys, counts, offsets = _unpack_requests(asked)
    ranks = arrays.dense_ranks(keys)
    if replies is None:
        totals = np.bincount(ranks, counts).astype(np.int64)
        n_keys = np.count_nonzero(totals)
    else:
        totals, n_keys = _concat_totals(replies), pc.sum(replies["n_keys"]).as_py()
    packed_totals = [
        arrays.pack(totals[part]) for part in np.split(ranks, offsets[1:-1])
    ]
    return (
        asked["asker"],
        asked["key_range"],
        packed_totals,
        [n_keys] + [0] * (len(asked) - 1),
    )


def _unpack_requests(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = [arrays.unpack_sorted(packed.as_py()) for packed in asked["keys"]]
    counts = [arrays.unpack(packed.as_py()) for packed in asked["counts"]]
    return (
        np.concatenate(keys),
        np.concatenate(counts),
        arrays.lengths_to_offsets([*map(len, keys)]),
    )


def _concat_totals(responses: pa.Table) -> np.ndarray:
    return np.concatenate(
        [*map(arrays.unpack, responses.sort_by("key_range")["totals"].to_pylist())]
    )
