"""Align two tokenizer vocabularies using an inverted bitmap index of token id pairs.

Each text is encoded with both tokenizers and split into groups at the byte offsets where both have
a token boundary. Every A token is linked to every B token in the same group.

For each id pair, the index stores per-document link counts as bit planes: one compressed document
bitmap per bit of the count. ORing the planes gives the documents that contain the pair, and
popcounts give the document and link counts. As in a Roaring bitmap, each bitmap is split into
containers by document block. Blocks are disjoint, so their popcounts are additive, and even a pair
that occurs in every document shuffles only one count per block. The corpus totals are then mapped
back to documents through the postings.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from nightreel.llm import tasks
from nightreel.llm.kernels.arrays import run_start_mask, to_list_array
from nightreel.llm.kernels.bitmaps import Bitmap, build_bit_planes
from nightreel.llm.kernels.token_groups import Aligner
from nightreel.llm.storage import stored
from nightreel.operators.joins import skew_join
from nightreel.sources.workspace import materialize

BROADCAST_PAIRS = 2_000_000

# Pairs are encoded as a * _B_IDS + b. Each pair has a bitmap row of _STRIDE bits, one per document.
_B_IDS = 1 << 22
_STRIDE_BITS = 12
_STRIDE = 1 << _STRIDE_BITS

_DOC_FIELDS = ("doc_id", "n_a", "n_b", "n_groups", "groups")
_DOC_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string"
_BLOCK_SCHEMA = (
    f"docs array<struct<{_DOC_SCHEMA}>>, pairs array<long>, documents array<long>, links array<long>,"
    " planes array<binary>"
)


@dataclass(frozen=True)
class PairIndex:
    """Inverted index of token pairs, backed by the stored `blocks` from `build_alignment_index`."""

    blocks: DataFrame

    def pair_counts(self) -> DataFrame:
        """Return corpus-wide `documents` and `links` counts for each linked `a_id` and `b_id`.

        `is_best` flags the pairs with the highest document count for their `a_id`, including ties.
        """
        id_exprs = f"pair div {_B_IDS} AS a_id", f"pair % {_B_IDS} AS b_id"
        return self._totals.selectExpr(*id_exprs, "documents", "links", "is_best")

    def postings(self, a_id: int, b_id: int) -> DataFrame:
        """Return the `doc_id` and `links` count for each document that links the two token ids."""
        pair = a_id * _B_IDS + b_id

        def read_postings(block: pa.RecordBatch) -> tasks.Columns:
            row = block["pairs"].flatten().to_numpy().searchsorted(pair)
            links = np.zeros(_STRIDE, np.int64)
            for bit, plane in enumerate(_planes(block)):
                links[plane.row(row, _STRIDE).members()] += 1 << bit
            doc_indices = np.flatnonzero(links)
            return (
                block["docs"].flatten().field("doc_id").take(doc_indices),
                links[doc_indices],
            )

        matching_blocks = self.blocks.filter(
            array_contains("pairs", lit(pair).cast("long"))
        )
        return _map_blocks(matching_blocks, read_postings, "doc_id long, links long")

    def document_scores(self, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
        """Score each document by how common its links are in the corpus.

        `n_a`, `n_b`, `n_groups` and `n_links` count its tokens, groups and links, and `groups` holds
        the serialized groups. `n_best` counts the links whose pair is flagged `is_best`, and
        `count_sum` sums the pair's `documents` count over all links.

        With at most `broadcast_pairs` pairs, the totals (17 bytes each) are broadcast to avoid
        shuffling the bitmaps. Otherwise, each block is joined to the totals of its own pairs only.
        """
        totals, blocks, broadcast_totals = self._totals.drop("links"), self.blocks, None
        if totals.count() <= broadcast_pairs:
            sorted_totals = totals.toArrow().sort_by("pair")
            broadcast_totals = blocks.sparkSession.sparkContext.broadcast(
                list(map(np.array, sorted_totals.columns))
            )
        else:
            block_pairs = blocks.select("block", explode("pairs").alias("pair"))
            totals_by_block = skew_join(block_pairs, totals, ["pair"], "inner").groupBy(
                "block"
            )
            totals_array = sort_array(collect_list(struct(*totals.columns))).alias(
                "totals"
            )
            blocks = blocks.join(totals_by_block.agg(totals_array), "block", "left")

        def score_block(block: pa.RecordBatch) -> tasks.Columns:
            lookup = (
                broadcast_totals.value
                if broadcast_totals
                else map(np.array, block["totals"].flatten().flatten())
            )
            pairs, documents, is_best = lookup
            indices = pairs.searchsorted(block["pairs"].flatten().to_numpy())
            weights = (
                np.ones(len(indices), np.int64),
                is_best[indices].astype(np.int64),
                documents[indices],
            )
            docs = block["docs"].flatten()
            sums = np.zeros((len(weights), len(docs)), np.int64)
            for bit, plane in enumerate(_planes(block)):
                cells = plane.members()
                row = cells >> _STRIDE_BITS
                doc = cells & _STRIDE - 1
                for total, weight in zip(sums, weights):
                    np.add.at(total, doc, (weight << bit)[row])
            return *docs.flatten(), *sums

        return _map_blocks(
            blocks,
            score_block,
            f"{_DOC_SCHEMA}, n_links long, n_best long, count_sum long",
        )

    @cached_property
    def _totals(self) -> DataFrame:
        """Corpus-wide counts per pair. Each window partition has at most one row per B token id."""
        block_counts = self.blocks.select(
            inline(arrays_zip("pairs", "documents", "links"))
        )
        sums = (F.sum(name).alias(name) for name in ("documents", "links"))
        totals = block_counts.groupBy(col("pairs").alias("pair")).agg(*sums)
        max_documents = F.max("documents").over(
            Window.partitionBy(expr(f"pair div {_B_IDS}"))
        )
        return materialize(
            totals.withColumn("is_best", col("documents") == max_documents)
        )


def build_alignment_index(
    docs: DataFrame,
    tokenizer_file: str,
    piece_model_file: str,
    format_groups: Callable[[pa.Array], pa.Array] | None = None,
    block_bytes: int = tasks.BATCH_BYTES,
) -> PairIndex:
    """Index token alignments between a byte-level tokenizer (A) and a SentencePiece model (B).

    A space is prepended to the input of A, since B adds one itself. Special token strings are
    treated as plain text. Each document's `groups` are serialized like `a1,a2|b1;a3|b2,b3`, which is
    several times as long as the document. Pass `format_groups` to map an array of these strings to
    shorter ones.

    A text has no tokens, and so all-zero counts, if it is null or empty or if either tokenizer's
    token bytes do not reproduce it. Every row counts as a document, even with a null or duplicate
    id. Texts are never truncated, other columns are ignored, and empty input gives an empty index.
    """
    sources = (
        Path(tokenizer_file).read_text("utf-8"),
        Path(piece_model_file).read_bytes(),
    )
    aligner = tasks.WorkerLocal(docs.sparkSession, Aligner, sources)

    def index_block(rows: pa.RecordBatch) -> tasks.Columns:
        groups = aligner.get().groups(rows["text"])
        serialized = aligner.get().spelled(groups)
        serialized = (format_groups(serialized) if format_groups else serialized).cast(
            pa.string()
        )
        token_counts = (
            np.diff(side.offsets[groups.offsets]) for side in (groups.a, groups.b)
        )
        fields = rows["doc_id"], *token_counts, np.diff(groups.offsets), serialized
        columns = pa.StructArray.from_arrays(
            fields, _DOC_FIELDS
        ), *_build_inverted_index(*groups.links(_B_IDS, _STRIDE))
        return [to_list_array(column, [0, len(column)]) for column in columns]

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.rebatch(batches, block_bytes):
            for start in range(0, len(batch), _STRIDE):
                yield index_block(batch[start : start + _STRIDE])

    blocks = tasks.map_partitions(
        tasks.select_texts(docs), index_partition, _BLOCK_SCHEMA
    )
    return PairIndex(stored(blocks.withColumn("block", monotonically_increasing_id())))


def _build_inverted_index(cells: np.ndarray, link_counts: np.ndarray) -> tasks.Columns:
    """Return a block's pairs, their document and link counts, and its compressed bit planes."""
    is_first = run_start_mask(cells >> _STRIDE_BITS)
    pairs = cells[is_first] >> _STRIDE_BITS
    rows = is_first.cumsum() - 1
    planes = build_bit_planes(rows << _STRIDE_BITS | cells & _STRIDE - 1, link_counts)
    documents = Bitmap.union(planes).row_counts(len(pairs), _STRIDE)
    links = sum(
        plane.row_counts(len(pairs), _STRIDE) << bit for bit, plane in enumerate(planes)
    )
    return pairs, documents, links, pa.array([plane.compressed() for plane in planes])


def _planes(block: pa.RecordBatch) -> Iterator[Bitmap]:
    return map(Bitmap.decompressed, block["planes"].flatten().to_pylist())


def _map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], tasks.Columns], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        return (
            func(batch[row : row + 1]) for batch in batches for row in range(len(batch))
        )

    return tasks.map_partitions(
        blocks.drop("documents", "links"), process_partition, schema
    )
