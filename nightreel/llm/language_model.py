"""Score documents with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimate of
each order. The weights depend on the token's context counts, bucketed by powers of two. They are
learned by expectation-maximization on held-out counts: each training document in turn is deleted
from the counts and predicted from all the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, inline, shiftright

from nightreel.llm import tasks
from nightreel.llm.kernels import arrays
from nightreel.llm.ngram_counts import Block, TaskSizes, WordBlocks
from nightreel.llm.storage import stored
from nightreel.sources.workspace import tidy

MAX_ORDER = 4

# A cell packs a bucket and each order's estimate, quantized to 0.5 in log2, into one integer. This
# keeps the size of the statistics used to fit the weights independent of the corpus size.
_BUCKET_BITS = 6
_ESTIMATE_BITS = 7
_STEPS_PER_DOUBLING = 2
_EM_STEPS, _EM_TOLERANCE = 500, 1e-6
_TOKENS_PER_BATCH = 1 << 18

_DOCUMENT_FIELDS = "doc_id: long, held_out: boolean"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class _TrainingStats:
    """Training corpus sizes. The vocabulary has one extra entry for out-of-vocabulary words."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and mixture weights, ordered from the uniform term to the highest order.

    Weights are keyed by bucket: the bit length of each context's count, shortest context first.
    """

    scores: DataFrame
    weights: dict[tuple[int, ...], list[float]]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    sizes: TaskSizes = TaskSizes(),
    leave_one_out: bool = False,
) -> ScoredCorpus:
    """Train on all documents that are not `held_out`, and score every document.

    The scores have one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in
    training), `train_tokens`, `base_score` (unigrams with add-half smoothing), `score` (both log10)
    and `perplexity`. Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an
    end-of-document token. No n-grams are pruned.

    By default, a training document's own n-grams are in the counts, so it scores far better than
    held-out ones. With `leave_one_out` its own counts are excluded, which makes the perplexities
    suitable for corpus filtering.

    A null text is treated as empty and has only the end token. Rows with a null `held_out` are used
    for training, and duplicate rows are counted separately. With no training documents, every token
    is unknown and has probability 1. Texts are never truncated, other columns are ignored, and an
    empty input produces an empty result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    texts = tasks.select_texts(docs, held_out.eqNullSafe(True).alias("held_out"))
    counts_df, stats = _count_block_ngrams(texts, order, sizes, leave_one_out)
    weights = _fit_weights(counts_df.select(inline("cells")), order, stats)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        return (_score(row, weights, stats, leave_one_out) for row in rows)

    scores_df = tasks.map_partitions(
        counts_df.drop("cells"), score_partition, _SCORES_SCHEMA
    )
    return ScoredCorpus(
        scores_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)")),
        {
            tuple(_digits(key, order - 1, _BUCKET_BITS)): mixture
            for key, mixture in weights.items()
        },
    )


@tidy
def _count_block_ngrams(
    texts: DataFrame, order: int, sizes: TaskSizes, leave_one_out: bool
) -> tuple[DataFrame, _TrainingStats]:
    """Return document blocks with each token's n-gram training counts, and corpus statistics."""
    blocks = WordBlocks(texts, pc.ascii_lower, sizes)
    totals = [blocks.total(_make_ngram_counter(n)) for n in range(1, order + 1)]
    stats = _TrainingStats(*_training_size(blocks), totals[0].distinct + 1)

    counts_df = stored(
        blocks.map_with_totals(
            totals,
            lambda block, counts: _deleted_interpolation_counts(
                block, counts, stats, leave_one_out
            ),
            f"documents array<struct<{_DOCUMENT_FIELDS}>>, lengths binary, counts array<binary>,"
            " cells array<struct<cell: long, events: long>>",
        )
    )
    return counts_df, stats


def _training_mask(block: Block) -> np.ndarray:
    held_out = block.documents.field("held_out").to_numpy(zero_copy_only=False)
    return np.repeat(~held_out, np.diff(block.offsets))


def _make_ngram_counter(n: int):
    return lambda block: arrays.sum_by_key(block.ngrams(n), _training_mask(block))


def _training_size(blocks: WordBlocks) -> tuple[int, int]:
    docs = blocks.table.select(inline(arrays_zip("documents", "lengths")))
    totals = (
        docs.filter("NOT documents.held_out")
        .agg(F.count("*"), F.sum("lengths"))
        .first()
    )
    return totals[0], totals[1] or 0


def _context_counts(
    counts: list[np.ndarray], offsets: np.ndarray, num_docs: np.ndarray | int
) -> list[np.ndarray]:
    """Return each token's context counts: the counts of n-grams ending at the previous token."""
    return [
        arrays.lag_in_segment(lower_order, offsets, num_docs)
        for lower_order in counts[:-1]
    ]


def _estimates(
    counts: list[np.ndarray], contexts: list[np.ndarray], batch: np.ndarray | slice
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return buckets and estimates for the tokens in `batch`. The first context is empty."""
    bucket = np.zeros(len(counts[0][batch]), np.int64)
    for ctx in contexts[1:]:
        bucket = bucket << _BUCKET_BITS | np.frexp(ctx[batch])[1]
    estimates = [
        count[batch] / np.maximum(ctx[batch], 1) for count, ctx in zip(counts, contexts)
    ]
    return bucket, estimates


def _deleted_interpolation_counts(
    block: Block, totals: list[np.ndarray], stats: _TrainingStats, leave_one_out: bool
) -> tasks.Columns:
    """Return per-token training counts and a histogram of training tokens' leave-one-out cells."""
    lengths = np.diff(block.offsets)
    packed = []
    loo_counts = []
    for n, total in enumerate(totals, 1):
        ranks = arrays.dense_ranks(block.ngrams(n))
        loo_counts.append(total[ranks])
        in_doc_counts = arrays.count_in_segment(ranks, block.offsets)[
            0
        ] * _training_mask(block)
        packed.append(
            arrays.pack(
                loo_counts[-1] - in_doc_counts if leave_one_out else loo_counts[-1]
            )
        )
        loo_counts[-1] -= in_doc_counts
    contexts = _context_counts(loo_counts, block.offsets, stats.documents - 1)
    contexts.insert(0, np.repeat(stats.tokens - lengths, lengths))

    train_idx = np.flatnonzero(_training_mask(block))
    cells = []
    for batch in np.array_split(
        train_idx, tasks.num_partitions(len(train_idx), _TOKENS_PER_BATCH)
    ):
        cell, estimates = _estimates(loo_counts, contexts, batch)
        for estimate in estimates:
            steps = np.rint(
                -_STEPS_PER_DOUBLING * np.log2(np.where(estimate > 0, estimate, 1))
            )
            cell = cell << _ESTIMATE_BITS | (steps.astype(np.int64) + 1) * (
                estimate > 0
            )
        cells.append(cell)
    hist = np.unique(np.concatenate(cells), return_counts=True)
    return (
        arrays.to_list_array(block.documents, [0, len(lengths)]),
        [arrays.pack(lengths)],
        [packed],
        arrays.to_list_array(
            pa.StructArray.from_arrays(hist, ["cell", "events"]), [0, len(hist[0])]
        ),
    )


def _digits(packed, count: int, bits: int) -> list:
    return [packed >> (bits * i) & ((1 << bits) - 1) for i in reversed(range(count))]


def _uniform_weights(bucket: int, order: int, stats: _TrainingStats) -> np.ndarray:
    """Return equal weights for terms with an observed context; the rest are not distributions."""
    is_observed = (
        np.array([1, stats.tokens, *_digits(bucket, order - 1, _BUCKET_BITS)]) > 0
    )
    return is_observed / is_observed.sum()


def _fit_weights(
    cells_df: DataFrame, order: int, stats: _TrainingStats
) -> dict[int, list[float]]:
    """Fit weights by EM, one task per bucket. Each order above 1 has at most 64 bucket values."""

    def run_em(group: pa.Table) -> tasks.Columns:
        group = group.sort_by("cell")
        bucket = group["bucket"][0].as_py()
        events = group["events"].to_numpy()
        steps = np.array(_digits(group["cell"].to_numpy(), order, _ESTIMATE_BITS))
        estimates = np.exp2((1 - steps) / _STEPS_PER_DOUBLING) * (steps > 0)
        terms = np.vstack([np.full(len(events), 1 / stats.vocabulary), estimates])
        # A pseudocount of one, split evenly, keeps every usable term's weight above zero.
        weights = prior = _uniform_weights(bucket, order, stats)
        for _ in range(_EM_STEPS):
            expected = weights * (terms @ (events / (weights @ terms))) + prior
            prev_weights = weights
            weights = expected / expected.sum()
            if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
                break
        return [bucket], [weights.tolist()]

    totals_df = cells_df.groupBy("cell").agg(F.sum("events").alias("events"))
    buckets_df = totals_df.withColumn(
        "bucket", shiftright("cell", order * _ESTIMATE_BITS)
    )
    fit_df = tasks.map_groups(
        buckets_df, ["bucket"], run_em, "bucket long, weights array<double>"
    )
    return dict(fit_df.collect())


def _score(
    row: pa.StructScalar, weights: dict, stats: _TrainingStats, leave_one_out: bool
) -> tasks.Columns:
    lengths = arrays.unpack(row["lengths"].as_py())
    offsets = arrays.lengths_to_offsets(lengths)
    counts = [arrays.unpack(packed) for packed in row["counts"].as_py()]
    is_left_out = ~np.array(row["documents"].values.field("held_out")) & leave_one_out
    train_tokens = stats.tokens - lengths * is_left_out
    contexts = _context_counts(counts, offsets, stats.documents - is_left_out)
    contexts.insert(0, train_tokens.repeat(lengths))

    probs = np.empty(offsets[-1])
    for start in range(0, len(probs), _TOKENS_PER_BATCH):
        batch = slice(start, start + _TOKENS_PER_BATCH)
        bucket, estimates = _estimates(counts, contexts, batch)
        weight_table = np.zeros((len(counts) + 1, bucket.max() + 1))
        for key in np.flatnonzero(np.bincount(bucket)).tolist():
            weight_table[:, key] = weights.get(key) or _uniform_weights(
                key, len(counts), stats
            )
        terms = zip(weight_table, [1 / stats.vocabulary, *estimates])
        probs[batch] = sum(weight[bucket] * term for weight, term in terms)

    base_probs = (counts[0] + 0.5) / (contexts[0] + 0.5 * stats.vocabulary)
    return (
        *row["documents"].values.flatten(),
        lengths,
        np.add.reduceat(counts[0] > 0, offsets[:-1], dtype=np.int64),
        train_tokens,
        np.add.reduceat(np.log10(base_probs), offsets[:-1]),
        np.add.reduceat(np.log10(probs), offsets[:-1]),
    )
