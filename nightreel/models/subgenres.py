"""Discover subgenres that genre codes do not capture, by spectral clustering of overview words.

Two words co-occur when one is in the first half of an overview and the other in the second. Words
from the same topic, such as "camp" and "stalker", co-occur this way, while words in a stock phrase
do not. The top eigenvectors of the degree-normalized co-occurrence matrix (Qin and Rohe, 2013)
separate topics however rare or dominant they are. The matrix is never materialized: each pass over
the overviews multiplies it by a few vectors.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    desc,
    explode,
    expr,
    lit,
    pmod,
    transform,
)

from nightreel.functions.literals import typed_literal
from nightreel.functions.shipping import shipped
from nightreel.functions.text import words
from nightreel.operators.dedup import distinct_keys
from nightreel.operators.joins import skew_join
from nightreel.operators.ranking import top_per_group
from nightreel.sources.workspace import discard, materialize

log = logging.getLogger(__name__)

MIN_SUBGENRES = 4
NUM_LABEL_WORDS = 6

# Words are hashed into this many buckets, which bounds vector size regardless of the vocabulary.
NUM_WORD_BUCKETS = 1 << 18

_PASSES = 7
_SPARE_DIRECTIONS = 12
_RARE_WORD_DAMPING = 2
_RESTARTS = 10
_CLUSTER_STEPS = 15
_TRIED_STARTS = 4

# The search for the number of subgenres starts with this many eigenvectors and doubles. It raises
# an error rather than stopping early if the vectors would be too large to broadcast.
_FIRST_GUESS, _MOST_VECTOR_BYTES = 16, 512 << 20


def cluster_overviews(
    films: DataFrame, num_subgenres: int | None = None, seed: int = 0
) -> DataFrame:
    """Return each film's `subgenre_id` and a `subgenre` label made of that cluster's top words.

    Both are null if the film's overview shares no word, excluding stop words, with another overview.
    If `num_subgenres` is omitted, it is chosen by the largest eigengap. Overviews are deduplicated
    before fitting, so a heavily duplicated text does not become its own subgenre.

    Raises:
        ValueError: if hundreds of eigenvalues show no gap, so `num_subgenres` must be specified.
    """
    overviews = materialize(
        _tokenize_overviews(distinct_keys(films, "overview")).select("slots")
    )
    slot_counts = (
        overviews.select(explode("slots").alias("slot")).groupBy("slot").count()
    )
    slots = np.sort(slot_counts.filter("count > 1").toArrow()["slot"].to_numpy())
    affinities = _compute_affinities(
        overviews, slots, num_subgenres, np.random.default_rng(seed)
    )
    discard(overviews)

    model = films.sparkSession.sparkContext.broadcast((slots, affinities))
    assign_udf = arrow_udf(
        lambda slot_lists: _assign_subgenres(model, slot_lists), "int"
    )
    assigned = materialize(
        _tokenize_overviews(films).select(
            "id", "title", "words", assign_udf("slots").alias("subgenre_id")
        )
    )
    labeled = skew_join(assigned, _label_subgenres(assigned), ["subgenre_id"], "left")
    return labeled.select("id", "title", "subgenre_id", "subgenre")


def _tokenize_overviews(films: DataFrame) -> DataFrame:
    stop_words = typed_literal(
        ["", *StopWordsRemover.loadDefaultStopWords("english")], "array<string>"
    )
    return films.withColumn(
        "words", array_except(words("overview"), stop_words)
    ).withColumn(
        "slots",
        transform("words", lambda word: pmod(F.hash(word), lit(NUM_WORD_BUCKETS))),
    )


def _compute_affinities(
    overviews: DataFrame,
    slots: np.ndarray,
    num_subgenres: int | None,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute the affinity of each word bucket to each subgenre."""
    multiply = partial(_multiply_cooccurrence, overviews, slots)
    degrees = multiply(np.ones((len(slots), 1)))
    if np.count_nonzero(degrees) <= max(MIN_SUBGENRES, num_subgenres or 0):
        log.warning("the overviews share too few words to tell subgenres apart")
        return np.ones((len(slots), 1))

    scale = 1 / np.sqrt(degrees + _RARE_WORD_DAMPING)

    def compute_eigenpairs(k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` eigenvectors and eigenvalues (clipped at 0) by subspace iteration."""
        subspace_dim = k + _SPARE_DIRECTIONS
        if not num_subgenres and 8 * subspace_dim * len(slots) > _MOST_VECTOR_BYTES:
            raise ValueError(
                f"no gap among {k // 2} themes; pass the number of subgenres"
            )
        product = np.sqrt(degrees) * rng.normal(size=(len(slots), subspace_dim))
        for _ in range(_PASSES):
            basis = np.linalg.qr(product)[0]
            expected = degrees @ (degrees.T @ (scale * basis)) / degrees.sum()
            product = scale * (multiply(scale * basis) - expected)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        return basis @ rotation[:, ::-1][:, :k], eigenvalues[::-1][:k].clip(0)

    num_subgenres, eigenvectors = (
        (num_subgenres, compute_eigenpairs(num_subgenres)[0])
        if num_subgenres
        else _select_k_by_eigengap(compute_eigenpairs)
    )
    embeddings = eigenvectors[:, : max(1, num_subgenres - 1)]
    return scale * embeddings @ _fit_centroids(embeddings, num_subgenres, rng).T


def _select_k_by_eigengap(
    compute_eigenpairs: Callable[[int], tuple[np.ndarray, np.ndarray]],
) -> tuple[int, np.ndarray]:
    """Return the number of clusters at the largest eigengap, along with the eigenvectors.

    More eigenvalues are computed until the last is below that gap, so no later gap can be larger.
    """
    num_eigenpairs = _FIRST_GUESS
    while True:
        eigenvectors, eigenvalues = compute_eigenpairs(num_eigenpairs)
        # The centroids of k clusters span k - 1 dimensions.
        gaps = -np.diff(eigenvalues[MIN_SUBGENRES - 2 :])
        if gaps.max() >= eigenvalues[-1] or len(eigenvalues) < num_eigenpairs:
            return MIN_SUBGENRES + int(gaps.argmax()), eigenvectors
        num_eigenpairs *= 2


def _fit_centroids(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit spherical k-means with k-means++ initialization, weighting words by their squared norm."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(
            np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
        )

    weights = (points**2).sum(axis=1)
    unit_vectors = normalize(points)

    def fit_once() -> np.ndarray:
        centroids = unit_vectors[:0]
        max_similarity = np.full(len(points), -1.0)
        while len(centroids) < k:
            init_weights = weights * (1.001 - max_similarity)
            candidates = rng.choice(
                unit_vectors, _TRIED_STARTS, p=init_weights / init_weights.sum()
            )
            scores = weights @ np.maximum(
                unit_vectors @ candidates.T, max_similarity[:, None]
            )
            centroids = np.vstack([centroids, candidates[scores.argmax()]])
            max_similarity = np.maximum(max_similarity, unit_vectors @ centroids[-1])
        for _ in range(_CLUSTER_STEPS):
            membership = (unit_vectors @ centroids.T).argmax(axis=1) == np.arange(k)[
                :, None
            ]
            centroids = normalize(membership * weights @ unit_vectors)
        return centroids

    runs = (fit_once() for _ in range(_RESTARTS))
    return max(
        runs, key=lambda centroids: weights @ (unit_vectors @ centroids.T).max(axis=1)
    )


def _multiply_cooccurrence(
    overviews: DataFrame, slots: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply the co-occurrence matrix by `vectors` in one pass over the overviews.

    At most `NUM_WORD_BUCKETS` rows are broadcast and collected.
    """
    model = overviews.sparkSession.sparkContext.broadcast((slots, vectors))
    names = ["row", *(f"v{i}" for i in range(vectors.shape[1]))]
    schema = ", ".join(["row long", *(f"{name} double" for name in names[1:])])
    partial_sums = overviews.mapInArrow(
        partial(_sum_cooccurrence_products, model, names), schema
    )
    rows, *columns = partial_sums.groupBy("row").sum(*names[1:]).toArrow().columns
    model.destroy()
    product = np.zeros_like(vectors)
    product[rows.to_numpy()] = np.column_stack(columns)
    return product


@shipped
def _sum_cooccurrence_products(
    model: Broadcast, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slots, vectors = model.value
    product = np.zeros(vectors.shape[::-1])
    for batch in batches:
        doc_idx, word_idx = _lookup_word_indices(slots, batch["slots"])
        doc_lengths = np.bincount(doc_idx)
        position = (
            np.arange(len(word_idx)) - (doc_lengths.cumsum() - doc_lengths)[doc_idx]
        )
        half_idx = 2 * doc_idx + (position >= doc_lengths[doc_idx] // 2)
        for total, vector in zip(product, vectors.T):
            half_sums = np.bincount(half_idx, vector[word_idx], 2 * len(doc_lengths))
            total += np.bincount(
                word_idx, half_sums[half_idx ^ 1] / doc_lengths[doc_idx], len(slots)
            )
    nonzero_idx = np.flatnonzero(product.any(axis=0))
    yield pa.record_batch([nonzero_idx, *product[:, nonzero_idx]], names)


def _assign_subgenres(model: Broadcast, slot_lists: pa.Array) -> pa.Array:
    slots, affinities = model.value
    doc_idx, word_idx = _lookup_word_indices(slots, slot_lists)
    scores = [
        np.bincount(doc_idx, column[word_idx], len(slot_lists))
        for column in affinities.T
    ]
    is_unknown = np.bincount(doc_idx, minlength=len(slot_lists)) == 0
    return pa.array(np.argmax(scores, axis=0).astype(np.int32), mask=is_unknown)


def _lookup_word_indices(
    slots: np.ndarray, slot_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overview index and vector row index of each in-vocabulary word."""
    slot_to_index = np.full(NUM_WORD_BUCKETS, -1)
    slot_to_index[slots] = np.arange(len(slots))
    word_idx = slot_to_index[slot_lists.flatten().to_numpy()]
    return (
        slot_lists.value_parent_indices().to_numpy()[word_idx >= 0],
        word_idx[word_idx >= 0],
    )


def _label_subgenres(assigned: DataFrame) -> DataFrame:
    """Label each subgenre with the words that are frequent in it and rare elsewhere."""
    word_counts = (
        assigned.filter("subgenre_id IS NOT NULL")
        .select("subgenre_id", explode("words").alias("word"))
        .groupBy("subgenre_id", "word")
        .count()
        .withColumn(
            "typicality",
            expr("count * pow(count / sum(count) OVER (PARTITION BY word), 3)"),
        )
    )
    top_words = top_per_group(
        word_counts, ["subgenre_id"], [desc("typicality"), "word"], NUM_LABEL_WORDS
    )
    label_expr = (
        "array_join(sort_array(collect_list((place, word))).word, ', ') AS subgenre"
    )
    return materialize(top_words.groupBy("subgenre_id").agg(expr(label_expr)))
