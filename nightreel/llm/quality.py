"""A document quality classifier based on random-indexing word vectors.

Word vectors are accumulated over all documents, without labels. Each document's word vectors are
pooled into features, which a small network with calibrated output classifies as high or low
quality. The model has a fixed size of about 10 MB, and text is never shuffled.
"""

import random
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    floor,
    spark_partition_id,
    xxhash64,
)

from nightreel.llm import tasks
from nightreel.llm.kernels import arrays, random_indexing
from nightreel.llm.kernels.network import Network

THRESHOLD = 0.7
MAX_EXAMPLES = 40_000

_SLABS, _TASKS_PER_SUM = 64, 1024

_NOISE_SHARE, _MOST_NOISE = 0.02, 400
_NOISE_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + string.punctuation,
    "0123456789abcdef",
)


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality from words alone. Without a network, every score equals `prior`."""

    vectors: np.ndarray
    prior: float
    network: Network | None = None
    typical_pool: np.ndarray | None = None

    def scores(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if high quality) for each input row.

        Null text is treated as empty and scored as a typical document. Null ids and duplicate rows
        pass through unchanged.
        Texts are never truncated, other columns are ignored, and empty input gives empty output.
        """
        scored = tasks.select_texts(docs).select(
            "doc_id", self._scorer(docs)("text").alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`, with all columns unchanged."""
        return docs.filter(self._scorer(docs)(tasks.sanitise_text()) >= threshold)

    def _scorer(self, docs: DataFrame):
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.vectors)
        network = self.network
        prior = self.prior
        median_features = self.typical_pool

        def score(texts: pa.Array) -> pa.Array:
            if network is None or not len(texts):
                return pa.repeat(prior, len(texts))
            batches = tasks.rebatch([pa.record_batch({"text": texts})])
            feature_batches = (
                random_indexing.pool_features(broadcast_vectors.value, batch["text"])
                for batch in batches
            )
            inputs = (
                random_indexing.smoothed_deviations(features, median_features)
                for features in feature_batches
            )
            return pa.array(np.concatenate([*map(network.probabilities, inputs)]))

        return arrow_udf(score, "double")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model on `labels`, which assigns a `quality` of 0 or 1 to a subset of `doc_id` values.

    Word vectors are built from all documents. The network is trained on at most `max_examples`
    labelled documents, sampled by id hash. Null ids and labels other than 0 or 1 are ignored.
    Conflicting labels are resolved by majority vote, with ties going to 1. Unless both classes are
    present, every score is the fraction of positive examples, or 1 if there are no examples at all.

    Labels rarely cover content such as encoded data, so a few random strings are added as
    synthetic negative examples.
    """
    texts = tasks.select_texts(docs)
    vectors = random_indexing.word_vectors(_compute_context_vectors(texts))
    features, targets = _collect_training_examples(texts, labels, vectors, max_examples)
    prior = float(targets.mean()) if len(targets) else 1.0
    if prior in (0, 1):
        return QualityModel(vectors, prior)
    median_features = np.median(features, axis=0)
    noise = random_indexing.pool_features(vectors, _generate_noise(len(targets)))
    features = np.vstack([features, noise])
    targets = np.pad(targets, (0, len(noise)))
    network = Network.fit(
        random_indexing.smoothed_deviations(features, median_features), targets
    )
    return QualityModel(vectors, prior, network, median_features)


def _generate_noise(n_examples: int) -> pa.Array:
    """Generate random strings of 200 to 20,000 characters, a capped fraction of `n_examples`."""
    rng = random.Random(0)
    count = min(int(_NOISE_SHARE * n_examples), _MOST_NOISE)
    alphabets = islice(cycle(_NOISE_ALPHABETS), count)
    samples = (
        rng.choices(alphabet, k=int(200 * 100 ** rng.random()))
        for alphabet in alphabets
    )
    return pa.array(map("".join, samples), pa.string())


def _compute_context_vectors(texts: DataFrame) -> np.ndarray:
    """Sum context vectors per partition, then merge them by slab in a two-level aggregation."""
    shape = random_indexing.NUM_ROWS, random_indexing.DIMENSIONS

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        context_vectors = np.zeros(shape, np.int64)
        for batch in tasks.rebatch(batches):
            random_indexing.add_contexts(context_vectors, batch["text"])
        if context_vectors.any():
            yield np.arange(_SLABS), [
                *map(arrays.pack_signed, context_vectors.reshape(_SLABS, -1))
            ]

    def merge_partial_sums(group: pa.Table) -> tasks.Columns:
        total = sum(arrays.unpack_signed(packed.as_py()) for packed in group["sums"])
        return group["slab"][:1], [arrays.pack_signed(total)]

    schema = "slab long, sums binary"
    slabs = tasks.map_partitions(texts.select("text"), sum_partition, schema)
    slabs = slabs.withColumn("team", floor(spark_partition_id() / _TASKS_PER_SUM))
    for group_keys in ["slab", "team"], ["slab"]:
        slabs = tasks.map_groups(slabs, group_keys, merge_partial_sums, schema)
    context_vectors = np.zeros(shape, np.int64)
    for slab, packed in slabs.collect():
        context_vectors.reshape(_SLABS, -1)[slab] = arrays.unpack_signed(packed)
    return context_vectors


def _collect_training_examples(
    texts: DataFrame, labels: DataFrame, vectors: np.ndarray, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    broadcast_vectors = texts.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batch: pa.RecordBatch) -> tasks.Columns:
        features = random_indexing.pool_features(broadcast_vectors.value, batch["text"])
        return batch["doc_id"], batch["label"], [row.tobytes() for row in features]

    sampled_labels = (
        labels.selectExpr("bigint(doc_id)", "double(quality)")
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(avg(quality) >= 0.5) AS label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    features_df = tasks.map_texts(
        labelled, extract_features, "doc_id long, label int, features binary"
    )
    # Limit again, since duplicate ids could push the sample past `max_examples`.
    examples = (
        features_df.orderBy(xxhash64("doc_id"), "features")
        .limit(max_examples)
        .toArrow()
    )
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    return (
        features.reshape(-1, random_indexing.NUM_FEATURES),
        examples["label"].to_numpy(),
    )
