"""Near-duplicate clustering using weighted MinHash LSH over TF-IDF shingles.

1. Compute each shingle's document frequency across the corpus. Shingles exclusive to a document are
   merged into one weight, which preserves all similarities. If that weight alone makes the
   threshold unreachable, the document is unique and is pruned. Most documents are pruned here.
2. Collapse documents with identical weights into one node, then compute each node's MinHash
   signature and split it into LSH bands.
3. Verify every node in a bucket against the bucket's centre, its most typical node. This resolves
   large groups of near duplicates in a linear number of comparisons.
4. Compare a bucket's remaining unconnected nodes exactly, in bounded-size tiles that emit only
   edges that merge groups. Buckets are never capped and their pairs are never materialized.
   If there are large buckets, such as pages sharing a template, buckets are first prefiltered with
   parity sketches of a few bits per shingle. These prune most nodes without false negatives.
5. Compute the clusters as the connected components of the verified edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    floor,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from nightreel.llm import tasks
from nightreel.llm.kernels import arrays
from nightreel.llm.kernels.weighted_minhash import (
    Sampler,
    WeightedSet,
    is_similar,
    parity_sketch,
    find_spanning_edges,
    sketch_candidate_mask,
)
from nightreel.llm.ngram_counts import Block, TaskSizes, WordBlocks
from nightreel.llm.storage import stored
from nightreel.operators.components import connected_components
from nightreel.operators.joins import Allowlist, skew_join
from nightreel.sources.workspace import tidy

WEIGHT_UNIT = 1024

# Approximate maximum number of nodes per tile side, however short the texts are.
_CHUNK_NODES = 128
# A sketch tile holds this many times as many nodes as a shingle tile.
_CHUNKS_PER_PREFILTER_BATCH = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Text is lowercased and split on ASCII whitespace. A shingle's weight is
    `(1 + ln tf) * (1 + ln((N + s) / (df + s)))` with `s = 1 + idf_smoothing * N`. A smoothing of 0
    gives the standard smoothed IDF, where a large group of near duplicates down-weights the very
    shingles it shares. The default down-weights only shingles that are common across the corpus.

    With the default bands, LSH misses 1 in 20,000 pairs at the default threshold. `sizes` and
    `tile_shingles` limit the data per task and do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_smoothing: float = 0.05
    bands: int = 25
    band_rows: int = 5
    sizes: TaskSizes = TaskSizes()
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and shingles and bands not empty"
            )

    def weights(self, tf: np.ndarray, df: np.ndarray, n_documents: int) -> np.ndarray:
        """Return integer TF-IDF weights scaled by `WEIGHT_UNIT`, so sums are exact in any order."""
        smoothing = 1 + self.idf_smoothing * n_documents
        idf = 1 + np.log((n_documents + smoothing) / (df + smoothing))
        return np.rint(WEIGHT_UNIT * (1 + np.log(tf)) * idf).astype(np.int64)


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row with `doc_id`, `class_id` (the cluster's smallest id),
    `class_size` and `kept`. Exactly one row per cluster is marked as kept.

    A cluster is connected by pairs whose weighted Jaccard similarity meets the threshold. A text
    shorter than a shingle is treated as one shingle, so it matches only texts with the same words.
    Null text is treated as empty, and all texts without words form one cluster. Null ids sort last.
    Identical rows are treated like any other duplicates.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return _classes(docs, similarity).drop("row_key")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_duplicate_clusters` marks as kept, with all columns unchanged."""
    duplicates = stored(_classes(docs, similarity).filter("class_size > 1"))
    duplicate_keys = Allowlist.of(duplicates.select("row_key").distinct())
    canonical_keys = Allowlist.of(duplicates.filter("kept").select("row_key"))
    rows = tasks.select_texts(docs, struct("*").alias("row")).select("row", _row_key())
    canonical_rows = (
        canonical_keys.keep(rows).groupBy("row_key").agg(first("row").alias("row"))
    )
    return (
        duplicate_keys.drop(rows).select("row.*").union(canonical_rows.select("row.*"))
    )


def _row_key() -> Column:
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def _rank_rows(weighted: DataFrame) -> DataFrame:
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, row_key, row)"
    return weighted.selectExpr("doc_id", "row_key", "node", f"{sort_key} AS own")


def _classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    weighted = _weight_documents(docs, similarity)
    rows = _rank_rows(weighted)
    clustered = _assign_clusters(weighted, similarity)
    clusters = clustered.groupBy("node").agg(
        F.min("own").alias("best"), count("*").alias("size")
    )
    singletons = rows.filter("node IS NULL").selectExpr(
        "*", "own AS best", "1L AS size"
    )
    return singletons.unionByName(
        skew_join(clustered, clusters, ["node"], "inner")
    ).selectExpr(
        "doc_id",
        "best.doc_id AS class_id",
        "size AS class_size",
        "own = best AS kept",
        "row_key",
    )


@tidy
def _assign_clusters(weighted: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the candidate duplicate rows, with `node` set to their cluster's representative."""
    nodes = _compute_signatures(weighted, similarity)
    members = _bucket_members(nodes)
    centre_links = _link_to_centres(members, nodes, similarity)
    # Nodes that have the same anchor are connected through it.
    anchors = stored(
        centre_links.groupBy("node").agg(F.min("centre")["node"].alias("anchor"))
    )
    tiles = _build_tiles(
        _resolve_anchors(members, anchors, "node", "anchor"), nodes, similarity
    )
    endpoints = centre_links.selectExpr("node AS a", "centre.node AS b")
    edges = _resolve_anchors(
        _resolve_anchors(endpoints, anchors, "a", "a"), anchors, "b", "b"
    )
    components = connected_components(
        edges.unionByName(_links_in_tiles(tiles, nodes, similarity))
    )

    rows = _resolve_anchors(
        _rank_rows(weighted).filter("node IS NOT NULL"), anchors, "node", "node"
    )
    return stored(
        _resolve_anchors(rows, components.toDF("node", "anchor"), "node", "node")
    )


def _resolve_anchors(
    table: DataFrame, anchors: DataFrame, node: str, name: str
) -> DataFrame:
    """Set column `name` to the anchor of column `node`, falling back to the node itself."""
    joined = skew_join(table, anchors.toDF(node, "_anchor"), [node], "left")
    return joined.withColumn(name, coalesce("_anchor", node)).drop("_anchor")


def _shingles(
    block: Block, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle keys and parallel arrays of doc index, key index, tf."""
    doc_idx = arrays.segment_ids(block.offsets)
    pos = np.arange(len(doc_idx)) - block.offsets[doc_idx]
    n_words = (np.diff(block.offsets) - 1)[doc_idx]
    is_shingle = np.where(
        n_words < size, pos == n_words, (size - 1 <= pos) & (pos < n_words)
    )
    keys = block.ngrams(size)[is_shingle]
    ranks = arrays.dense_ranks(keys)
    distinct_keys = np.empty(ranks.max() + 1, np.uint64)
    distinct_keys[ranks] = keys
    pairs, tf = np.unique(
        doc_idx[is_shingle].astype(np.int64) << 32 | ranks, return_counts=True
    )
    return distinct_keys, (pairs >> 32).astype(np.int32), pairs.astype(np.int32), tf


@tidy
def _weight_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute TF-IDF weights and assign each row a `node`, or null if it is provably unique.

    `description` is populated only once per node in each block.
    """
    texts = tasks.select_texts(docs).select("*", _row_key())
    blocks = WordBlocks(texts, pc.utf8_lower, similarity.sizes)
    n_documents = blocks.n_documents

    def count_doc_frequencies(block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys, _, ranks, _ = _shingles(block, similarity.shingle_words)
        return keys, np.bincount(ranks)

    def weight_block(block: Block, totals: list[np.ndarray]) -> tasks.Columns:
        distinct_keys, doc_idx, ranks, tf = _shingles(block, similarity.shingle_words)
        df = totals[0][ranks]
        offsets = arrays.lengths_to_offsets(np.bincount(doc_idx))
        weights = similarity.weights(tf, df, n_documents)
        total_weight = np.add.reduceat(weights, offsets[:-1])
        shared_weight = np.add.reduceat(weights * (df > 1), offsets[:-1])
        nodes = [None] * len(total_weight)
        descriptions = [None] * len(total_weight)
        seen = set()
        for i in np.flatnonzero(shared_weight / total_weight >= similarity.threshold):
            span = slice(offsets[i], offsets[i + 1])
            doc_set = WeightedSet(distinct_keys[ranks[span]], weights[span])
            is_shared = df[span] > 1
            nodes[i] = xxhash.xxh3_128_digest(doc_set.to_bytes())
            if nodes[i] not in seen:
                seen.add(nodes[i])
                shingles = WeightedSet(
                    doc_set.keys[is_shared], doc_set.weights[is_shared]
                ).to_bytes()
                rarity = np.mean(1 / df[span])
                # With tf = 1, a shingle's units are equal across texts and lower-bound its weight.
                units = (
                    similarity.weights(1, df[span][is_shared], n_documents)
                    // WEIGHT_UNIT
                )
                sketch = parity_sketch(
                    doc_set.keys[is_shared], units, int(total_weight[i]) // WEIGHT_UNIT
                )
                descriptions[i] = (
                    total_weight[i],
                    shared_weight[i],
                    rarity,
                    is_shared.sum(),
                    shingles,
                    sketch,
                )
        return *block.documents.flatten(), nodes, descriptions

    schema = (
        "doc_id long, row_key string, node binary, description struct<"
        "total: long, shared: long, rarity: double, size: long, shingles: binary, sketch: binary>"
    )
    weighted = blocks.map_with_totals(
        [blocks.total(count_doc_frequencies)], weight_block, schema
    )
    return stored(weighted.withColumn("row", monotonically_increasing_id()))


def _compute_signatures(weighted: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    lsh_params = similarity.bands, similarity.band_rows
    sampler = tasks.WorkerLocal(
        weighted.sparkSession, lambda params: Sampler(*params), lsh_params
    )

    def compute_buckets(node: dict) -> np.ndarray:
        keys, weights = WeightedSet.from_bytes(node["shingles"])
        if exclusive_weight := node["total"] - node["shared"]:
            keys = np.append(keys, np.frombuffer(node["node"], np.uint64, 1))
            weights = np.append(weights.astype(np.int64), exclusive_weight)
        return sampler.get().buckets(keys, weights)

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.rebatch(batches, by="shingles"):
            yield *batch.columns, [compute_buckets(node) for node in batch.to_pylist()]

    nodes = (
        weighted.filter("description IS NOT NULL")
        .groupBy("node")
        .agg(first("description").alias("description"))
        .select("node", "description.*")
    )
    schema = f"{nodes.schema.toDDL()}, buckets array<long>"
    return stored(tasks.map_partitions(nodes, add_buckets, schema))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each bucket's non-centre nodes, with its `centre` and minimum weight (`lightest`)."""
    entries = nodes.select(
        explode("buckets").alias("bucket"), "node", "rarity", "total", "shared", "size"
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min(struct("rarity", "node")).alias("centre"),
        F.min("total").alias("lightest"),
        count("*").alias("nodes"),
    )
    members = skew_join(entries, bucket_stats.filter("nodes > 1"), ["bucket"], "inner")
    return stored(members.filter("node <> centre.node").drop("rarity"))


def _link_to_centres(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            overlaps = [
                WeightedSet.from_bytes(left.as_py()).overlap(
                    WeightedSet.from_bytes(right.as_py())
                )
                for left, right in zip(batch["shingles"], batch["other_shingles"])
            ]
            totals = batch["total"].to_numpy(), batch["other_total"].to_numpy()
            is_match = is_similar(np.array(overlaps), *totals, similarity.threshold)
            yield batch.select(["node", "centre"]).filter(is_match).columns

    shingle_sets = nodes.select("node", "total", "shingles")
    pairs = members.select("node", "centre").distinct()
    with_node_set = skew_join(pairs, shingle_sets, ["node"], "inner").withColumn(
        "other", col("centre.node")
    )
    with_both_sets = skew_join(
        with_node_set,
        shingle_sets.toDF("other", "other_total", "other_shingles"),
        ["other"],
        "inner",
    )
    return stored(tasks.map_partitions(with_both_sets, verify_pairs, pairs.schema))


def _build_tiles(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split buckets with multiple anchors into tiles so that every candidate pair shares a tile."""
    # Similarity upper bound: the best match has all the node's shared shingles and little else.
    max_similarity = expr("shared / (total - shared + greatest(shared, lightest))")
    candidates = members.filter(
        (col("nodes") > 2) & (max_similarity >= similarity.threshold)
    )
    chunk_size = similarity.tile_shingles
    size_expr = f"greatest(size, {chunk_size // _CHUNK_NODES:d}) AS size"
    candidates = stored(candidates.selectExpr("bucket", "node", "anchor", size_expr))
    grids = stored(_build_grids(candidates, chunk_size))
    if grids.filter("outer > 1").isEmpty():
        return _assign_to_tiles(candidates, grids)
    coarse_dims = {
        side: ceil(col(side) / _CHUNKS_PER_PREFILTER_BATCH)
        for side in ("outer", "inner")
    }
    prefiltered = stored(
        _prefilter_by_sketch(
            _assign_to_tiles(candidates, grids.withColumns(coarse_dims)),
            nodes,
            similarity,
        )
    )
    return _assign_to_tiles(prefiltered, _build_grids(prefiltered, chunk_size))


def _build_grids(candidates: DataFrame, chunk_size: int) -> DataFrame:
    """Compute the tile grid dimensions for each bucket.

    `main` is the anchor of the largest group, `inner` is that group's chunk count, and `outer` is
    the chunk count of all other groups combined.
    """
    return (
        candidates.groupBy("bucket", "anchor")
        .agg(F.sum("size").alias("size"), bit_xor(xxhash64("node")).alias("roster"))
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "anchor")).alias("main"),
            F.sum("size").alias("shingles"),
            bit_xor("roster").alias("roster"),
        )
        .filter("main.size < shingles")
        # Deduplicate buckets, since different bands often produce the same set of nodes.
        .groupBy("roster", "main", "shingles")
        .agg(F.min("bucket").alias("bucket"))
        .selectExpr(
            "bucket",
            "main.anchor AS main",
            f"ceil((shingles - main.size) / {chunk_size:d}) AS outer",
            f"ceil(main.size / {chunk_size:d}) AS inner",
        )
    )


def _assign_to_tiles(candidates: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate nodes to tiles, one per pair of a bucket's chunks that includes an outer chunk."""
    chunk_expr = (
        "IF(anchor = main, outer + pmod(hash(node), inner), pmod(hash(node), outer))"
    )
    paired_chunks_expr = "sequence(0L, IF(anchor = main, outer, outer + inner) - 1)"
    return (
        skew_join(candidates, grids, ["bucket"], "inner")
        .selectExpr(
            *candidates.columns,
            f"{chunk_expr} AS chunk",
            f"explode({paired_chunks_expr}) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)",
            "least(chunk, other) AS i",
            "greatest(chunk, other) AS j",
        )
    )


def _split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's group id and the row indices of the tile's two chunks."""
    chunk_ids = tile["chunk"].to_numpy()
    anchors = tile["anchor"].combine_chunks()
    row_indices = (np.flatnonzero(chunk_ids == tile[side][0].as_py()) for side in "ij")
    return anchors.dictionary_encode().indices.to_numpy(), *row_indices


def _prefilter_by_sketch(
    tiles: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the bucket members whose parity sketches allow at least one match."""
    member_cols = ["bucket", "node", "anchor", "size"]

    def filter_tile(tile: pa.Table) -> tasks.Columns:
        sketches = tile["sketch"].to_pylist()
        tolerances = tile["allowance"].to_numpy()
        is_candidate = sketch_candidate_mask(sketches, tolerances, *_split_tile(tile))
        return tile.select(member_cols).filter(is_candidate).columns

    # Matches differ by at most this fraction of their combined weight, exclusive shingles included.
    max_diff_ratio = (1 - similarity.threshold) / (1 + similarity.threshold)
    tolerance = (
        floor((max_diff_ratio * col("total") - expr("total - shared")) / WEIGHT_UNIT)
        + 1
    )
    sketches = nodes.select("node", "sketch", tolerance.cast("int").alias("allowance"))
    sketch_tiles = skew_join(tiles, sketches, ["node"], "inner")
    schema = "bucket long, node binary, anchor binary, size long"
    return tasks.map_groups(
        sketch_tiles, ["bucket", "i", "j"], filter_tile, schema
    ).distinct()


def _links_in_tiles(
    tiles: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> tasks.Columns:
        shingle_sets = [
            WeightedSet.from_bytes(data) for data in tile["shingles"].to_pylist()
        ]
        edges = find_spanning_edges(
            shingle_sets,
            tile["total"].to_numpy(),
            *_split_tile(tile),
            similarity.threshold,
        )
        anchors = tile["anchor"].combine_chunks()
        return [
            anchors.take(endpoints)
            for endpoints in np.array(list(edges), np.int64).reshape(-1, 2).T
        ]

    shingle_tiles = skew_join(
        tiles, nodes.select("node", "total", "shingles"), ["node"], "inner"
    )
    return tasks.map_groups(
        shingle_tiles, ["bucket", "i", "j"], find_edges, "a binary, b binary"
    )
