"""Queries that run each corpus operator on a full table in a folder, with production settings."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from nightreel.llm import byte_bpe, tasks
from nightreel.llm.collocations import top_collocations
from nightreel.llm.exact_dedup import find_duplicate_groups
from nightreel.llm.html_extraction import extract_main_text
from nightreel.llm.language_model import score_documents
from nightreel.llm.near_dedup import find_duplicate_clusters
from nightreel.llm.packing import pack_documents, explode_pieces
from nightreel.llm.quality import fit_quality_model
from nightreel.llm.residual_packing import pack_best_fit
from nightreel.llm.token_counts import count_by_section
from nightreel.llm.token_store import write_tokens
from nightreel.llm.tokenizer_alignment import build_alignment_index
from nightreel.llm.vector_search import search_top_k
from nightreel.sources import files
from nightreel.sources.inputs import repartition_small_input
from nightreel.sources.workspace import new_checkpoint_path

# DuckDB reference queries that must match the Spark results. Views are named after the tables.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER copies = 1 AS kept, sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
WINDOW copies AS (
    PARTITION BY normal ORDER BY size DESC, doc_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

# The columns of `language_model_scores` that do not depend on the fitted weights.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), training AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS words FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), training
GROUP BY ALL
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + k] FOR i IN range(1, len(words) - k + 1)]) AS words
        FROM pieces, range(3) AS further(k)
    )
    GROUP BY ALL
), candidates AS (
    FROM counts WHERE f >= 10
), nested AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3
), scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l,
        rest.f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS whole
    JOIN candidates AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN candidates AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    ANTI JOIN nested
        ON nested.lang = whole.lang AND nested.words = whole.words AND 2 * nested.f >= whole.f
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), sizes AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    path = files.join_path(folder, f"{name}.parquet")
    return repartition_small_input(spark.read.parquet(path), path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_duplicate_clusters(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks_path)
    return byte_bpe.decode(encoded, ranks_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per sentence. The counts sum to each document's token count."""
    docs = read_table(spark, folder, "documents")
    return count_by_section(docs, tokenizer_file("byte_bpe_50k.json"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model fit on 80% of the corpus."""
    return score_documents(
        read_table(spark, folder, "documents"), tasks.is_in_fold(1, 5)
    ).scores


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 matches for every 50th id, with embeddings quantized to steps of 1/256."""
    quantize_expr = "IF(abs(double(x)) < double('inf'), floor(256 * double(x)), NULL)"
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS embedding"
    )
    return search_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each piece's position."""
    sequences = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return explode_pieces(sequences).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "window", "step_id", "worker"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of 256, 1024 and 4096 tokens and return the pieces."""
    return packed_pieces(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = tasks.is_in_fold(2, 4)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return model.scores(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_duplicate_groups(read_table(spark, folder, "documents"))


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as wavelet matrices, then read back and checksum each document."""
    docs = read_table(spark, folder, "documents")
    store_path = new_checkpoint_path(spark, "tokens")
    store = write_tokens(
        docs, store_path, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations for each language."""
    return top_collocations(read_table(spark, folder, "documents"))


def tokenizer_alignment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the pairs by frequency."""
    vocab_paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file(
        "piece_bpe_32k.model"
    )
    index = build_alignment_index(
        read_table(spark, folder, "documents"), *vocab_paths, _sha256_digests
    )
    return index.document_scores().selectExpr(
        *("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
        "groups AS groups_sha256",
    )


def best_fit_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return document positions in 2048-token sequences, splitting only oversized documents."""
    docs = read_table(spark, folder, "documents")
    sequences = pack_best_fit(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048
    )
    return explode_pieces(sequences).select(
        *("doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")),
        *("sequence_id", "offset"),
    )


def _sha256_digests(texts: pa.Array) -> pa.Array:
    """Return the SHA-256 hex digest of each text, or an empty string for empty text."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [hashlib.sha256(text).hexdigest() if text else "" for text in text_bytes]
    )
