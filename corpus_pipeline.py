"""Corpus pipeline: quality filtering, exact and near deduplication, and sequence packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except packing preserve the input columns, regardless of their names. Every stage handles
text of any length without truncation and returns an empty result for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nightreel.llm.exact_dedup import remove_exact_duplicates
from nightreel.llm.near_dedup import remove_near_duplicates
from nightreel.llm.quality import fit_quality_model
from nightreel.llm.queries import packed_pieces, read_table
from nightreel.llm.storage import stored
from nightreel.sources.workspace import discard, tidy


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the documents and labels in `sf_dir`.

    Null text is treated as empty and is kept if a typical text would be. Duplicate rows get the
    same prediction. If no document is labelled as bad, nothing is dropped.
    """
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return fit_quality_model(corpus, labels).accepted(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null, empty and blank texts are treated as equal. Null ids sort last, and identical rows are
    reduced to one.
    """
    return remove_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts shorter than five words match only if they have the same words, and texts with no words
    form a single cluster. Null ids sort last, and identical rows are reduced to one.
    """
    return remove_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 4096 tokens.

    Null or empty text produces only the end-of-document token, and long text is split into as many
    chunks as needed. Every row is packed, including rows with null or duplicate ids.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    After each write, the stage's temporary tables and the previous stage's output are discarded.
    """
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = _run_and_store_stage(stage, spark, docs, sf_dir)
        if previous_docs is not raw_docs:
            discard(previous_docs)
    return docs


@tidy
def _run_and_store_stage(
    stage: Callable, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return stored(stage(spark, docs, sf_dir))
