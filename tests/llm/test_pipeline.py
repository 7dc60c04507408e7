"""Test that each pipeline stage is applied and only retained documents are packed."""

import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_library,
    generate_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

CLEAN_ROWS = generate_documents(80)
# These texts are deliberately corrupted for the test.
LOW_QUALITY_ROWS = [
    (n, generate_text(n, 60).upper().replace(" ", "### ")) for n in range(500, 530)
]
STORY = generate_text(1, 300)
DUPLICATE_ROWS = [
    (600, STORY),
    (601, STORY.replace(" ", "  ")),
    (602, STORY + " and more"),
]

# Runs queries in a Spark session whose Python workers cannot import the package.
DEFAULT_SESSION_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from nightreel.llm import queries
from pyspark.sql import SparkSession

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"}
spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
for query in queries.quality_scores, queries.language_model_scores, queries.packed_sequences:
    assert query(spark, sys.argv[2]).collect()
"""


def write_corpus(spark, data_dir: Path, rows) -> str:
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_ROWS[:60]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_ROWS[:20]
    ]
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *DUPLICATE_ROWS]
    )
    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes or name == "packing"
        dropped_ids[name] = {
            row.doc_id for row in input_docs.join(docs, "doc_id", "left_anti").collect()
        }
    assert dropped_ids == {
        "quality": {doc_id for doc_id, _ in LOW_QUALITY_ROWS},
        "exact_dedup": {600},
        "near_dedup": {602},
        "packing": set(),
    }
    assert dict(docs.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(encode_with_library("word_bpe_49k.json", text)) + 1
        for doc_id, text in [*CLEAN_ROWS, DUPLICATE_ROWS[1]]
    }


@pytest.mark.parametrize(
    "rows", [[], [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *EDGE_CASE_ROWS, *CLEAN_ROWS]]
)
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    packed_doc_ids = [
        row.doc_id for row in pieces.filter("start = 0 AND doc_id >= 100").collect()
    ]
    assert sorted(packed_doc_ids) == [doc_id for doc_id, _ in CLEAN_ROWS if rows]


def test_queries_run_without_package_installed_on_workers(samples, tmp_path):
    repo_root = Path(corpus_pipeline.__file__).parent
    command = [
        sys.executable,
        "-c",
        DEFAULT_SESSION_SCRIPT,
        repo_root,
        samples / "sf0.001",
    ]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=600)


def test_deduplicates_and_packs_edge_case_rows_without_negative_labels(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, EDGE_CASE_ROWS))
    # Deduplication keeps the longest blank text over null and empty ones, and one copy of a repeated row.
    retained_rows = {row for row in EDGE_CASE_ROWS if row[1]}
    expected = [
        (doc_id, len(encode_with_library("word_bpe_49k.json", text)) + 1)
        for doc_id, text in retained_rows
    ]
    assert_same_rows(
        collect_rows(pieces.filter("start = 0").select("doc_id", "doc_tokens")),
        expected,
    )
