"""Results stay exact when every Python task fails once after emitting all its rows."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from functools import cache

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from nightreel import build_session
from nightreel.llm.collocations import PhraseSearchConfig
from tests.llm.corpus import generate_documents
from tests.llm.test_collocations import brute_force_collocations, collect_collocations
from tests.llm.test_residual_packing import pack_and_validate
from tests.llm.test_tokenizer_alignment import (
    SCORE_COLUMNS,
    brute_force_alignment,
    indexed,
)
from tests.support import assert_same_rows, collect_rows

ROWS = generate_documents(60)


def collocations(spark):
    rows = [("en", text) for _, text in ROWS]
    config = PhraseSearchConfig(min_count=3)
    assert_same_rows(
        collect_collocations(spark, rows, config),
        brute_force_collocations(rows, config),
    )


def alignment(spark):
    scores_df = indexed(spark, ROWS, partitions=2).document_scores()
    assert_same_rows(
        collect_rows(scores_df.select(*SCORE_COLUMNS)), brute_force_alignment(ROWS)[0]
    )


def packing(spark):
    pack_and_validate(spark, ROWS, 256, partitions=2)


@cache
def failing_session(folder):
    """Return a session whose `mapInArrow` tasks fail once and retry, plus a retry accumulator."""
    config = {
        "spark.checkpoint.dir": folder,
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[2,2]", config)
    spark.sparkContext.setLogLevel("OFF")
    retries = spark.sparkContext.accumulator(0)
    map_in_arrow = DataFrame.mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError
            retries.add(1)

        return map_in_arrow(df, fail_first_attempt, schema)

    DataFrame.mapInArrow = map_and_fail_once
    return spark, retries


def retries_during(check, folder):
    spark, retries = failing_session(folder)
    retries_before = retries.value
    check(spark)
    return retries.value - retries_before


@pytest.fixture(scope="module")
def own_process():
    """Use a subprocess: the shared session disables retries, and a process has only one master."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        yield pool


@pytest.mark.parametrize("check", [packing, alignment, collocations])
def test_task_retries_do_not_drop_or_duplicate_rows(
    own_process, tmp_path_factory, check
):
    checkpoint_dir = str(tmp_path_factory.getbasetemp() / "retries")
    assert own_process.submit(retries_during, check, checkpoint_dir).result() >= 2
