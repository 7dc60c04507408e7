"""Jobs restore the session config and clean up unreferenced scratch tables."""

from contextlib import ExitStack
from pathlib import Path

import pytest

import corpus_pipeline
from nightreel.llm import queries
from nightreel.llm.storage import lean_execution
from nightreel.sources.workspace import get_checkpoint_dir

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_config_is_restored_after_last_overlapping_job(spark, configure):
    configure({ARROW_BATCH_BYTES_KEY: "48m"})
    with ExitStack() as second_job:
        with lean_execution(spark):
            second_job.enter_context(lean_execution(spark))
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "4m"
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "48m"


def test_config_is_restored_after_job_failure(spark, configure):
    configure({ARROW_BATCH_BYTES_KEY: "48m"})
    with pytest.raises(OSError), lean_execution(spark):
        raise OSError
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "48m"


@pytest.mark.parametrize(
    "job", [queries.language_model_scores, queries.near_duplicates, corpus_pipeline.run]
)
def test_retains_only_scratch_tables_referenced_by_result(spark, samples, job):
    def list_scratch_tables() -> set[str]:
        return {
            path.name for path in Path(get_checkpoint_dir(spark)).glob("*/scratch-*")
        }

    tables_before = list_scratch_tables()
    result_df = job(spark, str(samples / "sf0.001"))
    assert list_scratch_tables() - tables_before == {
        Path(file).parent.name for file in result_df.inputFiles()
    }
    assert len(result_df.collect()) > 100
