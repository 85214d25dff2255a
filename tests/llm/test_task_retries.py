"""Test that tasks are idempotent when they fail after producing output and are retried, as on executor loss."""

from __future__ import annotations

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrameWriter, SparkSession

from starweir.llm import queries
from starweir.llm.tasks import ship_package
from starweir.parallel import map_concurrently
from starweir.session import CHECKPOINT_DIR, build_session
from tests.comparing import assert_same_rows, collect_rows

# Retry-sensitive jobs: they write files directly, assign row numbers, or count rows during a write.
JOBS = [
    queries.packed_token_ids,
    queries.document_shards,
    queries.language_model_scores,
    queries.near_duplicate_classes,
]


def run_jobs(spark: SparkSession, folder: str) -> list[list[tuple]]:
    ship_package(spark)
    return map_concurrently(spark, lambda job: collect_rows(job(spark, folder)), JOBS)


def results_of_second_attempts(
    folder: str, scratch: str
) -> tuple[list[list[tuple]], list[str]]:
    """Run the jobs with every mapInArrow and write task failing at the end of its first attempt.

    Return the job results and the names of the token files left on disk.
    """
    spark_conf = {
        "spark.master": "local[4,2]",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        CHECKPOINT_DIR: scratch,
    }
    with build_session("starweir retries", spark_conf) as spark:
        dataframe_cls = type(spark.range(0))
        original_map_in_arrow = dataframe_cls.mapInArrow

        def map_in_arrow_with_failure(df, func, schema):
            def run_and_fail_first_attempt(batches):
                yield from func(batches)
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("Lost on purpose.")

            return original_map_in_arrow(df, run_and_fail_first_attempt, schema)

        dataframe_cls.mapInArrow = map_in_arrow_with_failure
        dataframe_cls.write = property(
            lambda df: DataFrameWriter(map_in_arrow_with_failure(df, iter, df.schema))
        )
        return run_jobs(spark, folder), [
            file.name for file in Path(scratch).rglob("*.s8b")
        ]


def test_task_retries_are_idempotent(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    # Task retries are configured at Spark startup, so the retry-enabled session needs a separate process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(results_of_second_attempts, folder, str(tmp_path))
        expected = run_jobs(spark, folder)
        actual, token_files = retry_future.result()
    assert sum(name.startswith("part-00000-") for name in token_files) == 2
    for actual_rows, expected_rows in zip(actual, expected, strict=True):
        assert_same_rows(actual_rows, expected_rows)
