"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the tasks in the caller's job group and context, and return their results in order.

    Exceptions are raised only after all tasks finish, so no task keeps writing after a failed run.
    """
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max(len(wrapped_tasks), 1)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]
