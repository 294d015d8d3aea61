"""Run independent Spark jobs concurrently, so that small jobs do not leave most executors idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run `steps` in one thread each and return their results in order. No step may read another's output.

    Each step inherits the caller's job group, scratch directory and open commits. If a step fails, its exception is
    raised only after all steps have finished, so that no writes are in progress when the caller cleans up.
    """

    def run_step(step: Callable[[], Any]) -> Any:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return step()

    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_step), step
            )
            for step in steps
        ]
    return [future.result() for future in futures]
