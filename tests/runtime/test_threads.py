"""Test that concurrent steps behave as if they ran in the calling thread."""

import time
from threading import Barrier

import pytest

from tests.support import work_done
from trackmill.runtime.scratch import scratch_path, short_lived_scratch
from trackmill.runtime.threads import run_concurrently


def test_steps_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(2, timeout=30)

    def run_step(result):
        start_barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: run_step("first"), lambda: run_step("second")
    ) == ["first", "second"]
    assert run_concurrently(spark) == []


def test_steps_inherit_job_group_and_scratch_dir(spark):
    with work_done(spark) as metrics, short_lived_scratch(spark):
        caller_path = scratch_path(spark, "ours")
        step_path, _ = run_concurrently(
            spark, lambda: scratch_path(spark, "theirs"), spark.range(3).collect
        )
    assert metrics["jobs"] == 1
    assert step_path.rpartition("/")[0] == caller_path.rpartition("/")[0]


def test_exception_propagates_after_other_steps_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished
