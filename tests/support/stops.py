"""Fault injection helpers that simulate a node failure partway through a job."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner, name, call=1, after=False):
    """Inject a failure just before or after the given call to ``owner.name`` and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def simulate_executor_loss(spark):
    """Drop cached RDD blocks and shuffle outputs, as if all executors had been replaced."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
