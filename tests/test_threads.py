"""Tests that concurrent jobs inherit the caller's local properties, stay isolated and propagate exceptions."""

from threading import Barrier

import pytest

from cohortloom.runtime.threads import map_concurrently, run_concurrently


def test_local_properties_are_inherited_and_isolated_per_job(spark):
    context = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def set_owner(name: str) -> tuple[str, str]:
        inherited = context.getLocalProperty("owner")
        barrier.wait()
        context.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, context.getLocalProperty("owner")

    context.setLocalProperty("owner", "caller")
    try:
        assert map_concurrently(spark, set_owner, "abc") == [
            ("caller", name) for name in "abc"
        ]
        assert context.getLocalProperty("owner") == "caller"
    finally:
        context.setLocalProperty("owner", None)


def test_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
