"""Helpers for sharing a single shuffle across a series of per-key transformations."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortloom.operators.joins import split_hot_keys
from cohortloom.runtime.sizes import is_tiny

Transform = Callable[[DataFrame], DataFrame]


class KeySplit(NamedTuple):
    """A DataFrame split into ``ordinary`` keys, which each fit in one task, and ``hot`` keys, if any."""

    ordinary: DataFrame
    hot: DataFrame | None = None

    def transform(
        self, func: Transform, hot_func: Transform | None = None
    ) -> DataFrame:
        """Apply ``func`` to both parts and union the results. Hot keys use ``hot_func`` instead, if given."""
        result = func(self.ordinary)
        return (
            result
            if self.hot is None
            else result.unionByName((hot_func or func)(self.hot))
        )


def apply_partitioned_by_key(
    df: DataFrame, key: str, func: Transform, skew_like: DataFrame
) -> DataFrame:
    """Apply ``func`` with one shuffle for all its aggregations, windows and joins, whose keys must include ``key``.

    ``skew_like`` is a cheaper upstream DataFrame used to detect hot keys. Rows with hot keys are not repartitioned,
    so the first aggregation reduces them before they are shuffled.
    """
    if df.isStreaming or is_tiny(skew_like):
        return func(df)
    return KeySplit(*split_hot_keys(df, [key], skew_like)).transform(
        lambda ordinary: func(ordinary.repartition(key)), func
    )
