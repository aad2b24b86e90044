"""Merge-on-read tables: a base plus numbered changes, where each change replaces all earlier rows for its keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.errors import PreconditionError
from cohortloom.operators.membership import KeySet

CHANGE_NO = "_change_no"


def get_latest_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    is_latest = F.col(CHANGE_NO) == F.max(CHANGE_NO).over(
        Window.partitionBy(*key_columns)
    )
    return (
        changes.withColumn("_is_latest", is_latest)
        .filter("_is_latest")
        .drop(CHANGE_NO, "_is_latest")
    )


def apply_changes(
    base: DataFrame, changes: DataFrame | None, key_columns: Sequence[str]
) -> DataFrame:
    """Return each key's rows from its latest change, falling back to the base for unchanged keys."""
    if changes is None:
        return base
    unchanged_df = base.join(
        changes.select(*key_columns), list(key_columns), "left_anti"
    ).select(*base.columns)
    return unchanged_df.unionByName(get_latest_changes(changes, key_columns))


def rows_for(
    keys: DataFrame,
    base: DataFrame,
    changes: DataFrame | None,
    key_columns: Sequence[str],
) -> DataFrame:
    """Return the current rows matching ``keys``, filtering the base and the changes before `apply_changes`.

    Shuffle size thus depends on the keys, not the table. Both inputs are sorted by key, so small lookups read few pages.
    """
    if changes is not None and not set(keys.columns) <= set(key_columns):
        raise PreconditionError(
            f"An upserted table can only be looked up by its key: {', '.join(key_columns)}"
        )
    lookup_keys = KeySet(keys)
    filtered_dfs = (
        None if df is None else lookup_keys.restrict(lookup_keys.skip_to(df))
        for df in (base, changes)
    )
    return apply_changes(*filtered_dfs, key_columns)
