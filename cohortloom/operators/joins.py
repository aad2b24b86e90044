"""Joins between a potentially skewed DataFrame and a lookup table with few rows per key."""

import re
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.sizes import (
    fits_broadcast,
    max_input_bytes,
    is_scan,
    is_tiny,
    shuffle_partitions,
    is_aqe_skew_join_effective,
)

Keys = str | Sequence[str]

_SAMPLED_BYTES = 64 * 1024**2
_MIN_TRACKED_KEYS = 10_000
_MAX_TRACKED_KEYS = 1_000_000
_MIN_SALTS = 64
# Try to prune the lookup table when its input size exceeds the left side's by this factor.
_SKEW_FACTOR = 10


def _as_tuple(keys: Keys) -> tuple[str, ...]:
    return (keys,) if isinstance(keys, str) else tuple(keys)


class SkewProfile:
    """Hot values for several join ``keys`` of ``rows``, detected from a single sample taken on first use.

    ``told_apart_by`` lists columns that are expected to be nearly unique and are present in the rows being joined.
    ``adaptive`` indicates that no upstream or downstream step shares a join's partitioning. AQE can then split
    skewed partitions itself, and in cases where it will, the sample and its extra scan are skipped.
    """

    def __init__(
        self,
        rows: DataFrame,
        *keys: Keys,
        told_apart_by: Sequence[str] = (),
        adaptive: bool = False,
    ):
        self.rows = rows
        self.adaptive = adaptive
        self._identity = tuple(told_apart_by)
        self._keys = [key for key in (*map(_as_tuple, keys), self._identity) if key]
        self._hot: dict[tuple[str, ...], list[int]] = {}
        self._lock = Lock()

    def _sample(self) -> dict[tuple[str, ...], list[int]]:
        n_partitions = shuffle_partitions(self.rows.sparkSession)
        # At most 2 * n_partitions keys can be hot. The sketch needs extra capacity to count them accurately.
        sketch_size = min(max(16 * n_partitions, _MIN_TRACKED_KEYS), _MAX_TRACKED_KEYS)
        # An input of unknown size gets a huge estimate; the minimum fraction keeps its sample from being empty.
        fraction = max(
            min(1.0, _SAMPLED_BYTES / max(max_input_bytes(self.rows), 1)), 1e-5
        )
        sample = self.rows.select(*{name for key in self._keys for name in key}).sample(
            fraction, seed=0
        )
        hashes = sample.select(
            *(F.xxhash64(*key).alias(f"key_{i}") for i, key in enumerate(self._keys))
        )
        sketches = (
            f"approx_top_k({name}, {min(2 * n_partitions, sketch_size)}, {sketch_size})"
            for name in hashes.columns
        )
        sample_size, *top_k_by_key = hashes.selectExpr("count(*)", *sketches).first()
        return {
            key: [
                value
                for value, count in top_k or ()
                if count > sample_size / n_partitions / 2
            ]
            for key, top_k in zip(self._keys, top_k_by_key)
        }

    def hot(self, keys: Keys) -> list[int]:
        """Return hashes of the values of ``keys``, including null, that would fill over half a shuffle partition."""
        with self._lock:
            self._hot = self._hot or self._sample()
        return self._hot[_as_tuple(keys)]

    def row_hash(self) -> Column | None:
        """Return an evenly distributed hash of the ``told_apart_by`` columns, or None if they are unset or skewed."""
        return (
            F.xxhash64(*self._identity)
            if self._identity and not self.hot(self._identity)
            else None
        )


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    skew_like: DataFrame | SkewProfile | None = None,
    even: bool = False,
    in_place: bool = False,
    n_joins: int = 1,
) -> DataFrame:
    """Perform ``rows.join(table, on, how)``, handling hot keys in ``rows``. Supports inner, left, semi and anti joins.

    If `fits_broadcast` allows, ``table`` is broadcast to avoid shuffling ``rows``. Otherwise, hot keys are detected by
    sampling and spread across tasks; set ``even`` if there can be none. A table much larger than ``rows``, such as
    stored keys joined to a new batch, is first pruned to the keys in use to avoid shuffling it. Setting ``in_place``
    also avoids that shuffle, and requires a table bucketed by its single key column with one row per key.

    Each job fetches its own broadcast through the driver, so ``n_joins`` copies must fit if that many jobs use the table.

    Size estimation and sampling each read their input again. Pass an expensive ``table`` through
    `materialize_unless_tiny`. For expensive ``rows``, set ``skew_like`` to a cheaper upstream DataFrame or to a
    `SkewProfile` shared by several joins.
    """
    keys = list(_as_tuple(on))
    if rows.isStreaming:
        # Materialize the table to avoid recomputing it for every micro-batch.
        return _join_stream(rows, materialize(table), keys, how)
    skew = (
        skew_like
        if isinstance(skew_like, SkewProfile)
        else SkewProfile(rows if skew_like is None else skew_like, keys)
    )
    if not is_tiny(table) and max_input_bytes(table) > _SKEW_FACTOR * max_input_bytes(
        skew.rows
    ):
        table = _prune_lookup_table(table, rows, keys)
    if is_tiny(rows):
        return rows.join(table, keys, how)
    if fits_broadcast(table, n_joins):
        return rows.join(F.broadcast(table), keys, how)
    # AQE only splits joins that read directly from two shuffles, which rules out a table aggregated by the join key.
    aqe_handles_skew = (
        skew.adaptive
        and not in_place
        and is_scan(table)
        and is_aqe_skew_join_effective(rows.sparkSession)
    )
    if even or aqe_handles_skew or not skew.hot(keys):
        # The hint prevents an automatic broadcast: Spark considers only file size, not the other jobs using the table.
        return rows.join(
            table.hint("merge") if n_joins > 1 and is_tiny(table) else table, keys, how
        )
    return (_hybrid_broadcast_join if in_place else _salted_join)(
        rows, table, keys, how, skew
    )


def _prune_lookup_table(
    table: DataFrame, rows: DataFrame, keys: list[str]
) -> DataFrame:
    distinct_keys = rows.select(*keys).distinct()
    if not fits_broadcast(distinct_keys):
        return table
    return materialize(table.join(F.broadcast(distinct_keys), keys, "left_semi"))


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], skew_like: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-hot and hot keys (None if there are none). Samples ``skew_like`` instead, if given."""
    if not (
        hot_hashes := SkewProfile(rows if skew_like is None else skew_like, keys).hot(
            keys
        )
    ):
        return rows, None
    is_hot = F.xxhash64(*keys).isin(*hot_hashes)
    return rows.filter(~is_hot), rows.filter(is_hot)


def _comparable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, converting those containing maps or variants to JSON so they can be hashed and sorted."""

    def to_comparable(field: StructField) -> Column:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        return (
            F.to_json(column)
            if re.search("map<|variant", field.dataType.simpleString())
            else column
        )

    return list(map(to_comparable, rows.schema))


def _join_on_salts(
    rows: DataFrame,
    salt: Column,
    table: DataFrame,
    n_salts: Column,
    keys: list[str],
    how: str,
) -> DataFrame:
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        rows.withColumn("_salt", salt.cast("int"))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _join_stream(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Broadcast ``table`` if it fits. Otherwise salt every key, since a stream cannot be sampled for hot keys."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    n_salts = F.lit(min(shuffle_partitions(rows.sparkSession), _MIN_SALTS))
    return _join_on_salts(
        rows,
        F.pmod(F.xxhash64(*_comparable_columns(rows)), n_salts),
        table,
        n_salts,
        keys,
        how,
    )


def _with_salt_source(
    rows: DataFrame, is_hot: Column, skew: SkewProfile
) -> tuple[DataFrame, Column]:
    """Return ``rows``, sorted if necessary, and a deterministic per-row hash for salting hot keys.

    A row must get the same hash when its task is retried, or losing an executor could drop or duplicate rows. The
    hash is therefore derived from the row's content or, if that is not distinct enough, from its position.
    """
    if (salt_source := skew.row_hash()) is not None:
        return rows, salt_source
    if not is_scan(rows, "Generate"):
        # Row order is deterministic for file scans, but not for shuffle output.
        sort_keys = (
            F.xxhash64(*_comparable_columns(rows)),
            F.struct(*_comparable_columns(rows)),
        )
        rows = rows.sortWithinPartitions(
            *(F.when(is_hot, sort_key) for sort_key in sort_keys)
        )
    return rows, F.hash(F.monotonically_increasing_id())


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, skew: SkewProfile
) -> DataFrame:
    """Join by salting the hot keys in ``rows`` and replicating their ``table`` rows for each salt value."""
    hot_hashes = skew.hot(keys)
    n_salts = F.lit(max(shuffle_partitions(rows.sparkSession), _MIN_SALTS))
    is_hot = F.xxhash64(*keys).isin(*hot_hashes)
    rows, salt_source = _with_salt_source(rows, is_hot, skew)
    # Cast first: equal values only have the same hash if their types match.
    matches_hot_key = F.xxhash64(
        *(F.col(key).try_cast(dict(rows.dtypes)[key]) for key in keys)
    ).isin(*hot_hashes)
    salt = F.when(is_hot, F.pmod(salt_source, n_salts)).otherwise(0)
    return _join_on_salts(
        rows, salt, table, F.when(matches_hot_key, n_salts).otherwise(1), keys, how
    )


def _hybrid_broadcast_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, skew: SkewProfile
) -> DataFrame:
    """Join to a bucketed table without salting it, which would force a shuffle of the table.

    Rows with hot keys pass through the bucketed join under synthetic keys and are matched by a broadcast join
    instead. The broadcast contains at most one row per hot key.
    """
    (key,) = keys
    is_hot = F.xxhash64(key).isin(*skew.hot(keys))
    table_row = F.struct(*table.columns)
    rows, salt_source = _with_salt_source(rows, is_hot, skew)
    routed = rows.withColumn(
        "_route",
        F.when(is_hot, salt_source.cast(table.schema[key].dataType)).otherwise(
            F.col(key)
        ),
    )
    joined = routed.join(
        table.select(F.col(key).alias("_route"), table_row.alias("_cold")),
        "_route",
        "left",
    )
    joined = joined.join(
        F.broadcast(table.filter(is_hot).select(key, table_row.alias("_hot"))),
        key,
        "left",
    )
    matched_row = F.when(is_hot, F.col("_hot")).otherwise(F.col("_cold"))
    if how != "left":
        joined = joined.filter(matched_row.isNull() == (how == "left_anti"))
    lookup_columns = (
        matched_row[name].alias(name)
        for name in table.columns
        if name != key and how in ("inner", "left")
    )
    return joined.select(*rows.columns, *lookup_columns)
