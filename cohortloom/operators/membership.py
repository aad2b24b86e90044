"""Filters that restrict large tables to a set of keys, to avoid shuffling or even reading non-matching rows."""

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.sizes import fits_broadcast, is_tiny

# Maximum number of keys pushed down to a scan as IN lists. Parquet checks every value of a short list against its
# statistics, but only the minimum and maximum of a longer list.
_MAX_IN_LIST_KEYS = 250
_SHORT_IN_LIST_SIZE = 10
# Larger key sets are pushed down as at most _MAX_RANGES ranges, built from a grid of _GRID_CELLS cells.
_MAX_RANGES = 32
_GRID_CELLS = 4096

_BITS_PER_KEY = 16
_BITS_SET = 5
_WORDS_PER_SEGMENT = 4096


class BloomFilter:
    """A blocked Bloom filter over ``keys`` with a false positive rate of about 0.5%, capped at ``max_bytes``.

    The false positive rate rises beyond ``max_bytes / 2`` keys. Each key sets its bits in a single word, so a lookup
    reads one array element. Spark injects its own runtime Bloom filter into a join only if the keys come from a small
    filtered scan, and rebuilds it for every table.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = 64 * 1024**2):
        self._types = [field.dataType for field in keys.schema]
        self._n_words = min(
            math.ceil((keys.count() + 1) * _BITS_PER_KEY / 64), max_bytes // 8
        )
        zero_words = keys.sparkSession.range(self._n_words).selectExpr(
            "id AS word", "0L AS bits"
        )
        masks = zero_words.union(keys.select(*self._word_and_bits(keys.columns)))
        words = masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))

        def collect_bits(order_by: str) -> Column:
            return F.sort_array(F.collect_list(F.struct(order_by, "bits"))).bits

        segment = F.expr(f"word div {_WORDS_PER_SEGMENT} AS segment")
        segments = words.groupBy(segment).agg(collect_bits("word").alias("bits"))
        self._words = materialize(
            segments.agg(F.flatten(collect_bits("segment")).alias("words"))
        )

    def _word_and_bits(self, columns: Sequence[str]) -> tuple[Column, Column]:
        # Cast first: equal values only have the same hash if their types match.
        key_hash = F.xxhash64(
            *(
                F.col(name).try_cast(data_type)
                for name, data_type in zip(columns, self._types)
            )
        )
        bit_positions = (
            F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63)
            for i in range(_BITS_SET)
        )
        masks = (
            F.call_function("shiftleft", F.expr("1L"), position.cast("int"))
            for position in bit_positions
        )
        return (key_hash.bitwiseAND(2**32 - 1) % self._n_words).cast("int"), reduce(
            lambda a, b: a.bitwiseOR(b), masks
        )

    def might_contain(self, *columns: str) -> Column:
        word_index, mask = self._word_and_bits(columns)
        return (
            mask.bitwiseAND(F.bitwise_not(F.get(self._words.scalar(), word_index))) == 0
        )


def covering_ranges(values: DataFrame, max_ranges: int = _MAX_RANGES) -> list[tuple]:
    """Return up to ``max_ranges`` ascending (min, max) ranges covering all non-null values of a single-column DataFrame.

    Integers are split at their widest gaps; other types get a single range. Regardless of the input size, only the
    bounds of a fixed number of grid cells are collected to the driver.
    """
    values = values.toDF("value").filter("value IS NOT NULL")
    bounds = (F.min("value"), F.max("value"))
    min_value, max_value = values.agg(*bounds).first()
    if min_value is None:
        return []
    if not isinstance(values.schema["value"].dataType, IntegralType):
        return [(min_value, max_value)]
    cell = F.expr(f"bigint(value) div {(max_value - min_value) // _GRID_CELLS + 1}")
    _, lows, highs = zip(*sorted(values.groupBy(cell).agg(*bounds).collect()))
    split_indices = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
        : max_ranges - 1
    ]
    return [
        (lows[start], highs[end - 1])
        for start, end in pairwise([0, *sorted(split_indices), len(lows)])
    ]


class KeySet:
    """A set of keys, prepared once and reused to filter any number of tables. ``keys`` should be cheap to re-read."""

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self._lock = Lock()

    @cached_property
    def _bloom_filter(self) -> BloomFilter:
        return BloomFilter(self.keys)

    @cached_property
    def _scan_filter(self) -> Column:
        """A bounded-size predicate on the first key column that covers all keys, using IN lists or ranges."""
        column = F.col(self.keys.columns[0])
        non_null_keys = self.keys.select(column).filter(column.isNotNull())
        values = sorted(
            value for (value,) in non_null_keys.distinct().take(_MAX_IN_LIST_KEYS + 1)
        )
        if len(values) > _MAX_IN_LIST_KEYS:
            predicates = (
                column.between(*bounds) for bounds in covering_ranges(non_null_keys)
            )
        else:
            predicates = (
                column.isin(values[i : i + _SHORT_IN_LIST_SIZE])
                for i in range(0, len(values), _SHORT_IN_LIST_SIZE)
            )
        return reduce(or_, predicates, F.lit(False))

    def skip_to(self, df: DataFrame) -> DataFrame:
        """Push down a filter so that a scan of files sorted by the first key column can skip non-matching pages.

        Small key sets read one page per key; large ones read the pages in their `covering_ranges`. The result may
        still contain non-matching rows.
        """
        return df if is_tiny(df) else df.filter(self._scan_filter)

    def restrict(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return exactly the rows of ``df`` whose ``columns`` match a key. ``columns`` defaults to the key column names.

        The keys are broadcast if they fit. Otherwise a `BloomFilter` drops nearly all other rows before the shuffle.
        """
        columns = list(columns or self.keys.columns)
        keys = self.keys.toDF(*columns)
        if fits_broadcast(self.keys):
            return df.join(F.broadcast(keys), columns, "left_semi").select(*df.columns)
        if not is_tiny(df):
            with self._lock:
                df = df.filter(self._bloom_filter.might_contain(*columns))
        return skew_safe_join(df, keys, columns, "left_semi").select(*df.columns)
