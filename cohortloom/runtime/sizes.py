"""Size checks used to choose join and scan strategies.

Broadcast limits follow ``spark.sql.autoBroadcastJoinThreshold``; setting it to -1 disables broadcasts.
"""

import math
import re
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

# Spark applies its threshold to compressed file sizes. The measured, uncompressed size may be larger by this factor.
_COMPRESSION_FACTOR = 8
_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_MIN_SPLIT_BYTES = 4 * 1024**2
_MIN_BYTES_PER_TASK = 256 * 1024
_NARROW_PLAN_NODES = ("Project", "Filter", "SubqueryAlias")

# A DataFrame's file list is fixed at creation, so its size can be cached for its lifetime.
_size_locks: WeakKeyDictionary[DataFrame, Lock] = WeakKeyDictionary()
_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def is_aqe_skew_join_effective(spark: SparkSession) -> bool:
    """Return whether AQE skew join handling is enabled and can detect skewed partitions.

    Above a partition count threshold, map tasks report only their average block size, unless configured otherwise.
    """
    spark_conf = spark.sparkContext.getConf()
    flags = ("adaptive.enabled", "adaptive.skewJoin.enabled")
    max_accurate_partitions = int(
        spark_conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    reports_skewed_blocks = (
        float(spark_conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    is_enabled = all(
        spark.conf.get(f"spark.sql.{flag}").lower() == "true" for flag in flags
    )
    return is_enabled and (
        shuffle_partitions(spark) <= max_accurate_partitions or reports_skewed_blocks
    )


def max_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest input of ``df`` from plan statistics, without running a job.

    An input of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def is_tiny(df: DataFrame, multiplier: int = 1) -> bool:
    """Return whether every input of ``df``, scaled by ``multiplier``, is within the broadcast threshold."""
    return not df.isStreaming and multiplier * max_input_bytes(
        df
    ) <= broadcast_threshold(df.sparkSession)


def is_scan(df: DataFrame, *extra_nodes: str) -> bool:
    """Return whether ``df`` only projects and filters a single input, also allowing ``extra_nodes`` in its plan."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in _NARROW_PLAN_NODES + extra_nodes:
        plan = plan.child()
    return plan.children().isEmpty()


def is_bucketed(df: DataFrame) -> bool:
    """Return whether ``df`` is a scan of a bucketed catalog table."""
    source = df._jdf.queryExecution().analyzed().collectLeaves().head()
    if source.nodeName() != "LogicalRelation" or source.catalogTable().isEmpty():
        return False
    return source.catalogTable().get().bucketSpec().isDefined() and is_scan(df)


def repartition_small_input(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition an input of a few small files, round-robin or by ``partition_cols``. Large inputs are unchanged.

    Spark reads a file of a few megabytes in one task, so expensive per-row work would run on a single core.
    """
    input_bytes = max_input_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_BYTES_PER_TASK,
    )
    if (
        2 * math.ceil(input_bytes / _MIN_SPLIT_BYTES) >= n_partitions
        or 2 * len(df.inputFiles()) > n_partitions
    ):
        return df
    return df.repartition(n_partitions, *partition_cols)


def _variable_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return F.lit(0)
    return F.zeroifnull(F.octet_length(F.to_json(field.name)))


def _measured_bytes(df: DataFrame) -> int:
    with _size_locks.setdefault(df, Lock()):
        if df not in _size_cache:
            fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))
            _size_cache[df] = (
                df.agg(
                    F.sum(sum(map(_variable_bytes, df.schema), fixed_bytes))
                ).first()[0]
                or 0
            )
        return _size_cache[df]


def fits_broadcast(df: DataFrame, multiplier: int = 1) -> bool:
    """Return whether ``multiplier`` copies of ``df`` fit in a broadcast. Measures it once, unless it is a tiny scan."""
    limit = broadcast_threshold(df.sparkSession) * _COMPRESSION_FACTOR
    return limit > 0 and (
        is_scan(df)
        and is_tiny(df, multiplier)
        or multiplier * _measured_bytes(df) <= limit
    )
