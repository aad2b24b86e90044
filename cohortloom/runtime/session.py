"""Spark session setup for the jobs. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A model load compiles far more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Identical stages can reuse a compiled class only without stage ids in class names and per-session class loaders.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort, aggregation and broadcast first zeroes a full memory page (up to 64 MB by default).
    # A task can hold at most 8,192 pages.
    "spark.buffer.pageSize": "4m",
}

# Tuned for a single JVM running many short jobs: a throughput garbage collector and extra space for generated code.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cohortloom").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
