"""Spark session setup for the CLI. Jobs can also run in any user-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each of several hundred column expressions costs seconds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature matrix generates more classes than the default codegen cache holds, and evicted
    # classes have to be recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

JOB_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen fuses operators into one Java method. For rows as wide as the feature
    # matrix the JVM fails to optimise that method, and even a plain read becomes ten times slower.
    "spark.sql.codegen.maxFields": "32",
    # A tick or bar takes under ten bytes on disk, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Rows are ten to twenty times larger in a sort or hash table. These limits keep a task near a
    # million rows; Spark's defaults would let it exceed ten million and spill.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Let a task write its few session, quarter or mailbox partitions concurrently, avoiding a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

# Parquet v2 uses delta encoding, which stores increasing IDs and timestamps compactly.
PARQUET_ENCODINGS = {"parquet.writer.version": "v2"}
PARQUET_OPTIONS = {"compression": "zstd", **PARQUET_ENCODINGS}


def apply_job_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = JOB_DEFAULTS
) -> None:
    """Apply the jobs' performance defaults without overriding options already set on the session."""
    for option, value in defaults.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


@contextmanager
def passing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` like `apply_job_defaults`, then restore the session configuration on exit."""
    added_options = [
        option for option in defaults if spark.conf.get(option, None) is None
    ]
    apply_job_defaults(spark, defaults)
    try:
        yield
    finally:
        for option in added_options:
            spark.conf.unset(option)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended options; `master` defaults to spark-submit's setting."""
    builder = SparkSession.builder.appName("marketframe")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_OPTIONS, **(options or {})}).getOrCreate()
