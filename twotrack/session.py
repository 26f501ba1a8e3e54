"""SparkSession defaults for this workload. The library runs in any session and never overrides its explicit config."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from twotrack.runtime import get_task_count

# Settings that ``build_session`` applies at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Performance settings that never affect query results.
TUNING_DEFAULTS = {
    # With the default open cost of 4 MB per file, Spark would launch a task for every 30 short recordings.
    "spark.sql.files.openCostInBytes": str(256 << 10),
    # Send audio to Python in small Arrow batches, to overlap reading with decoding and keep memory usage low.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep sketches for this many groups in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings`` merged over ``STARTUP_SETTINGS``, then apply the tuning defaults."""
    builder = SparkSession.builder.appName("twotrack").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_tuning_defaults(spark)
    return spark


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply any ``TUNING_DEFAULTS`` that are not already set. Call this on externally created sessions.

    Also caps file listing parallelism at the number of concurrent tasks. By default, Spark would launch one task
    per subdirectory and, when streaming, one per new file.
    """
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_count(spark)
        )
    }
    for key, value in (TUNING_DEFAULTS | listing_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
