"""Spark session setup and configuration for the CLI and tests."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot change after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # One run compiles far more than the 100 generated classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The default open cost of 4 MB per file packs only a few small files into each task.
LOW_OPEN_COST_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# Stat lines take over 20x their on-disk size in memory, and a task may need to sort its split.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    **LOW_OPEN_COST_SETTINGS,
}

# Used unless the cluster or the caller sets them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when all partitions are small, to avoid sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let window functions reuse the sort order of bucketed tables.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Stat lines compress to a few bytes each, so even a small file or block justifies a task.
    **LOW_OPEN_COST_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Reference counts of active contexts, keyed by session and setting name.
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("panelcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults, as in :func:`apply_default_settings`.

    Each applied setting is unset when the last context using it exits.
    """
    with _override_counts_lock:
        managed_keys = [
            n
            for n in settings
            if _override_counts[spark, n] or spark.conf.get(n, None) is None
        ]
        for name in managed_keys:
            _override_counts[spark, name] += 1
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _override_counts_lock:
            for name in managed_keys:
                _override_counts[spark, name] -= 1
                if not _override_counts[spark, name]:
                    del _override_counts[spark, name]
                    spark.conf.unset(name)


def small_shuffle_tasks(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily start shuffles with at least ``min_partitions`` and coalesce only small ones.

    Narrow rows take about 7x their shuffle size in every sort, so coalescing to Spark's default
    target of 64 MB would cause spills.
    """
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
    if min_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            min_partitions
        )
    return preferring(spark, settings)
