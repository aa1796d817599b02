"""Spark settings. The library works with any session; `start_session` is for the command line."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Each streaming query runs in a cloned session. With an isolated class loader, every clone would
# have to recompile and warm up all generated code.
ARTIFACT_SHARING_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

SETTINGS = {
    **ARTIFACT_SHARING_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs checkpoint each micro-batch's changes; clean these up once they are merged.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One speed layer micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_settings_lock = threading.Lock()
_defaults_lock = threading.Lock()
_default_ref_counts = Counter()


def start_session(app_name: str) -> SparkSession:
    """Start a session, leaving master, memory and cluster shuffle partitions to `spark-submit`."""
    spark = SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings. Streaming queries started in the block keep the overrides."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def default_applied(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a default for an unset config key until the last thread using it exits its block."""
    ref_key = (spark._jsparkSession, key)
    with _defaults_lock:
        if (
            use_default := ref_key in _default_ref_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _default_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if use_default:
            with _defaults_lock:
                _default_ref_counts[ref_key] -= 1
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    spark.conf.unset(key)
