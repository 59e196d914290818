"""Spark session defaults and helpers. The jobs also run on sessions created elsewhere."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache, wraps

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows planning noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These jobs add no class artifacts. With isolation enabled, every codegen compilation still
    # requests classes over RPC, and each streaming query recompiles the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single multi-step job exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("postlake").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot size automatically.

    Uses ``spark.sql.shuffle.partitions``, or one partition per core if it is unset in local mode.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def built_once[Built](build: Callable[[], Built]) -> Callable[[], Built]:
    """Cache large column expressions per Spark application to avoid repeated JVM calls."""
    cached_build = lru_cache(maxsize=1)(lambda application_id: build())

    @wraps(build)
    def wrapper() -> Built:
        return cached_build(SparkSession.active().sparkContext.applicationId)

    return wrapper


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply defaults for settings that are not explicitly set on the session."""
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return overridden_settings(spark, unset)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for directory trees with many small files.

    By default, Spark launches one listing task per directory and one read task per 32 files, but
    writes hundreds of files in a single task if their total size is small.
    """
    n_listing_tasks = 2 * max(spark.sparkContext.defaultParallelism, 4)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            n_listing_tasks
        ),
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    return use_default_settings(spark, settings)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query finishes. Use around code that persists its results."""
    return use_default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
