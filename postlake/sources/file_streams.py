"""Shared reader options for file stream sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Approximate micro-batch size when processing a backlog. Limits the work lost in a crash.
BYTES_PER_BATCH = 64 << 30


def create_file_stream_reader(
    spark: SparkSession, bounded: bool = True
) -> DataStreamReader:
    """Return a stream reader for all new files, limiting the micro-batch size if ``bounded``."""
    # By default, Spark ignores new files modified more than a week before the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH) if bounded else reader
