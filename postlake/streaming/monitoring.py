"""Streaming metrics for the topic. No watermark is set, so late messages are always counted."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.calendar import MICROS_PER_SECOND, floor_div, utc_hour_start
from postlake.operators.posts import is_media
from postlake.schemas import LONG, STRING, TIMESTAMP, record
from postlake.sinks.versioned import MergedTable
from postlake.sources.datasets import load_stream
from postlake.streaming.batches import (
    filter_new_valid_messages,
    start_deduplicated_messages,
)
from postlake.workspace import new_output_path

# An inactivity gap longer than this ends a burst.
BURST_GAP_SECONDS = 600

_HOURLY_COUNTS = ("n_deliveries", "n_valid", "n_invalid", "n_media", "total_upvotes")
HOURLY_ACTIVITY = record(
    hour_start=TIMESTAMP, subreddit=STRING, **dict.fromkeys(_HOURLY_COUNTS, LONG)
)
BURST = record(
    subreddit=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    n_messages=LONG,
    n_media=LONG,
)


def _aggregate_hourly_activity(hours: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _HOURLY_COUNTS)
    return hours.groupBy("hour_start", "subreddit").agg(*sums)


def hourly_activity(spark: SparkSession, path: str) -> MergedTable:
    """Open a table of counts per UTC hour and community."""
    return MergedTable(spark, path, HOURLY_ACTIVITY, _aggregate_hourly_activity)


def start_hourly_activity(
    deliveries: DataFrame,
    table: MergedTable,
    checkpoint: str,
    *,
    until_drained: bool = False,
) -> StreamingQuery:
    """Count deliveries and distinct messages per hour. Invalid messages have a null community."""
    is_valid = col("reason").isNull()
    is_new = col("is_new")
    metric_columns = [
        utc_hour_start(col("published_at")).alias("hour_start"),
        when(is_valid, col("subreddit")).alias("subreddit"),
        "n_deliveries",
        (is_new & is_valid).cast("long").alias("n_valid"),
        (is_new & ~is_valid).cast("long").alias("n_invalid"),
        when(is_new & is_valid & is_media(), 1).otherwise(0).alias("n_media"),
        when(is_new & is_valid, col("upvotes")).otherwise(0).alias("total_upvotes"),
    ]

    def process_batch(messages: DataFrame, token: str) -> None:
        table.merge(messages.select(*metric_columns), token)

    return start_deduplicated_messages(
        deliveries, checkpoint, process_batch, until_drained
    )


def merge_bursts(spans: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Sessionize each community's time spans, merging those at most ``gap_seconds`` apart.

    Spans that start in the same gap-sized time bucket always merge. Pre-aggregating them limits
    the window's input to one row per bucket, regardless of the community's message volume.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    start = unix_micros("first_at")
    end = unix_micros("last_at")
    aggregations = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_media").alias("n_media"),
    ]
    window = Window.partitionBy("subreddit").orderBy("first_at")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.groupBy("subreddit", floor_div(start, gap_micros).alias("slot"))
        .agg(*aggregations)
        .withColumn("starts_burst", start - prev_max_end > gap_micros)
        .withColumn("burst_no", count_if("starts_burst").over(window))
        .groupBy("subreddit", "burst_no")
        .agg(*aggregations)
        .drop("burst_no")
    )


def bursts(spark: SparkSession, path: str) -> MergedTable:
    """Open a table of message bursts (session windows) per community."""
    return MergedTable(spark, path, BURST, merge_bursts)


def start_bursts(
    deliveries: DataFrame,
    table: MergedTable,
    checkpoint: str,
    *,
    until_drained: bool = False,
) -> StreamingQuery:
    """Add each new valid message to its burst. A late message may merge two existing bursts."""
    span_columns = [
        "subreddit",
        col("published_at").alias("first_at"),
        col("published_at").alias("last_at"),
        lit(1).alias("n_messages"),
        when(is_media(), 1).otherwise(0).alias("n_media"),
    ]

    def process_batch(messages: DataFrame, token: str) -> None:
        table.merge(
            filter_new_valid_messages(messages)
            .dropna(subset="subreddit")
            .select(*span_columns),
            token,
        )

    return start_deduplicated_messages(
        deliveries, checkpoint, process_batch, until_drained
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return hourly delivery, reject, media and vote counts per community."""
    folder = new_output_path(spark, "hourly-activity")
    table = hourly_activity(spark, f"{folder}/hours")
    deliveries = load_stream(spark, data_dir, "topic_messages")
    start_hourly_activity(
        deliveries, table, folder, until_drained=True
    ).awaitTermination()
    return table.read()


def stream_harvest_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each community's bursts of harvested messages."""
    folder = new_output_path(spark, "bursts")
    table = bursts(spark, f"{folder}/bursts")
    deliveries = load_stream(spark, data_dir, "topic_messages")
    start_bursts(deliveries, table, folder, until_drained=True).awaitTermination()
    return table.read()
