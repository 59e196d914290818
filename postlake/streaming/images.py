"""Streaming jobs that label and classify images as their posts or files arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.calendar import to_epoch_seconds, utc_date
from postlake.models.interface import Classifier, Labeller
from postlake.operators import images
from postlake.operators.joins import Lookup
from postlake.operators.posts import has_image
from postlake.schemas import DATE, DOUBLE, LABEL, LONG, STRING, concat_schemas, record
from postlake.sinks.tables import append_table, create_table, read_table
from postlake.sinks.versioned import MergedTable
from postlake.sources import datasets
from postlake.sources.datasets import load_fetcher, load_model, load_stream
from postlake.sources.fetchers import Fetcher
from postlake.streaming.batches import (
    filter_new_valid_messages,
    start_foreach_batch,
    start_deduplicated_messages,
)
from postlake.workspace import materialize, new_output_path

log = logging.getLogger(__name__)

# Predictions scoring below this threshold count as low confidence.
CONFIDENCE_THRESHOLD = 0.5

MESSAGE_LABEL = concat_schemas(record(message_id=LONG), LABEL)
DAILY_PREDICTIONS = record(
    stored_on=DATE, label=STRING, n_files=LONG, mean_score=DOUBLE, n_unsure=LONG
)


def start_labelling(
    deliveries: DataFrame,
    labels_table: str,
    failures_table: str,
    checkpoint: str,
    *,
    fetcher: Fetcher,
    labeller: Labeller,
    until_drained: bool = False,
) -> StreamingQuery:
    """Fetch and label the image of each new media message, and record fetch failures.

    URLs are deduplicated within a micro-batch, so each is fetched and labelled once per batch.
    """
    create_table(deliveries.sparkSession, labels_table, MESSAGE_LABEL)
    key_columns = ("message_id", "id", "subreddit")

    def process_batch(messages: DataFrame, token: str) -> None:
        media = filter_new_valid_messages(messages).filter(
            has_image() & col("id").isNotNull()
        )
        media = media.select(*key_columns, col("content").alias("url"))
        downloads = images.fetch(media.select("url").distinct(), fetcher)
        n_failed = count_if(~images.is_fetched())
        url_labels = Lookup(
            images.detect_labels(downloads, labeller), ["url"], n_failed=n_failed
        )
        enriched = url_labels.join(media)
        append_table(
            images.explode_labels(enriched, *key_columns).drop("position"),
            labels_table,
            token,
        )
        if url_labels.totals["n_failed"]:
            append_table(
                enriched.filter(~images.is_fetched()).drop("labels"),
                failures_table,
                token,
            )
            log.warning(
                "could not fetch %d URLs; see %s",
                url_labels.totals["n_failed"],
                failures_table,
            )

    return start_deduplicated_messages(
        deliveries, checkpoint, process_batch, until_drained
    )


def _aggregate_daily_predictions(days: DataFrame) -> DataFrame:
    return days.groupBy("stored_on", "label").agg(
        F.sum("n_files").alias("n_files"),
        (F.sum(col("mean_score") * col("n_files")) / F.sum("n_files")).alias(
            "mean_score"
        ),
        F.sum("n_unsure").alias("n_unsure"),
    )


def open_daily_predictions(spark: SparkSession, path: str) -> MergedTable:
    """Open a table of prediction metrics per UTC storage date and predicted label."""
    return MergedTable(spark, path, DAILY_PREDICTIONS, _aggregate_daily_predictions)


def start_predictions(
    files: DataFrame,
    predictions_table: str,
    days: MergedTable,
    checkpoint: str,
    *,
    classifier: Classifier,
    until_drained: bool = False,
) -> StreamingQuery:
    """Append a prediction for each image file in the stream and update the daily metrics."""
    metric_columns = [
        utc_date(to_epoch_seconds(col("modified_at"))).alias("stored_on"),
        "label",
        lit(1).alias("n_files"),
        col("score").alias("mean_score"),
        when(col("score") < CONFIDENCE_THRESHOLD, 1).otherwise(0).alias("n_unsure"),
    ]

    def process_batch(batch: DataFrame, token: str) -> None:
        predictions = materialize(batch)
        append_table(predictions, predictions_table, token)
        days.merge(predictions.select(*metric_columns), token)

    prediction_stream = images.classify_images(files, classifier)
    return start_foreach_batch(
        prediction_stream, checkpoint, process_batch, until_drained
    )


def stream_enrich_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the image labels for each message."""
    folder = new_output_path(spark, "labelling")
    start_labelling(
        load_stream(spark, data_dir, "topic_messages"),
        f"{folder}/labels",
        f"{folder}/failures",
        folder,
        fetcher=load_fetcher(spark, data_dir),
        labeller=load_model(spark, data_dir, datasets.LABEL_MODEL).detect,
        until_drained=True,
    ).awaitTermination()
    return read_table(spark, f"{folder}/labels", MESSAGE_LABEL)


def stream_predict_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored images through the custom model and return daily prediction metrics."""
    folder = new_output_path(spark, "predictions")
    daily_metrics = open_daily_predictions(spark, f"{folder}/days")
    start_predictions(
        load_stream(spark, data_dir, "image_files"),
        f"{folder}/predictions",
        daily_metrics,
        folder,
        classifier=load_model(spark, data_dir, datasets.CURRENT_CUSTOM_MODEL).classify,
        until_drained=True,
    ).awaitTermination()
    return daily_metrics.read()
