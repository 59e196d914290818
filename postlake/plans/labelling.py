"""Run batch inference on stored image files, without downloading anything."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    transform,
    when,
)

from postlake.archive import describe_archived, read_archive, read_image_files
from postlake.models.interface import Classifier, Labeller
from postlake.models.linear import LinearModel
from postlake.models.onnx import OnnxModel
from postlake.operators import images
from postlake.operators.columns import with_column_once
from postlake.operators.joins import Lookup, lookup_join
from postlake.operators.labels import normalise_labels
from postlake.operators.posts import has_key, is_media
from postlake.schemas import LABEL, LABEL_COLUMNS, POST_KEY, STRING, record
from postlake.session import tune_for_small_files
from postlake.sinks.tables import append_table, create_table, read_table
from postlake.sinks.versioned import replace_table
from postlake.sources.datasets import (
    CURRENT_CUSTOM_MODEL,
    LABEL_MODEL,
    load,
    load_model,
)
from postlake.sources.photos import read_photos
from postlake.workspace import (
    materialize,
    materialize_with_metrics,
    new_output_path,
    scratch_scope,
)

log = logging.getLogger(__name__)

UNREADABLE_IMAGE = record(id=STRING)
SKIPPED_POST = record(subreddit=STRING, id=STRING, reason=STRING)


def run_predict(
    spark: SparkSession,
    image_files: str | DataFrame,
    model: str | Classifier,
    models: DataFrame | None = None,
) -> DataFrame:
    """Return ``file_path``, ``label`` and ``score`` for every file in a directory tree or table.

    ``model`` is a classifier or the name of one in the ``models`` table. An unknown name raises an
    error before any image is read. Unreadable files get a null label and score.
    """
    if isinstance(model, str):
        if models is None:
            raise ValueError("a model name needs the table of models")
        model = LinearModel.from_table(models, model).classify
    files = read_image_files(spark, image_files).select("file_path", "body")
    return images.classify_images(files, model)


def _write_label_results(
    predictions: DataFrame, key: str, output_path: str, unreadable_path: str
) -> DataFrame:
    """Overwrite the labels table and the table of unreadable keys (those with null ``labels``)."""
    is_unreadable = col("labels").isNull()
    predictions, metrics = materialize_with_metrics(
        predictions.select(key, "labels"), n_unreadable=count_if(is_unreadable)
    )
    replace_table(predictions.filter(is_unreadable).select(key), unreadable_path)
    if metrics["n_unreadable"]:
        log.warning(
            "could not read %d images; see %s", metrics["n_unreadable"], unreadable_path
        )
    return replace_table(images.explode_labels(predictions, key), output_path)


def run_relabelling(
    spark: SparkSession,
    archive: str | DataFrame,
    labeller: Labeller,
    output_path: str,
    unreadable_path: str,
) -> DataFrame:
    """Overwrite the table at ``output_path`` with labels for every archived image and return it.

    The table at ``unreadable_path`` is overwritten with the ids of files the model could not read.
    """
    with scratch_scope():
        predictions = images.detect_labels(read_archive(spark, archive), labeller)
        return _write_label_results(predictions, "id", output_path, unreadable_path)


def run_photo_labelling(
    spark: SparkSession,
    input_dir: str,
    model: OnnxModel,
    output_path: str,
    unreadable_path: str,
) -> DataFrame:
    """Overwrite a table with a pretrained model's labels for a directory tree of JPEGs and PNGs.

    The table at ``unreadable_path`` is overwritten with the paths of empty and undecodable files.
    """

    def add_labels(photos: DataFrame) -> DataFrame:
        return with_column_once(photos, "labels", model.detect_decoded("image")).drop(
            "image"
        )

    with scratch_scope(), tune_for_small_files(spark):
        return _write_label_results(
            read_photos(spark, input_dir, add_labels),
            "file_path",
            output_path,
            unreadable_path,
        )


def run_label_backfill(
    posts: DataFrame,
    labels_table: str,
    archive: str | DataFrame,
    labeller: Labeller,
    skipped_path: str,
    cheap_model: bool = False,
) -> DataFrame:
    """Append labels for media posts that have none in ``labels_table`` and return the new rows.

    The table at ``skipped_path`` is overwritten with posts whose image is missing or unreadable.
    All labels for a post are written to one file, so an interrupted append never leaves a post
    partially labelled. With ``cheap_model``, inference may also run on images that are not needed,
    if that avoids shuffling image bytes.
    """
    spark = posts.sparkSession
    create_table(spark, labels_table, LABEL)
    labelled_keys = read_table(spark, labels_table, LABEL).select(*POST_KEY).distinct()
    media_keys = posts.filter(is_media() & has_key()).select(*POST_KEY).distinct()
    unlabelled_keys = materialize(
        media_keys.join(labelled_keys, list(POST_KEY), "anti")
    )

    ids = unlabelled_keys.select("id").distinct()
    add_labels = partial(images.detect_labels, labeller=labeller)
    image_labels = describe_archived(archive, ids, add_labels, cheap_model).withColumn(
        "found", lit(True)
    )
    is_skipped = col("labels").isNull()
    predictions, metrics = materialize_with_metrics(
        lookup_join(unlabelled_keys, image_labels, ["id"], "left"),
        n_skipped=count_if(is_skipped),
    )
    reason = when(col("found"), "unreadable").otherwise("missing")
    skipped_posts = predictions.filter(is_skipped).withColumn("reason", reason)
    replace_table(skipped_posts.select(*SKIPPED_POST.names), skipped_path)
    if metrics["n_skipped"]:
        log.warning(
            "%d posts have no readable image; see %s",
            metrics["n_skipped"],
            skipped_path,
        )

    new_labels = images.explode_labels(predictions, *POST_KEY).select(*LABEL_COLUMNS)
    append_table(new_labels, labels_table)
    return new_labels


def label_agreement(
    files: DataFrame, labels: DataFrame, labeller: Labeller
) -> DataFrame:
    """Return the stored, predicted and overlapping counts per label, with their Jaccard index.

    Only readable archived images with a named label in ``labels`` are included. Matching is
    case-insensitive.
    """
    predictions = images.detect_labels(images.archived_images(files), labeller)
    names = transform("labels", lambda label: lower(label["description"]))
    predicted_names = array_distinct(F.filter(names, lambda name: name != "")).alias(
        "by_model"
    )
    readable = Lookup(predictions.select("id", predicted_names).dropna(), ["id"])
    stored = readable.join(
        normalise_labels(labels).select("id", "label").distinct(), costly=True
    )

    is_match = array_contains("by_model", col("label")).alias("confirmed")
    eligible_images = readable.rows.join(
        normalise_labels(labels).select("id").distinct(), "id"
    )
    predicted = eligible_images.select(explode("by_model").alias("label"))
    n_union = col("n_stored") + col("n_model") - col("n_both")
    return (
        stored.select("label", is_match)
        .unionByName(predicted, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            count("confirmed").alias("n_stored"),
            count_if(col("confirmed").isNull()).alias("n_model"),
            count_if("confirmed").alias("n_both"),
        )
        .withColumn("agreement", col("n_both") / n_union)
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every stored file with the current custom model."""
    files = load(spark, data_dir, "image_files")
    models = load(spark, data_dir, "image_models")
    return run_predict(spark, files, CURRENT_CUSTOM_MODEL, models)


def label_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the labels table from the archive (e.g. after a model change) and return it."""
    output_dir = new_output_path(spark, "relabelling")
    labeller = load_model(spark, data_dir, LABEL_MODEL).detect
    files = load(spark, data_dir, "image_files")
    return run_relabelling(
        spark, files, labeller, f"{output_dir}/labels", f"{output_dir}/unreadable"
    )


def backfill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing labels in a copy of the labels table and return the new rows."""
    output_dir = new_output_path(spark, "label-backfill")
    append_table(load(spark, data_dir, "image_labels"), f"{output_dir}/labels")
    return run_label_backfill(
        load(spark, data_dir, "posts"),
        f"{output_dir}/labels",
        load(spark, data_dir, "image_files"),
        load_model(spark, data_dir, LABEL_MODEL).detect,
        f"{output_dir}/skipped",
        cheap_model=True,
    )


def compare_label_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the label model and the stored labels before relabelling."""
    files = load(spark, data_dir, "image_files")
    labels = load(spark, data_dir, "image_labels")
    return label_agreement(
        files, labels, load_model(spark, data_dir, LABEL_MODEL).detect
    )
