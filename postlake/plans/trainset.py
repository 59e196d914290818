"""Training set jobs: collect images, validate and prefill manifests, and evaluate models."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    row_number,
    struct,
    substring_index,
    try_divide,
    when,
)

from postlake.functions import names
from postlake.models.interface import Classifier
from postlake.operators import images, manifests
from postlake.operators.joins import Lookup, lookup_join
from postlake.operators.posts import has_image
from postlake.operators.ranking import first_per_key
from postlake.operators.submissions import DEFAULT_LIMIT, Communities, top_posts
from postlake.sinks.objects import append_line_files, write_line_files, write_objects
from postlake.sinks.tables import append_table
from postlake.sources import datasets
from postlake.sources.datasets import load, load_fetcher, load_model
from postlake.sources.fetchers import Fetcher
from postlake.sources.objects import read_objects
from postlake.sources.submissions import read_submissions
from postlake.sources.text_files import read_lines
from postlake.workspace import materialize, new_output_path, scratch_scope

log = logging.getLogger(__name__)

MANIFEST_SUFFIX = ".csv"


def run_trainset(
    spark: SparkSession,
    source: str | DataFrame,
    communities: Communities,
    image_folder: str,
    manifest_folder: str,
    failures_table: str,
    *,
    fetcher: Fetcher,
    limit: int = DEFAULT_LIMIT,
    uri_root: str = names.TRAINING_URI_ROOT,
) -> None:
    """Download images from the given communities' top posts and write manifests for labelling.

    Images are written to ``<community>/<id>_<safe title>`` under ``image_folder``, which manifests
    reference as ``uri_root``. Lines are appended to ``<community>.csv`` only after all images are
    stored, so no line points to a missing file. Failed downloads are appended to
    ``failures_table``.
    """
    community = col("community")
    name = names.training_name(col("id"), col("title"))
    file_path = concat(names.escape_segment(community), lit("/"), name).alias(
        "file_path"
    )
    with scratch_scope():
        posts = top_posts(read_submissions(spark, source), limit, communities).filter(
            has_image()
        )
        candidates = materialize(
            posts.select(community, "link", col("content").alias("url"), file_path)
        )
        attempts = images.fetch(candidates.select("url").distinct(), fetcher)
        downloads = Lookup(attempts, ["url"], n_failed=count_if(~images.is_fetched()))
        append_table(
            downloads.rows.filter(~images.is_fetched()).drop("body"), failures_table
        )

        fetched = (
            downloads.join(candidates)
            .filter(images.is_fetched())
            .select(*candidates.columns)
        )
        write_objects(
            downloads.join(first_per_key(fetched, ["file_path"], ["link"])),
            image_folder,
        )
        # The top-N limit bounds each community, so it fits in a single window partition.
        lines = fetched.select(
            concat(community, lit(MANIFEST_SUFFIX)).alias("file_name"),
            row_number()
            .over(Window.partitionBy(community).orderBy("link"))
            .alias("line_no"),
            manifests.unlabelled_line(names.training_uri(col("file_path"), uri_root)),
        )
        append_line_files(lines, manifest_folder)
    if downloads.totals["n_failed"]:
        log.warning(
            "could not fetch %d URLs; see %s",
            downloads.totals["n_failed"],
            failures_table,
        )


def run_prefill(
    lines: DataFrame,
    files: DataFrame,
    classifier: Classifier,
    output_folder: str,
    cheap_model: bool = False,
) -> DataFrame:
    """Write manifest copies with empty labels filled by model predictions, and return the lines.

    Lines with a label, a conflict or no readable image are unchanged. With ``cheap_model``, the
    classifier may also run on unneeded images if that avoids shuffling image bytes.
    """
    parsed = manifests.parse_manifest_lines(lines)
    classify = partial(images.classify_images, classifier=classifier)
    predictions = images.join_and_describe_files(
        files,
        manifests.get_unlabelled_paths(parsed),
        "file_path",
        classify,
        cheap_model,
    ).select("file_path", col("label").alias("guess"), "score")
    is_prefilled = col("label").isNull() & col("guess").isNotNull()
    uri = substring_index("line_text", manifests.SEPARATOR, 1)
    prefilled_line = concat(uri, lit(manifests.SEPARATOR), "guess")
    result = materialize(
        lookup_join(parsed, predictions, ["file_path"], "left").select(
            "file_name",
            "line_no",
            when(is_prefilled, prefilled_line)
            .otherwise(col("line_text"))
            .alias("line_text"),
            is_prefilled.alias("prefilled"),
            when(is_prefilled, col("score")).alias("score"),
        )
    )
    write_line_files(result, output_folder)
    return result


def compare_models(
    lines: DataFrame,
    files: DataFrame,
    classifiers: Mapping[str, Classifier],
    cheap_models: bool = False,
) -> DataFrame:
    """Return each model's per-label precision and recall against the consensus labels."""
    predictions = [
        struct(lit(name).alias("model_name"), classifier(col("body")).alias("answer"))
        for name, classifier in classifiers.items()
    ]

    def classify(df: DataFrame) -> DataFrame:
        return df.withColumn("answers", array(*predictions)).drop("body")

    ground_truth = manifests.get_consensus_labels(lines)
    actual = col("given")
    predicted = coalesce("answer.label", lit(""))
    label = col("label")
    return (
        images.join_and_describe_files(
            files, ground_truth, "file_path", classify, cheap_models
        )
        .select(label.alias("given"), inline("answers"))
        .filter(col("answer").isNotNull())
        .withColumn("label", explode(array_distinct(array(actual, predicted))))
        .groupBy("model_name", "label")
        .agg(
            count_if(label == actual).alias("n_true"),
            count_if(label == predicted).alias("n_predicted"),
            count_if(actual == predicted).alias("n_correct"),
        )
        .withColumn("label_precision", try_divide("n_correct", "n_predicted"))
        .withColumn("label_recall", try_divide("n_correct", "n_true"))
    )


def trainset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect images from ``crawl_images`` communities; return manifest lines and file metadata."""
    folder = new_output_path(spark, "trainset")
    image_folder = f"{folder}/training"
    manifest_folder = f"{folder}/manifests"
    run_trainset(
        spark,
        load(spark, data_dir, "submissions"),
        load(spark, data_dir, "communities").filter("crawl_images"),
        image_folder,
        manifest_folder,
        f"{folder}/failures",
        fetcher=load_fetcher(spark, data_dir),
    )
    stem = left("file_name", length("file_name") - len(MANIFEST_SUFFIX))
    path = regexp_extract("line_text", rf"(?s)^{names.TRAINING_URI_ROOT}(.*)\|", 1)
    lines = read_lines(spark, manifest_folder).select(
        names.unescape(stem).alias("community"), "line_text", path.alias("file_path")
    )
    files = read_objects(lines.select("file_path").distinct(), image_folder)
    summaries = files.select("file_path", *images.body_summary())
    return lookup_join(lines, summaries, ["file_path"], "left").drop("file_path")


def validate_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the hand-labelled manifests against the image store."""
    lines = load(spark, data_dir, "manifest_lines")
    files = load(spark, data_dir, "image_files")
    return manifests.classify_manifest_lines(lines, files)


def prefill_manifest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill empty manifest labels with the current custom model's predictions."""
    lines = load(spark, data_dir, "manifest_lines")
    files = load(spark, data_dir, "image_files")
    model = load_model(spark, data_dir, datasets.CURRENT_CUSTOM_MODEL)
    output_folder = new_output_path(spark, "manifests")
    return run_prefill(lines, files, model.classify, output_folder, cheap_model=True)


def evaluate_custom_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all versions of the custom model on the hand-labelled images."""
    lines = load(spark, data_dir, "manifest_lines")
    files = load(spark, data_dir, "image_files")
    models = {
        name: load_model(spark, data_dir, name).classify
        for name in datasets.CUSTOM_MODELS
    }
    return compare_models(lines, files, models, cheap_models=True)
