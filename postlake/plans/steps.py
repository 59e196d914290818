"""Individual batch job steps, each run in isolation on a full table of a dataset.

Use them to inspect what a step reads, filters or writes when debugging an unexpected result.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat, count_if, get, lit, substr

from postlake.archive import list_archive
from postlake.functions import names
from postlake.functions import posts as fields
from postlake.operators import images, posts, submissions
from postlake.operators.columns import union_outputs
from postlake.operators.joins import lookup_join
from postlake.operators.manifests import unlabelled_line
from postlake.operators.parsing import (
    MALFORMED,
    WELL_FORMED,
    parse_lines,
    well_formed_lines,
)
from postlake.operators.ranking import with_row_number
from postlake.plans.enrich import download_and_archive
from postlake.plans.post_files import unpack_post_files
from postlake.plans.trainset import MANIFEST_SUFFIX
from postlake.schemas import LABEL, POST_COLUMNS
from postlake.sinks import post_files, tables, topics
from postlake.sinks.objects import append_line_files
from postlake.sources.datasets import LABEL_MODEL, load, load_fetcher, load_model
from postlake.sources.post_files import read_json_lines
from postlake.sources.submissions import read_submissions
from postlake.sources.text_files import read_lines, read_numbered_lines
from postlake.workspace import materialize, materialize_with_metrics, new_output_path

log = logging.getLogger(__name__)


def scan_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read submission snapshots for the configured communities, summarising nested fields."""
    snapshots = read_submissions(spark, f"{data_dir}/submissions.parquet").withColumns(
        {
            "community": names.community_name(col("subreddit_name_prefixed")),
            "author": col("author.name"),
            "n_preview_images": array_size("preview.images"),
        }
    )
    communities = load(spark, data_dir, "communities").select("community")
    return lookup_join(snapshots.drop("preview"), communities, ["community"], "semi")


def scan_posts_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the pending post files and read all well-formed lines, regardless of post type."""
    folder = new_output_path(spark, "post-files")
    unpack_post_files(load(spark, data_dir, "post_lines"), folder)
    file_name = names.unescape(col("file_name")).alias("file_name")
    state = col("line_state")
    parsed = parse_lines(read_lines(spark, folder)).drop("line_text")
    parsed, counts = materialize_with_metrics(
        parsed, n_malformed=count_if(state == MALFORMED)
    )
    if counts["n_malformed"]:
        log.warning(
            "skipped %d malformed lines; see validate_post_files", counts["n_malformed"]
        )
    return parsed.filter(state == WELL_FORMED).select(file_name, *POST_COLUMNS)


def top_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top submissions, including pinned and unusable ones."""
    ranked = submissions.top_submissions(load(spark, data_dir, "submissions"))
    return ranked.select("community", "list_rank", "permalink", "ups", "drop_reason")


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.classify(load(spark, data_dir, "submissions"))


def drop_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that are not pinned."""
    unpinned = submissions.drop_pinned(_classified(spark, data_dir))
    return unpinned.select("permalink", "fetched_at", "type", "drop_reason")


def drop_unusable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that can be converted to posts."""
    usable = submissions.drop_unusable(_classified(spark, data_dir))
    return usable.select("permalink", "fetched_at", "type")


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each usable snapshot onto the post schema."""
    usable = submissions.drop_unusable(_classified(spark, data_dir))
    return submissions.project_posts(usable, "fetched_at")


def union_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest communities with and without ``crawl_images`` separately and union the results."""
    snapshots = load(spark, data_dir, "submissions")
    config = load(spark, data_dir, "communities")
    groups = (config.filter("crawl_images"), config.filter("NOT crawl_images"))
    harvests = (submissions.top_posts(snapshots, communities=group) for group in groups)
    return posts.union_posts(*harvests)


def post_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's post id and the formatted creation time used to derive it."""
    return load(spark, data_dir, "submissions").select(
        "permalink",
        fields.created_text(col("created")).alias("created_text"),
        fields.post_id(col("title"), col("created")).alias("id"),
    )


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's creation time, both raw and truncated to epoch seconds."""
    date_iso = fields.epoch_seconds(col("created")).alias("date_iso")
    return load(spark, data_dir, "submissions").select("permalink", "created", date_iso)


def preview_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL of each snapshot's first preview image."""
    url = fields.preview_url(col("preview")).alias("preview_url")
    return load(spark, data_dir, "submissions").select("permalink", url)


def is_image_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each snapshot's URL is treated as an image URL."""
    is_image = fields.is_image_url(col("url")).alias("is_image")
    return load(spark, data_dir, "submissions").select("permalink", "url", is_image)


def route_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that a batch load would keep, with their image URLs."""
    return posts.route_posts(load(spark, data_dir, "posts"))


def filter_with_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routed posts that have an image to fetch."""
    return posts.filter_with_image(route_posts(spark, data_dir)).select(
        "id", "subreddit", "image"
    )


def unwrap_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routed posts in the output schema of a batch load."""
    return posts.unwrap_posts(route_posts(spark, data_dir))


def filter_media_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all media posts, including those without a URL."""
    return posts.filter_media_posts(load(spark, data_dir, "posts"))


def safe_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise each post's title for use in a file name."""
    safe_title = names.safe_filename(col("title")).alias("safe_title")
    return load(spark, data_dir, "posts").select("id", "title", safe_title)


def image_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage keys for each media post row."""
    return posts.storage_keys(filter_media_posts(spark, data_dir))


def posts_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each post to the JSON payload used in files and messages."""
    return load(spark, data_dir, "posts").select(
        "id", fields.post_json().alias("payload")
    )


def write_community_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts table as JSON Lines partitioned by community and read it back."""
    folder = new_output_path(spark, "post-files")
    # Unlike repartition, the rebalance hint lets Spark split a skewed community across tasks.
    df = submissions.with_community(load(spark, data_dir, "posts")).hint(
        "rebalance", "community"
    )
    post_files.append_community_json_lines(df, folder)
    return submissions.with_community(read_json_lines(spark, folder))


def write_results_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts and labels tables as JSON Lines, then read them back and union them."""
    folder = new_output_path(spark, "results")
    post_files.append_json_lines(load(spark, data_dir, "posts"), f"{folder}/posts")
    post_files.append_json_lines(
        load(spark, data_dir, "image_labels"), f"{folder}/labels"
    )
    return union_outputs(
        post=read_json_lines(spark, f"{folder}/posts"),
        label=read_json_lines(spark, f"{folder}/labels", LABEL),
    )


def _copy_to_catalog(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = load(spark, data_dir, name)
    table = f"{tables.create_unique_database(spark, new_output_path(spark, 'tables'))}.{name}"
    tables.append_table(df, table)
    return tables.read_table(spark, table, df.schema)


def append_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the posts to a new catalog table and read it back."""
    return _copy_to_catalog(spark, data_dir, "posts")


def append_labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the labels to a new catalog table and read it back."""
    return _copy_to_catalog(spark, data_dir, "image_labels")


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the posts table to a new topic and read back the published posts."""
    topic = new_output_path(spark, "topic")
    topics.publish_posts(load(spark, data_dir, "posts"), topic)
    return read_json_lines(spark, topic)


def archive_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive images from the pending post files in a new folder and return their keys."""
    archive = new_output_path(spark, "archive")
    image_posts = well_formed_lines(load(spark, data_dir, "post_lines")).filter(
        posts.has_image()
    )
    media = materialize(image_posts.select("id", col("content").alias("url")).dropna())
    download_and_archive(media, load_fetcher(spark, data_dir), archive)
    return list_archive(spark, archive).select(
        names.archive_key(col("id")).alias("file_path")
    )


def write_training_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an unlabelled manifest for each training image folder and return the lines."""
    folder = new_output_path(spark, "manifests")
    path = col("file_path")
    key = substr(path, lit(len(names.TRAINING_FOLDER) + 1))
    files = load(spark, data_dir, "image_files").filter(
        path.startswith(names.TRAINING_FOLDER)
    )
    lines = files.select(
        concat(names.parent_folder(key), lit(MANIFEST_SUFFIX)).alias("file_name"),
        unlabelled_line(names.training_uri(key)),
    )
    append_line_files(
        with_row_number(lines, ["file_name"], ["line_text"], "line_no"), folder
    )
    written_lines = read_numbered_lines(spark, folder)
    return written_lines.withColumn("file_name", names.unescape(col("file_name")))


def _labelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    labeller = load_model(spark, data_dir, LABEL_MODEL).detect
    return images.detect_labels(load(spark, data_dir, "image_files"), labeller)


def detect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored file's detected label count and top label, or nulls if unreadable."""
    top_label = get("labels", 0)
    return _labelled_files(spark, data_dir).select(
        "file_path",
        array_size("labels").alias("n_labels"),
        top_label["description"].alias("top_description"),
        top_label["score"].alias("top_score"),
    )


def explode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per detected label for each stored file."""
    return images.explode_labels(_labelled_files(spark, data_dir), "file_path")
