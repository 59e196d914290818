"""Data quality audits of the stored tables, the image store and the two ingestion routes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    md5,
    sha2,
    unhex,
    when,
)

from postlake.archive import read_image_files
from postlake.functions import names
from postlake.functions.pictures import is_readable, picture_size
from postlake.functions.posts import post_json
from postlake.operators.columns import with_column_once
from postlake.operators.images import archived_images, body_summary
from postlake.operators.joins import lookup_join
from postlake.operators.parsing import parse_lines, valid_messages
from postlake.operators.posts import has_key, is_dated, is_media, storage_keys
from postlake.schemas import POST_KEY, POST_TYPES
from postlake.sources.datasets import load
from postlake.workspace import materialize


def _is_false_or_null(condition: Column) -> Column:
    """Return whether a condition is false or null."""
    return ~condition.eqNullSafe(True)


def count_post_quality_issues(posts: DataFrame) -> DataFrame:
    """Count duplicate rows and rows with an invalid id, type, URL, date or count per community.

    Rows are compared by SHA-256 hash, so duplicate detection does not shuffle their text.
    """
    expected_id = md5(concat("title", col("date_iso").cast("string"), lit(".0")))
    checks = {
        "n_no_id": col("id").isNull(),
        "n_id_mismatch": col("id") != expected_id,
        "n_odd_type": _is_false_or_null(col("type").isin(*POST_TYPES)),
        "n_media_without_url": is_media() & _is_false_or_null(col("content") != ""),
        "n_undated": _is_false_or_null(is_dated()),
        "n_bad_counts": _is_false_or_null(
            (col("upvotes") >= 0) & (col("num_comments") >= 0)
        ),
    }
    n_copies = col("n_copies")
    return (
        posts.withColumns({"fingerprint": unhex(sha2(post_json(), 256)), **checks})
        .groupBy("subreddit", "fingerprint", *checks)
        .agg(count("*").alias("n_copies"))
        .groupBy("subreddit")
        .agg(
            F.sum(n_copies).alias("n_rows"),
            F.sum(n_copies - 1).alias("n_repeats"),
            *(
                F.sum(when(col(check), n_copies).otherwise(0)).alias(check)
                for check in checks
            ),
        )
    )


def find_id_collisions(posts: DataFrame) -> DataFrame:
    """Summarize each id that is shared by more than one submission.

    A cheap first pass finds the few colliding ids, so distinct counts run only on their rows.
    """
    image_url = when(is_media() & (col("content") != ""), col("content")).alias(
        "image_url"
    )
    post_links = posts.dropna(subset=["id", "link"]).select(
        "id", "link", "subreddit", image_url
    )
    link_bounds = post_links.groupBy("id").agg(
        F.min("link").alias("first_link"), F.max("link").alias("last")
    )
    colliding_ids = link_bounds.filter(col("first_link") != col("last")).drop("last")
    return (
        lookup_join(post_links, colliding_ids, ["id"])
        .groupBy("id", "first_link")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("link").alias("n_links"),
            count_distinct("subreddit").alias("n_communities"),
            count_distinct("image_url").alias("n_image_urls"),
        )
        .select(
            "id", "n_rows", "n_links", "n_communities", "n_image_urls", "first_link"
        )
        .withColumn("archive_clash", col("n_image_urls") >= 2)
    )


def count_storage_key_collisions(posts: DataFrame) -> DataFrame:
    """Return each distinct media post's storage keys and how many posts share its training key."""
    media = posts.filter(is_media()).select(*POST_KEY, "title").dropna().distinct()
    keys = storage_keys(materialize(media))
    counts = keys.groupBy("training_key").agg(count("*").alias("n_sharing"))
    joined = lookup_join(
        keys, counts.filter(col("n_sharing") > 1), ["training_key"], "left"
    )
    return joined.select(
        *keys.columns, coalesce("n_sharing", lit(1)).alias("n_sharing")
    )


def compute_archive_status(
    posts: DataFrame, files: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the image processing status of each id across posts, archived files and labels.

    The three inputs are unioned and aggregated once to avoid two outer joins.
    """
    archived = archived_images(files).select(
        "id",
        length("body").cast("long").alias("n_bytes"),
        is_readable(col("body")).alias("readable"),
    )
    media = posts.filter(is_media()).select("id", lit(True).alias("is_post"))
    state = (
        when(count("is_post") == 0, "orphan")
        .when(count("readable") == 0, "missing")
        .when(~bool_or("readable"), "unreadable")
        .when(count("is_label") == 0, "unlabelled")
        .otherwise("complete")
    )
    return (
        archived.unionByName(media, allowMissingColumns=True)
        .unionByName(
            labels.select("id", lit(True).alias("is_label")), allowMissingColumns=True
        )
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            count("is_post").alias("n_post_rows"),
            count("is_label").alias("n_label_rows"),
            F.max("n_bytes").alias("n_bytes"),
            state.alias("state"),
        )
    )


def build_file_inventory(
    spark: SparkSession, image_files: str | DataFrame
) -> DataFrame:
    """List the size, checksum and image dimensions of every file in a directory tree or table."""
    files = read_image_files(spark, image_files)
    return with_column_once(files, "size", picture_size(col("body"))).select(
        "file_path",
        names.parent_folder(col("file_path")).alias("folder"),
        *body_summary(),
        col("size").isNotNull().alias("readable"),
        "size.width",
        "size.height",
    )


def compute_host_health(responses: DataFrame) -> DataFrame:
    """Count timeouts, HTTP errors, image responses and non-image responses per host."""
    status = col("http_status")
    is_image = col("is_image")
    return (
        with_column_once(
            responses, "is_image", (status == 200) & is_readable(col("body"))
        )
        .groupBy(names.url_host(col("url")).alias("host"))
        .agg(
            count("*").alias("n_urls"),
            count_if(status.isNull()).alias("n_timeouts"),
            count_if(status != 200).alias("n_http_errors"),
            count_if(is_image).alias("n_images"),
            count_if((status == 200) & ~is_image).alias("n_not_images"),
            F.sum(when(is_image, length("body")).otherwise(0)).alias("image_bytes"),
        )
        .withColumn("image_share", col("n_images") / col("n_urls"))
    )


def reconcile_routes(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile posts written to files with those published to the topic, by post key."""
    file_upvotes = col("file_upvotes")
    topic_upvotes = col("topic_upvotes")
    file_posts = parse_lines(lines).select(
        *POST_KEY, coalesce("upvotes", lit(0)).alias("file_upvotes")
    )
    topic_posts = (
        valid_messages(messages)
        .select("message_id", *POST_KEY, col("upvotes").alias("topic_upvotes"))
        .distinct()
    )
    state = (
        when(topic_upvotes.isNull(), "files_only")
        .when(file_upvotes.isNull(), "topic_only")
        .when(file_upvotes == topic_upvotes, "match")
        .otherwise("differs")
    )
    return (
        file_posts.unionByName(topic_posts, allowMissingColumns=True)
        .filter(has_key())
        .groupBy(*POST_KEY)
        .agg(
            count(file_upvotes).alias("n_lines"),
            count(topic_upvotes).alias("n_messages"),
            F.max(file_upvotes).alias("file_upvotes"),
            F.max(topic_upvotes).alias("topic_upvotes"),
        )
        .withColumn("state", state)
    )


def audit_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in previously loaded posts, by community."""
    return count_post_quality_issues(load(spark, data_dir, "posts"))


def post_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id collisions, which cause misattributed labels and overwritten images."""
    return find_id_collisions(load(spark, data_dir, "posts"))


def image_storage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each media post's image storage keys and collisions between title-based keys."""
    return count_storage_key_collisions(load(spark, data_dir, "posts"))


def audit_image_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images and labels that are missing or orphaned after interrupted or failed loads."""
    tables = (
        load(spark, data_dir, name) for name in ("posts", "image_files", "image_labels")
    )
    return compute_archive_status(*tables)


def scan_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inventory of the files in the image store."""
    return build_file_inventory(spark, load(spark, data_dir, "image_files"))


def media_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reliability metrics for each image host."""
    return compute_host_health(load(spark, data_dir, "url_responses"))


def reconcile_files_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posts that are missing from the files or the topic, or have mismatched upvotes."""
    lines = load(spark, data_dir, "post_lines")
    return reconcile_routes(lines, load(spark, data_dir, "topic_messages"))
