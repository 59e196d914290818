"""Resumable download jobs that persist responses so a restart does not fetch them again."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, crc32, lit, pmod

from postlake.archive import describe_archived, store_images
from postlake.functions.names import archive_key
from postlake.operators import images
from postlake.operators.joins import Lookup
from postlake.operators.parsing import parse_lines
from postlake.operators.posts import has_image
from postlake.operators.ranking import first_per_key, latest_per_key
from postlake.operators.submissions import current_posts
from postlake.schemas import BINARY, INT, LONG, STRING, record
from postlake.sinks.tables import append_table, create_table, read_table
from postlake.sources.datasets import load, load_fetcher
from postlake.sources.fetchers import Fetcher
from postlake.sources.http import HttpFetcher
from postlake.workspace import materialize, new_output_path, scratch_scope

# Downloads are committed in batches of about this many URLs; a crash loses at most one batch.
URLS_PER_COMMIT = 2_000_000
MAX_ATTEMPTS = 3

DOWNLOAD = record(
    url=STRING,
    attempt=INT,
    outcome=STRING,
    http_status=INT,
    error=STRING,
    n_bytes=LONG,
    body_md5=STRING,
    body=BINARY,
)


def _last_attempts(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(
        read_table(spark, table, DOWNLOAD).drop("body"), ["url"], ["attempt"]
    )


def store_downloads(
    requests: DataFrame,
    table: str,
    fetcher: Fetcher,
    max_attempts: int = MAX_ATTEMPTS,
    urls_per_commit: int = URLS_PER_COMMIT,
) -> Lookup:
    """Fetch each distinct ``url`` missing from the downloads table and commit its response.

    Transient failures are retried once per call, up to ``max_attempts`` attempts in total.
    Returns the requests, keyed by ``url`` and latest ``attempt``.
    """
    spark = requests.sparkSession
    create_table(spark, table, DOWNLOAD)
    n_attempts = coalesce("attempt", lit(0))
    needs_fetch = (n_attempts == 0) | (
        images.is_transient_failure() & (n_attempts < max_attempts)
    )
    planned = requests.join(_last_attempts(spark, table), "url", "left").select(
        *requests.columns,
        (n_attempts + needs_fetch.cast("int")).alias("attempt"),
        needs_fetch.alias("is_due"),
    )
    urls = Lookup(planned, ["url", "attempt"], n_due=count_if("is_due"))
    n_batches = math.ceil(urls.totals["n_due"] / urls_per_commit)
    for batch_index in range(n_batches):
        in_batch = col("is_due") & (pmod(crc32("url"), lit(n_batches)) == batch_index)
        with scratch_scope():
            responses = images.fetch(
                urls.rows.filter(in_batch).select(*urls.keys), fetcher
            )
            append_table(
                responses.select("*", *images.body_summary()).select(*DOWNLOAD.names),
                table,
            )
    return urls


def run_downloads(
    posts: DataFrame,
    table: str,
    fetcher: Fetcher,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    urls_per_commit: int = URLS_PER_COMMIT,
) -> DataFrame:
    """Store the outcome and body of each media URL using :func:`store_downloads`.

    Returns every media URL in ``posts`` with ``n_posts`` and its latest outcome, without the body.
    """
    posts_by_url = posts.filter(has_image()).groupBy(col("content").alias("url"))
    requests = posts_by_url.agg(count("*").alias("n_posts"))
    urls = store_downloads(requests, table, fetcher, max_attempts, urls_per_commit)
    outcomes = _last_attempts(posts.sparkSession, table).drop("attempt")
    return urls.rows.select("url", "n_posts").join(outcomes, "url")


def run_archive_update(
    posts: DataFrame,
    archive: str,
    fetcher: Fetcher,
    stored_files: DataFrame | None = None,
) -> DataFrame:
    """Add the missing images of media posts to an archive folder and return each id's outcome.

    An image already in the folder or the ``stored_files`` table is ``present``, and is neither
    fetched nor overwritten. Otherwise it is ``stored`` from the id's lexicographically smallest
    URL that downloads successfully, or marked ``failed`` if none does.
    """
    image_posts = posts.filter(has_image() & col("id").isNotNull())
    image_urls = materialize(
        image_posts.select("id", col("content").alias("url")).distinct()
    )
    ids = image_urls.select("id").distinct()

    archived = describe_archived(archive, ids, images.summarise_bodies, cheap=True)
    if stored_files is not None:
        archived = archived.union(
            describe_archived(stored_files, ids, images.summarise_bodies, cheap=True)
        )
    existing = Lookup(first_per_key(archived, ["id"], ["body_md5"]), ["id"])
    missing = materialize(existing.join(image_urls, "anti"))

    downloads = images.fetch(missing.select("url").distinct(), fetcher).filter(
        images.is_fetched()
    )
    fetched = Lookup(downloads.select("url", "body", *images.body_summary()), ["url"])
    selected_urls = (
        fetched.join(missing, "semi").groupBy("id").agg(F.min("url").alias("url"))
    )
    new_images = fetched.join(materialize(selected_urls))
    store_images(new_images, archive, replace=False)

    outcomes = new_images.drop("body").withColumn("outcome", lit("stored"))
    outcomes = outcomes.unionByName(
        existing.rows.withColumn("outcome", lit("present")), allowMissingColumns=True
    )
    return ids.join(outcomes, "id", "left").select(
        "id",
        archive_key(col("id")).alias("file_path"),
        coalesce("outcome", lit("failed")).alias("outcome"),
        "url",
        "n_bytes",
        "body_md5",
    )


def fetch_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the media URLs of all crawled posts from the recorded responses."""
    posts = current_posts(load(spark, data_dir, "submissions"))
    fetcher = load_fetcher(spark, data_dir)
    return run_downloads(posts, new_output_path(spark, "downloads"), fetcher).drop(
        "error"
    )


def fetch_images_live(
    spark: SparkSession, data_dir: str, fetcher: HttpFetcher | None = None
) -> DataFrame:
    """Download the media URLs in the posts table from their live hosts. Requires network access."""
    posts = load(spark, data_dir, "posts")
    return run_downloads(
        posts, new_output_path(spark, "downloads"), fetcher or HttpFetcher()
    )


def archive_new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive images referenced by pending post files that are missing from the image store."""
    return run_archive_update(
        parse_lines(load(spark, data_dir, "post_lines")),
        new_output_path(spark, "archive"),
        load_fetcher(spark, data_dir),
        stored_files=load(spark, data_dir, "image_files"),
    )
