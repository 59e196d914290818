"""Enrichment jobs that load post files, then fetch, archive and label their images."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, get, lit, when

from postlake import filesystem
from postlake.archive import list_archive, store_images
from postlake.filesystem import ManagedFolder
from postlake.models.interface import Labeller
from postlake.operators import images
from postlake.operators.columns import union_outputs
from postlake.operators.joins import Lookup, lookup_join
from postlake.operators.posts import filter_with_image, is_media, unwrap_posts
from postlake.operators.submissions import DEFAULT_LIMIT
from postlake.plans.downloads import DOWNLOAD, store_downloads
from postlake.plans.harvest import run_harvest
from postlake.plans.post_files import accepted_posts, unpack_post_files
from postlake.schemas import LABEL, LABEL_COLUMNS, POST
from postlake.session import tune_for_small_files, get_shuffle_partitions
from postlake.sinks.post_files import append_json_lines
from postlake.sinks.tables import append_table, create_unique_database, read_table
from postlake.sources.datasets import LABEL_MODEL, load, load_fetcher, load_model
from postlake.sources.fetchers import Fetcher
from postlake.sources.post_files import read_json_lines
from postlake.sources.text_files import read_lines
from postlake.workspace import (
    materialize,
    new_output_path,
    get_or_create_run_token,
    scratch_scope,
    get_shared_root,
    write_once,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichReport:
    """Results of an enrichment run, as written to its report ``folder``.

    ``refused_files`` has one row per rejected file. ``urls`` has the ``outcome``,
    ``http_status``, ``error`` and ``labels`` of each media URL.
    """

    folder: str
    refused_files: DataFrame
    urls: DataFrame


def download_and_archive(
    media: DataFrame, fetcher: Fetcher, archive: str, table: str | None = None
) -> DataFrame:
    """Download each ``url`` once, archive it for each ``id`` that uses it; return the downloads.

    Responses are committed to ``table`` incrementally, so later runs do not refetch stored URLs.
    The default table is a fixed path per archive in the shared folder. Most URLs belong to one
    post, whose id is carried with the request. Only reposted URLs are joined back to their posts.
    """
    spark = media.sparkSession
    archive_hash = hashlib.sha256(
        filesystem.qualify(spark, archive).encode()
    ).hexdigest()[:32]
    table = table or f"{get_shared_root(spark)}/downloads-{archive_hash}"
    requests = media.groupBy("url").agg(
        when(F.min("id") == F.max("id"), F.min("id")).alias("only_id")
    )
    request_lookup = store_downloads(requests, table, fetcher)
    downloads = request_lookup.join(read_table(spark, table, DOWNLOAD)).select(
        *requests.columns, "outcome", "http_status", "error", "body"
    )
    # Read bodies directly from the table; materialize only if the join requires a shuffle.
    downloads = downloads if request_lookup.fits_broadcast else materialize(downloads)
    fetched = downloads.filter(images.is_fetched())
    is_reposted = col("only_id").isNull()
    # Repartition explicitly: each small row may become a file, so tasks must not be sized by bytes.
    url_id_pairs = media.select("url", "id").distinct()
    url_id_pairs = url_id_pairs.repartition(get_shuffle_partitions(spark), "id", "url")
    reposts = lookup_join(
        url_id_pairs, fetched.filter(is_reposted).select("url", "body"), ["url"]
    )
    bodies = reposts.select("id", "body")
    bodies = bodies.union(fetched.filter(~is_reposted).select("only_id", "body"))
    store_images(bodies, archive)
    return downloads.drop("only_id")


def run_enrich(
    spark: SparkSession,
    source: str,
    posts_output: str,
    labels_output: str,
    archive: str,
    *,
    fetcher: Fetcher,
    labeller: Labeller,
    to_tables: bool = False,
    downloads_table: str | None = None,
    reports: str | None = None,
    token: str | None = None,
    strict: bool = False,
) -> EnrichReport:
    """Load the JSON-lines files at ``source`` and label the images of their media posts.

    Posts and labels are appended to JSON-lines folders or, with ``to_tables``, to tables. A file
    with a malformed line is rejected entirely; a post whose download fails is loaded without
    labels. Both failures are recorded in a new subfolder of ``reports``, and with ``strict`` either
    one raises before anything is appended. Appends are idempotent across runs that share a
    ``token``, and URLs stored in ``downloads_table`` are not refetched, so an interrupted run is
    safe to retry.
    """
    if not isinstance(to_tables, bool):
        raise TypeError(f"to_tables must be True or False, not {to_tables!r}")
    folder = ManagedFolder(
        spark, reports or get_shared_root(spark), "enrich-report"
    ).path
    append = append_table if to_tables else append_json_lines

    with scratch_scope():
        with tune_for_small_files(spark):
            accepted, rejected = accepted_posts(
                read_lines(spark, source), f"{folder}/refused_files"
            )
        image_posts = filter_with_image(accepted).filter(col("id").isNotNull())
        media = image_posts.select("id", "subreddit", col("image").alias("url"))
        downloads = download_and_archive(media, fetcher, archive, downloads_table)
        label_results = images.detect_labels(downloads, labeller)
        urls = Lookup(
            label_results,
            ["url"],
            f"{folder}/urls",
            n_failed=count_if(~images.is_fetched()),
        )

        if (n_failed := urls.totals["n_failed"]) or rejected.n_rows:
            message = f"{rejected.n_rows} files refused and {n_failed} URLs failed; see {folder}"
            if strict:
                raise RuntimeError(message)
            log.warning(message)

        append(unwrap_posts(accepted), posts_output, token)
        labels = images.explode_labels(urls.join(media), "id", "subreddit")
        append(labels.select(*LABEL_COLUMNS), labels_output, token)
    return EnrichReport(folder, rejected.rows, urls.rows)


def run_batch_route(
    spark: SparkSession,
    source: str | DataFrame,
    run_folder: str,
    posts_table: str,
    labels_table: str,
    archive: str,
    *,
    fetcher: Fetcher,
    labeller: Labeller,
    limit: int = DEFAULT_LIMIT,
) -> EnrichReport:
    """Harvest submissions to files in ``run_folder``, then enrich those files into tables.

    Rerunning with the same folder reuses a completed harvest and does not append any row twice.
    """
    post_files = write_once(
        spark,
        f"{run_folder}/harvest",
        lambda path: run_harvest(spark, source, path, limit=limit),
    )
    return run_enrich(
        spark,
        post_files,
        posts_table,
        labels_table,
        archive,
        fetcher=fetcher,
        labeller=labeller,
        to_tables=True,
        reports=run_folder,
        token=get_or_create_run_token(spark, run_folder),
    )


def _enrich_dataset(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    posts_output: str,
    labels_output: str,
    to_tables: bool,
) -> None:
    """Unpack the files in ``post_lines`` into ``folder`` and enrich them."""
    unpack_post_files(load(spark, data_dir, "post_lines"), f"{folder}/input")
    run_enrich(
        spark,
        f"{folder}/input",
        posts_output,
        labels_output,
        f"{folder}/archive",
        fetcher=load_fetcher(spark, data_dir),
        labeller=load_model(spark, data_dir, LABEL_MODEL).detect,
        to_tables=to_tables,
        reports=folder,
    )


def enrich_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich pending post files into new tables and return the union of posts and labels."""
    folder = new_output_path(spark, "enrich")
    database = create_unique_database(spark, f"{folder}/tables")
    posts = f"{database}.posts"
    labels = f"{database}.labels"
    _enrich_dataset(spark, data_dir, folder, posts, labels, to_tables=True)
    return union_outputs(
        post=read_table(spark, posts, POST), label=read_table(spark, labels, LABEL)
    )


def enrich_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich pending post files into folders and return the union of posts, labels and images."""
    folder = new_output_path(spark, "enrich")
    posts = f"{folder}/posts"
    labels = f"{folder}/labels"
    _enrich_dataset(spark, data_dir, folder, posts, labels, to_tables=False)
    return union_outputs(
        post=read_json_lines(spark, posts),
        label=read_json_lines(spark, labels, LABEL),
        image=list_archive(spark, f"{folder}/archive").select("id"),
    )


def harvest_then_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline end to end and return the image status of each loaded post."""
    folder = new_output_path(spark, "batch-route")
    report = run_batch_route(
        spark,
        load(spark, data_dir, "submissions"),
        folder,
        f"{folder}/posts",
        f"{folder}/labels",
        f"{folder}/archive",
        fetcher=load_fetcher(spark, data_dir),
        labeller=load_model(spark, data_dir, LABEL_MODEL).detect,
    )
    labels = col("labels")
    state = when(~images.is_fetched(), "failed").when(labels.isNull(), "unreadable")
    top_label = coalesce(get(labels, 0)["description"], lit(""))
    results = report.urls.select(
        "url",
        state.otherwise("scored").alias("image_state"),
        array_size(labels).alias("n_labels"),
        when(array_size(labels) > 0, top_label).alias("top_label"),
    )
    posts = read_table(spark, f"{folder}/posts", POST).select(
        "link", "id", "subreddit", "type", when(is_media(), col("content")).alias("url")
    )
    enriched = lookup_join(posts, results, ["url"], "left").drop("url")
    return enriched.fillna({"image_state": "none", "n_labels": 0})
