"""Maintenance job that updates a posts table from all of its sources, keeping one row per post."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.posts import has_key, merge_duplicates
from postlake.plans.harvest import run_incremental_harvest
from postlake.plans.post_table import run_merge
from postlake.schemas import POST, POST_COLUMNS
from postlake.sinks.tables import append_table, read_table
from postlake.sinks.versioned import replace_table
from postlake.sources.datasets import load, load_stream
from postlake.sources.topics import stream_payloads
from postlake.streaming.ingest import start_ingest_with_dead_letters
from postlake.workspace import (
    new_output_path,
    get_or_create_run_token,
    scratch_scope,
    write_once,
)


def run_maintenance(
    spark: SparkSession,
    table: str,
    topic: str | DataFrame,
    submissions: str | DataFrame,
    lines: DataFrame,
    run_folder: str,
    checkpoint: str | None = None,
) -> DataFrame:
    """Ingest a topic, deduplicate, add newly harvested posts, merge post files and return the table.

    The side tables ``dropped``, ``keyless`` and ``quarantine`` are written under ``run_folder``.
    Rerunning with the same folder resumes from the first unfinished job. Each message is read only
    once across runs that share a ``checkpoint``.
    """

    def ingest() -> None:
        start_ingest_with_dead_letters(
            stream_payloads(spark, topic),
            table,
            f"{run_folder}/dropped",
            checkpoint or run_folder,
            until_drained=True,
        ).awaitTermination()

    def compact() -> None:
        posts = read_table(spark, table, POST)
        append_table(
            posts.filter(~has_key()),
            f"{run_folder}/keyless",
            get_or_create_run_token(spark, run_folder),
        )
        replace_table(merge_duplicates(posts).select(*POST_COLUMNS), table)

    def harvest() -> None:
        run_incremental_harvest(spark, submissions, table, return_added=False)

    def merge() -> None:
        run_merge(lines, table, f"{run_folder}/quarantine")

    for job in (ingest, compact, harvest, merge):
        with scratch_scope():
            write_once(
                spark, f"{run_folder}/done/{job.__name__}", lambda _, job=job: job()
            )
    return read_table(spark, table, POST)


def maintain_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a copy of the posts table from the topic, the crawl dumps and the post files."""
    folder = new_output_path(spark, "maintenance")
    append_table(load(spark, data_dir, "posts"), f"{folder}/posts")
    return run_maintenance(
        spark,
        f"{folder}/posts",
        load_stream(spark, data_dir, "topic_messages"),
        load(spark, data_dir, "submissions"),
        load(spark, data_dir, "post_lines"),
        folder,
    )
