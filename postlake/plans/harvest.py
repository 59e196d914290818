"""Ingest each community's top submissions into post files and topic messages."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    json_object_keys,
    lit,
    posexplode_outer,
    size,
)

from postlake.functions.calendar import to_epoch_seconds, utc_date
from postlake.operators import submissions as ops
from postlake.operators.joins import anti_join
from postlake.operators.ranking import first_per_key
from postlake.operators.submissions import DEFAULT_LIMIT, Communities
from postlake.schemas import (
    DATE,
    INT,
    POST,
    POST_COLUMNS,
    POST_KEY,
    concat_schemas,
    record,
)
from postlake.sinks.daily import DailyTable
from postlake.sinks.post_files import (
    append_community_json_lines,
    write_delimited,
    write_json_arrays,
)
from postlake.sinks.tables import append_table, create_table, read_table
from postlake.sinks.topics import publish_posts
from postlake.sources.datasets import load
from postlake.sources.post_files import read_json_arrays, read_json_lines
from postlake.sources.submissions import read_submissions
from postlake.workspace import materialize, new_output_path, scratch_scope

DAILY_LIST = concat_schemas(record(run_date=DATE, list_rank=INT), POST)


def run_harvest(
    spark: SparkSession,
    source: str | DataFrame,
    output_path: str,
    *,
    limit: int = DEFAULT_LIMIT,
    communities: Communities | None = None,
    dump_format: str = "parquet",
    json_array: bool = False,
    publish: bool = False,
    topic: str | None = None,
    delimited_output: str | None = None,
) -> None:
    """Write the posts among the top ``limit`` submissions of some or all communities.

    By default, posts are appended as JSON Lines to one subdirectory of ``output_path`` per
    community. With ``json_array``, each community's JSON array file is overwritten instead. The
    same posts can also be published to ``topic`` and exported to ``delimited_output``.
    """
    if publish and not topic:
        raise ValueError("publishing needs a topic")
    with scratch_scope():
        posts = ops.top_posts(
            read_submissions(spark, source, dump_format), limit, communities
        )
        if publish or delimited_output or (json_array and communities is None):
            posts = materialize(posts)
        if json_array:
            selected = (
                posts.select("community").distinct()
                if communities is None
                else communities
            )
            write_json_arrays(posts, ops.community_table(spark, selected), output_path)
        else:
            # Each community has at most `limit` rows, so a single task can write its file.
            append_community_json_lines(posts.repartition("community"), output_path)
        if publish:
            publish_posts(posts, topic)
        if delimited_output:
            write_delimited(posts, delimited_output)


def daily_lists(spark: SparkSession, path: str) -> DailyTable:
    """Open the table that :func:`run_daily_harvests` writes."""
    return DailyTable(spark, path, DAILY_LIST, "run_date")


def run_daily_harvests(
    spark: SparkSession,
    source: str | DataFrame,
    output_path: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    limit: int = DEFAULT_LIMIT,
) -> None:
    """Backfill the top posts for each UTC crawl date in a range, in a single pass.

    Each date is ranked using only its own submission snapshots. Every date in the range is
    overwritten in the table at ``output_path``, even if it no longer has snapshots. Omitted bounds
    default to the first or last snapshot date. Dates outside the range are unchanged.
    """
    snapshots = read_submissions(spark, source)
    fetched_at = col("fetched_at")
    if first_day:
        snapshots = snapshots.filter(
            fetched_at >= datetime.combine(first_day, time(), UTC)
        )
    if last_day:
        end = datetime.combine(last_day + timedelta(days=1), time(), UTC)
        snapshots = snapshots.filter(fetched_at < end)
    dated = ops.classify(snapshots).withColumn(
        "run_date", utc_date(to_epoch_seconds(fetched_at))
    )
    dated = dated.drop("rule_no")
    table = daily_lists(spark, output_path)
    existing_days = table.days()
    if existing_days and not (first_day and last_day):
        min_date, max_date = dated.agg(F.min("run_date"), F.max("run_date")).first()
        bounds = [day for day in (first_day, min_date, max_date, last_day) if day]
        first_day, last_day = min(bounds, default=date.max), max(
            bounds, default=date.min
        )
    ranking_inputs = ops.get_latest_ranking_columns(dated, ["run_date"])
    top_lists = ops.build_top_lists(ranking_inputs, dated, limit, ["run_date"])
    posts = ops.project_posts(ops.drop_unusable(top_lists), "run_date", "list_rank")
    table.replace_days(
        posts, (day for day in existing_days if first_day <= day <= last_day)
    )


def run_incremental_harvest(
    spark: SparkSession,
    source: str | DataFrame,
    posts_table: str,
    *,
    limit: int = DEFAULT_LIMIT,
    return_added: bool = True,
) -> DataFrame | None:
    """Append and return the top posts whose (community, id) key is not yet in the table.

    Posts are deduplicated against the target table, so rerunning after any failure is idempotent.
    Returning the new posts requires materializing them; pass ``return_added=False`` to skip this.
    """
    create_table(spark, posts_table, POST)
    top_posts = ops.top_posts(read_submissions(spark, source), limit).drop("community")
    deduplicated = first_per_key(top_posts, POST_KEY, ["link"])
    unmatched = anti_join(deduplicated, read_table(spark, posts_table, POST), POST_KEY)
    new_posts = unmatched.select(*POST_COLUMNS)
    if return_added:
        new_posts = materialize(new_posts)
    append_table(new_posts, posts_table)
    return new_posts if return_added else None


def harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest every community to JSON Lines and return the written posts with their community."""
    output_path = new_output_path(spark, "harvest")
    run_harvest(spark, load(spark, data_dir, "submissions"), output_path)
    return ops.with_community(read_json_lines(spark, output_path)).select(
        "community", *POST_COLUMNS
    )


def harvest_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest the configured communities to JSON array files and return one row per element.

    Positions are 1-based. An empty array produces a single row at position 0.
    """
    output_path = new_output_path(spark, "harvest")
    communities = load(spark, data_dir, "communities")
    submissions = load(spark, data_dir, "submissions")
    run_harvest(
        spark, submissions, output_path, communities=communities, json_array=True
    )
    elements = read_json_arrays(spark, output_path).select(
        "community", posexplode_outer("posts")
    )
    position = coalesce(col("pos") + 1, lit(0)).alias("position")
    return elements.select("community", position, "col.*")


def harvest_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest and publish posts, then return each message's payload, field count and post."""
    output_dir = new_output_path(spark, "harvest")
    topic = f"{output_dir}/topic"
    submissions = load(spark, data_dir, "submissions")
    run_harvest(spark, submissions, f"{output_dir}/posts", publish=True, topic=topic)
    messages = spark.read.text(topic).select(
        col("value").alias("payload"),
        size(json_object_keys("value")).alias("n_fields"),
        from_json("value", POST, {"mode": "FAILFAST"}).alias("post"),
    )
    return messages.select("payload", "n_fields", "post.*")


def harvest_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top posts for every crawl date and return the resulting table."""
    output_path = new_output_path(spark, "daily-lists")
    run_daily_harvests(spark, load(spark, data_dir, "submissions"), output_path)
    return daily_lists(spark, output_path).read()


def harvest_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest incrementally into a copy of the posts table and return the new posts."""
    posts_table = new_output_path(spark, "posts")
    append_table(load(spark, data_dir, "posts"), posts_table)
    return run_incremental_harvest(
        spark, load(spark, data_dir, "submissions"), posts_table
    )
