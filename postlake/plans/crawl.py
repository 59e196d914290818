"""Jobs that process all crawled submissions, not just the top-ranked ones."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from postlake.functions.calendar import utc_hour_start
from postlake.operators import submissions as ops
from postlake.operators.joins import ROWS_PER_SALT_BUCKET
from postlake.operators.posts import has_image
from postlake.schemas import LONG, POST, QUESTION, STRING, TIMESTAMP, record
from postlake.session import get_shuffle_partitions
from postlake.sinks.tables import append_table, read_table
from postlake.sinks.versioned import VersionedTable
from postlake.sources.datasets import load
from postlake.sources.submissions import read_submissions
from postlake.workspace import materialize, new_output_path

HISTORY = record(
    permalink=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    ups=LONG,
    num_comments=LONG,
    n_sightings=LONG,
    ups_change=LONG,
)

# Count snapshots in hash buckets much smaller than a task, so a single hot key is detectable.
_BUCKETS_PER_TASK = 16
_MAX_BUCKETS = 1 << 16


def run_conversion(
    spark: SparkSession,
    source: str | DataFrame,
    posts_table: str,
    dump_format: str = "parquet",
) -> None:
    """Append one post to ``posts_table`` for each submission whose latest snapshot is usable."""
    append_table(
        ops.current_posts(read_submissions(spark, source, dump_format)), posts_table
    )


def compute_funnel(
    submissions: DataFrame, communities: DataFrame, limit: int = ops.DEFAULT_LIMIT
) -> DataFrame:
    """Count the submissions that pass each harvest and load stage, per community.

    Snapshots are scanned once and aggregated to one narrow row per submission and community.
    """
    outcome = (
        when(col("drop_reason") == ops.PINNED, "pinned")
        .when(col("drop_reason").isNotNull(), "unusable")
        .when(col("type") == QUESTION, "question")
        .when(has_image(), "image")
        .otherwise("text")
    )
    latest_snapshot = F.max(struct("fetched_at", "ups", "fate")).alias("last")
    aggregated = materialize(
        ops.classify(submissions)
        .withColumn("fate", outcome)
        .groupBy("permalink", "subreddit")
        .agg(latest_snapshot, count("*").alias("n_sightings"))
        .select("permalink", "subreddit", "last.*", "n_sightings")
    )
    latest = ops.get_latest_snapshots(aggregated.drop("n_sightings"))

    def count_outcomes(*outcomes: str) -> Column:
        return F.sum(when(col("fate").isin(*outcomes), col("n")).otherwise(0))

    top_outcomes = ("pinned", "unusable", "question", "image", "text")
    unit_count = lit(1).alias("n")
    return (
        ops.top_per_community(latest, limit)
        .select("community", "fate", unit_count)
        .union(
            ops.with_community(aggregated).select(
                "community", lit("seen"), "n_sightings"
            )
        )
        .union(
            ops.with_community(latest).select("community", lit("latest"), unit_count)
        )
        .union(communities.select("community", lit("configured"), unit_count))
        .groupBy("community")
        .agg(
            (count_outcomes("configured") > 0).alias("listed"),
            count_outcomes("seen").alias("n_rows"),
            count_outcomes("latest").alias("n_submissions"),
            (count_outcomes("latest") - count_outcomes(*top_outcomes)).alias(
                "n_below_cut"
            ),
            count_outcomes("pinned").alias("n_pinned"),
            count_outcomes("unusable").alias("n_unusable"),
            count_outcomes("question").alias("n_questions"),
            count_outcomes("image", "text").alias("n_loaded"),
            count_outcomes("image").alias("n_images"),
        )
    )


def vote_history(submissions: DataFrame) -> DataFrame:
    """Return SCD Type 2 history: one row per interval in which a submission's counts are unchanged.

    A submission's snapshots are normally shuffled once, to a single task. Only hash buckets that
    are skewed or contain a null ``fetched_at`` use the hourly path, which takes three shuffles.
    """
    snapshots = submissions.select("permalink", "fetched_at", "ups", "num_comments")
    n_buckets = min(
        _BUCKETS_PER_TASK * get_shuffle_partitions(snapshots.sparkSession), _MAX_BUCKETS
    )
    bucket = pmod(xxhash64("permalink"), lit(n_buckets))
    bucket_sizes = (
        snapshots.groupBy(bucket).agg(count("*"), count("fetched_at")).collect()
    )
    skew_threshold = (
        2 * sum(n_rows for _, n_rows, _ in bucket_sizes) / n_buckets
        + ROWS_PER_SALT_BUCKET
    )
    fallback_buckets = [
        key
        for key, n_rows, n_non_null in bucket_sizes
        if n_rows > skew_threshold or n_non_null < n_rows
    ]
    if not fallback_buckets:
        return _history_by_submission(snapshots)
    regular_history = _history_by_submission(
        snapshots.filter(~bucket.isin(fallback_buckets))
    )
    return regular_history.unionByName(
        _history_by_hour(snapshots.filter(bucket.isin(fallback_buckets)))
    )


def _history_by_submission(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots, detect changes and set validity intervals using one sort order."""
    order_by = ("fetched_at", "ups", "num_comments")
    window = Window.partitionBy("permalink").orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_fetched_at, prev_ups, prev_comments = (
        lag(name).over(window) for name in order_by
    )
    is_unchanged = col("ups").eqNullSafe(prev_ups) & col("num_comments").eqNullSafe(
        prev_comments
    )
    changes = (
        snapshots.withColumns(
            {
                "is_change": prev_fetched_at.isNull() | ~is_unchanged,
                "is_later": col("fetched_at") > prev_fetched_at,
                "ups_change": try_subtract("ups", prev_ups),
            }
        )
        .filter("is_change OR is_later")
        .withColumns(
            {"place": row_number().over(window), "n_all": count("*").over(full_window)}
        )
        .filter("is_change")
    )
    next_change_position = coalesce(lead("place").over(window), col("n_all") + 1)
    return changes.withColumns(
        {
            "valid_from": col("fetched_at"),
            "valid_to": lead("fetched_at").over(window),
            "n_sightings": next_change_position - col("place"),
        }
    ).select(*HISTORY.fieldNames())


def _history_by_hour(submissions: DataFrame) -> DataFrame:
    """Return the history of submissions that may have too many snapshots for one task.

    Snapshots are first collapsed into runs of unchanged counts within each hour. Only an hour's
    first and last runs can depend on other hours, so only those enter the per-submission window.
    This keeps a hot key distributed across many tasks.
    """
    counts = struct("ups", "num_comments")
    snapshots = (
        submissions.select("permalink", "fetched_at", "ups", "num_comments")
        .distinct()
        .withColumn("hour", utc_hour_start(col("fetched_at")))
    )
    hour_window = Window.partitionBy("permalink", "hour").orderBy("fetched_at")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_change_position = coalesce(
        lead("place").over(hour_window), col("n_in_hour") + 1
    )
    runs = (
        snapshots.withColumns(
            {
                "before": lag(counts).over(hour_window),
                "place": row_number().over(hour_window),
                "n_in_hour": count("*").over(full_hour_window),
            }
        )
        .filter(~counts.eqNullSafe(col("before")))
        .withColumns(
            {
                "n_sightings": next_change_position - col("place"),
                "valid_to": lead("fetched_at").over(hour_window),
            }
        )
    )

    is_interior = col("before").isNotNull() & col("valid_to").isNotNull()
    interior_runs = runs.filter(is_interior).withColumns(
        {
            "valid_from": col("fetched_at"),
            "ups_change": try_subtract("ups", "before.ups"),
        }
    )
    submission_window = Window.partitionBy("permalink").orderBy("fetched_at")
    boundary_runs = runs.filter(~is_interior).withColumns(
        {
            "before": coalesce("before", lag(counts).over(submission_window)),
            "valid_to": coalesce(
                "valid_to", lead("fetched_at").over(submission_window)
            ),
        }
    )
    is_change = ~counts.eqNullSafe(col("before"))
    return (
        boundary_runs.withColumn("version", count_if(is_change).over(submission_window))
        .groupBy("permalink", "version", "ups", "num_comments")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("valid_to", "fetched_at").alias("valid_to"),
            F.sum("n_sightings").alias("n_sightings"),
            try_subtract("ups", min_by("before.ups", "fetched_at")).alias("ups_change"),
        )
        .select(*HISTORY.fieldNames())
        .unionByName(interior_runs.select(*HISTORY.fieldNames()))
    )


def classify_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched rule, type, content and drop reason (if any) of every snapshot."""
    classified = ops.classify(load(spark, data_dir, "submissions"))
    return classified.select(
        "permalink", "fetched_at", "rule_no", "type", "content", "drop_reason"
    )


def convert_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new posts table from all submissions and return it."""
    table = new_output_path(spark, "posts")
    run_conversion(spark, load(spark, data_dir, "submissions"), table)
    return read_table(spark, table, POST)


def harvest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission funnel counts for every crawled or configured community."""
    return compute_funnel(
        load(spark, data_dir, "submissions"), load(spark, data_dir, "communities")
    )


def submission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every submission's vote and comment count history to a table and return it."""
    table = VersionedTable(spark, new_output_path(spark, "history"), HISTORY)
    table.replace(vote_history(load(spark, data_dir, "submissions")))
    return table.read()
