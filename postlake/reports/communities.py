"""Activity and engagement reports by community, author and time, over deduplicated posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    min_by,
    struct,
    try_subtract,
    unix_micros,
)

from postlake.functions.calendar import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    utc_hour,
    utc_weekday,
)
from postlake.functions.names import community_name
from postlake.operators.columns import single_row_df
from postlake.operators.posts import is_dated, merge_duplicates
from postlake.operators.ranking import top_per_group, with_median_value
from postlake.sources.datasets import load
from postlake.workspace import materialize

TOP_AUTHORS = 10
TOP_RISING_SUBMISSIONS = 10


def summarise_communities(posts: DataFrame) -> DataFrame:
    """Aggregate posts, authors, upvotes and comments by community and type, with all subtotals.

    Exact medians are computed from an upvote histogram, so no task collects a group's raw values.
    """
    keys = ["subreddit", "type"]
    post_type = coalesce("type", lit("unknown")).alias("type")
    deduplicated = materialize(
        merge_duplicates(posts).select(
            "subreddit", post_type, "author", "upvotes", "num_comments"
        )
    )
    grouping_sets = [
        [*group, "upvotes"] for group in (keys, ["subreddit"], ["type"], [])
    ]
    histogram = deduplicated.groupingSets(grouping_sets, *keys, "upvotes").agg(
        count("*").alias("n_posts"), F.sum("num_comments").alias("n_comments")
    )
    author_counts = deduplicated.cube(*keys).agg(
        count_distinct("author").alias("n_authors")
    )
    # An all-null placeholder row guarantees a grand total even for empty input.
    grand_total = single_row_df(posts.sparkSession)
    return (
        with_median_value(histogram, keys, "upvotes", "n_posts")
        .unionByName(author_counts, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_authors").alias("n_authors"),
            F.sum(col("upvotes") * col("n_posts")).alias("total_upvotes"),
            F.sum("n_comments").alias("total_comments"),
            avg("middle_value").alias("median_upvotes"),
        )
        .fillna(0, ["n_posts", "n_authors", "total_upvotes", "total_comments"])
    )


def activity_by_weekday_and_hour(posts: DataFrame) -> DataFrame:
    """Count each community's dated posts per UTC weekday and hour, with their mean upvotes."""
    created = col("date_iso")
    hourly_stats = (
        merge_duplicates(posts)
        .filter(is_dated())
        .groupBy(
            "subreddit",
            utc_weekday(created).alias("day_of_week"),
            utc_hour(created).alias("hour_of_day"),
        )
        .agg(count("*").alias("n_posts"), avg("upvotes").alias("mean_upvotes"))
    )
    # Each window partition has at most 168 rows (7 days x 24 hours).
    share = col("n_posts") / F.sum("n_posts").over(Window.partitionBy("subreddit"))
    return hourly_stats.select(
        "subreddit",
        "day_of_week",
        "hour_of_day",
        "n_posts",
        share.alias("share"),
        "mean_upvotes",
    )


def rank_top_authors(posts: DataFrame, limit: int = TOP_AUTHORS) -> DataFrame:
    """Rank each community's authors by total upvotes, with their share of posts and top post."""
    upvotes = coalesce("upvotes", lit(0))
    author_stats = materialize(
        merge_duplicates(posts)
        .filter(col("author").isNotNull())
        .groupBy("subreddit", "author")
        .agg(
            count("*").alias("n_posts"),
            F.sum(upvotes).alias("total_upvotes"),
            min_by("id", struct(bitwise_not(upvotes), "id")).alias("best_id"),
        )
    )
    community_totals = author_stats.groupBy("subreddit").agg(
        F.sum("n_posts").alias("n_all")
    )
    order_by = [desc("total_upvotes"), "author"]
    top_authors = top_per_group(
        author_stats, ["subreddit"], order_by, limit, "author_rank"
    )
    return top_authors.join(community_totals, "subreddit").select(
        "subreddit",
        "author_rank",
        "author",
        "n_posts",
        "total_upvotes",
        (col("n_posts") / col("n_all")).alias("post_share"),
        "best_id",
    )


def rank_by_vote_velocity(
    submissions: DataFrame, limit: int = TOP_RISING_SUBMISSIONS
) -> DataFrame:
    """Rank each community's submissions by upvotes gained per hour over the crawl period.

    The gain is measured between the earliest and latest snapshots with non-null upvotes. The
    community is taken from the latter.
    """
    first, last = col("first"), col("last")
    snapshot = struct("fetched_at", "ups", "subreddit_name_prefixed")
    elapsed_micros = unix_micros(last["fetched_at"]) - unix_micros(first["fetched_at"])
    elapsed_hours = elapsed_micros / (SECONDS_PER_HOUR * MICROS_PER_SECOND)
    ups_gained = try_subtract(last["ups"], first["ups"])
    velocities = (
        submissions.filter(col("ups").isNotNull())
        .groupBy("permalink")
        .agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
        .filter((ups_gained > 0) & (elapsed_micros > 0))
        .select(
            community_name(last["subreddit_name_prefixed"]).alias("community"),
            "permalink",
            ups_gained.alias("ups_gained"),
            (ups_gained / elapsed_hours).alias("ups_per_hour"),
        )
    )
    order_by = [desc("ups_per_hour"), "permalink"]
    return top_per_group(velocities, ["community"], order_by, limit, "rise_rank")


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the posts table by community and type. A null key marks a subtotal."""
    return summarise_communities(load(spark, data_dir, "posts"))


def posting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each community's post volume and mean upvotes by UTC weekday and hour."""
    return activity_by_weekday_and_hour(load(spark, data_dir, "posts"))


def top_authors_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top ten authors by total upvotes."""
    return rank_top_authors(load(spark, data_dir, "posts"))


def rising_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's ten fastest-rising submissions, which a top-N by votes may miss."""
    return rank_by_vote_velocity(load(spark, data_dir, "submissions"))
