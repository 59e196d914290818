"""Tables that track the current state of each post, even when changes arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.joins import Lookup
from postlake.operators.parsing import valid_messages
from postlake.operators.posts import has_key, merge_duplicates
from postlake.operators.ranking import latest_per_key, top_per_group
from postlake.operators.submissions import DEFAULT_LIMIT, classify, project_posts
from postlake.schemas import (
    BOOLEAN,
    INT,
    LONG,
    POST,
    POST_COLUMNS,
    POST_KEY,
    STRING,
    TIMESTAMP,
    extend_schema,
    record,
)
from postlake.sinks.versioned import MergedTable, VersionedTable
from postlake.sources.datasets import load, load_stream
from postlake.streaming.batches import start_foreach_batch
from postlake.workspace import materialize, new_output_path

UPSERTED_POST = extend_schema(POST, message_id=LONG, published_at=TIMESTAMP)
POST_SNAPSHOT = extend_schema(POST, fetched_at=TIMESTAMP, removed=BOOLEAN)
RANKABLE_POST = record(
    subreddit=STRING,
    id=STRING,
    title=STRING,
    type=STRING,
    upvotes=LONG,
    published_at=TIMESTAMP,
    message_id=LONG,
)
RANKED_POST = extend_schema(RANKABLE_POST, post_rank=INT)


def _get_latest_messages(posts: DataFrame) -> DataFrame:
    return latest_per_key(posts, POST_KEY, ["published_at", "message_id"])


def open_upserted_posts(spark: SparkSession, path: str) -> MergedTable:
    """Open a table that keeps the latest message for each post."""
    return MergedTable(spark, path, UPSERTED_POST, _get_latest_messages)


def seed_posts_table(posts: DataFrame, table: MergedTable) -> None:
    """Seed a new table from append-only posts.

    Seeded rows have null message metadata, so any message for the same post overwrites them.
    """
    null_metadata = {
        "message_id": lit(None).cast(LONG),
        "published_at": lit(None).cast(TIMESTAMP),
    }
    if not table.exists():
        table.replace(merge_duplicates(posts).withColumns(null_metadata))


def start_upserts(
    deliveries: DataFrame,
    table: MergedTable,
    checkpoint: str,
    *,
    until_drained: bool = False,
) -> StreamingQuery:
    """Upsert each valid, keyed message. The table resolves ordering, so the stream is stateless."""
    changes = valid_messages(deliveries).filter(has_key())
    return start_foreach_batch(changes, checkpoint, table.merge, until_drained)


def open_post_snapshots(spark: SparkSession, path: str) -> MergedTable:
    """Open a table that keeps the latest snapshot of each submission."""
    return MergedTable(
        spark,
        path,
        POST_SNAPSHOT,
        lambda posts: latest_per_key(posts, ["link"], ["fetched_at"]),
    )


def read_visible_posts(table: MergedTable) -> DataFrame:
    """Read an :func:`open_post_snapshots` table, excluding removed posts."""
    return table.read().filter(~col("removed")).drop("removed")


def start_conversion(
    sightings: DataFrame,
    table: MergedTable,
    checkpoint: str,
    *,
    until_drained: bool = False,
) -> StreamingQuery:
    """Insert, update and soft-delete posts from a stream of crawl snapshots.

    A removed post is stored as a tombstone with only its link and fetch time, so that an older,
    late-arriving snapshot cannot restore it.
    """
    flagged = classify(sightings).withColumn("removed", col("drop_reason").isNotNull())
    is_visible = ~col("removed")
    masked_columns = {
        name: when(is_visible, col(name)) for name in POST_COLUMNS if name != "link"
    }
    changes = project_posts(flagged, "fetched_at", "removed").withColumns(
        masked_columns
    )
    return start_foreach_batch(changes, checkpoint, table.merge, until_drained)


def _rank_posts(posts: DataFrame, limit: int) -> DataFrame:
    return top_per_group(
        posts, ["subreddit"], [desc("upvotes"), "id"], limit, "post_rank"
    )


def update_top_lists(
    rankings: DataFrame, changes: DataFrame, all_posts: MergedTable, limit: int
) -> DataFrame:
    """Incrementally update the top-N rankings with the latest values of changed posts.

    Unchanged posts outside a ranking all fall below its cutoff (the Nth entry), so ``all_posts`` is
    read only for communities whose cutoff has dropped.
    """
    candidates = _get_latest_messages(rankings.drop("post_rank").unionByName(changes))
    merged = materialize(_rank_posts(candidates, limit))

    def get_cutoffs(ranked: DataFrame, alias: str) -> DataFrame:
        sort_key = struct((-col("upvotes")).alias("falling_votes"), "id").alias(alias)
        return ranked.filter(col("post_rank") == limit).select("subreddit", sort_key)

    cutoffs = get_cutoffs(rankings, "old").join(get_cutoffs(merged, "new"), "subreddit")
    stale = Lookup(
        cutoffs.filter(col("new") > col("old")).select("subreddit"), ["subreddit"]
    )
    if not stale.n_rows:
        return merged
    reranked = _rank_posts(stale.join(all_posts.read(), "semi"), limit)
    return stale.join(merged, "anti").unionByName(reranked)


def top_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rankings that :func:`start_top_lists` maintains in ``folder``."""
    rankings = VersionedTable(spark, f"{folder}/lists", RANKED_POST).read()
    return rankings.select("subreddit", "post_rank", "id", "title", "type", "upvotes")


def start_top_lists(
    deliveries: DataFrame,
    folder: str,
    checkpoint: str,
    *,
    limit: int = DEFAULT_LIMIT,
    until_drained: bool = False,
) -> StreamingQuery:
    """Maintain each community's top-N posts in ``folder``.

    All posts are stored because votes can decrease, which lets an unchanged post re-enter the top N.
    """
    spark = deliveries.sparkSession
    all_posts = MergedTable(
        spark, f"{folder}/posts", RANKABLE_POST, _get_latest_messages
    )
    rankings = VersionedTable(spark, f"{folder}/lists", RANKED_POST)

    def process_batch(batch: DataFrame, token: str) -> None:
        changes = materialize(batch)
        all_posts.merge(changes, token)
        if not rankings.exists():
            rankings.replace(_rank_posts(all_posts.read(), limit), token)
        elif not rankings.has_applied(token):
            rankings.replace(
                update_top_lists(rankings.read(), changes, all_posts, limit), token
            )

    keyed = valid_messages(deliveries).filter(has_key()).select(*RANKABLE_POST.names)
    return start_foreach_batch(
        _get_latest_messages(keyed), checkpoint, process_batch, until_drained
    )


def stream_upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the deduplicated posts, upsert the topic's messages and return it."""
    folder = new_output_path(spark, "upserts")
    table = open_upserted_posts(spark, f"{folder}/posts")
    seed_posts_table(load(spark, data_dir, "posts"), table)
    deliveries = load_stream(spark, data_dir, "topic_messages")
    start_upserts(deliveries, table, folder, until_drained=True).awaitTermination()
    return table.read()


def stream_convert_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all submissions into a new table of current posts and return it."""
    folder = new_output_path(spark, "conversion")
    table = open_post_snapshots(spark, f"{folder}/posts")
    snapshots = load_stream(spark, data_dir, "submissions")
    start_conversion(snapshots, table, folder, until_drained=True).awaitTermination()
    return read_visible_posts(table)


def stream_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each community's final top 200 posts."""
    folder = new_output_path(spark, "top-lists")
    deliveries = load_stream(spark, data_dir, "topic_messages")
    start_top_lists(deliveries, folder, folder, until_drained=True).awaitTermination()
    return top_lists(spark, folder)
