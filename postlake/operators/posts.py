"""Routing, deduplication and pagination of posts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from postlake.functions import names
from postlake.functions.calendar import floor_div
from postlake.operators.ranking import with_row_number
from postlake.schemas import LINK, MEDIA, POST_COLUMNS, POST_KEY, SELF

# Post types ingested by batch loads. Questions reach the posts table only through the topic.
ROUTED_TYPES = (SELF, LINK, MEDIA)

PAGE_SIZE = 200
PAGE_ENTRY = ("date_iso", "id", "title", "upvotes")


def is_routed() -> Column:
    """Return whether batch loads ingest the post's type. Never null."""
    return coalesce(col("type").isin(*ROUTED_TYPES), lit(False))


def is_media() -> Column:
    """Return whether the post is a media post."""
    return col("type") == MEDIA


def has_image() -> Column:
    """Return whether the post has a media URL to fetch. An empty string counts as a URL."""
    return is_media() & col("content").isNotNull()


def has_key() -> Column:
    """Return whether both key columns, ``subreddit`` and ``id``, are non-null."""
    return col("subreddit").isNotNull() & col("id").isNotNull()


def is_dated() -> Column:
    """Return whether the post has a known creation time."""
    return col("date_iso") > 0


def route_posts(posts: DataFrame) -> DataFrame:
    """Keep the post types that batch loads ingest and add ``image``, the URL of a media post."""
    return posts.filter(is_routed()).withColumn(
        "image", when(is_media(), col("content"))
    )


def filter_with_image(routed_posts: DataFrame) -> DataFrame:
    """Keep the routed posts that have an image to fetch."""
    return routed_posts.filter(col("image").isNotNull())


def unwrap_posts(routed_posts: DataFrame) -> DataFrame:
    """Select the ten post columns from routed posts."""
    return routed_posts.select(*POST_COLUMNS)


def filter_media_posts(posts: DataFrame) -> DataFrame:
    """Keep media posts, with or without a URL."""
    return posts.filter(is_media())


def union_posts(*dfs: DataFrame) -> DataFrame:
    """Union post DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def storage_keys(posts: DataFrame) -> DataFrame:
    """Return the archive key, title-based training key and manifest URI of media posts."""
    title = col("title")
    training_key = names.title_key(col("subreddit"), title)
    return posts.select(
        *POST_KEY,
        title,
        names.archive_key(col("id")).alias("archive_key"),
        names.safe_filename(title).alias("safe_title"),
        training_key.alias("training_key"),
        names.training_uri(training_key).alias("manifest_uri"),
    )


def merge_duplicates(posts: DataFrame) -> DataFrame:
    """Deduplicate an append-only table to one row per post, adding its row count as ``n_rows``.

    Rows have no load timestamp, so each column takes its maximum: counts keep their peak value and
    nulls are filled from other duplicates. Rows with a null key are dropped.
    """
    max_aggs = [
        F.max(name).alias(name) for name in POST_COLUMNS if name not in POST_KEY
    ]
    merged = (
        posts.filter(has_key())
        .groupBy(*POST_KEY)
        .agg(*max_aggs, count("*").alias("n_rows"))
    )
    return merged.select(*POST_COLUMNS, "n_rows")


def merge_and_filter_by_type(posts: DataFrame, *types: str) -> DataFrame:
    """Merge duplicates and keep the posts whose merged type is in ``types``.

    A row whose type sorts after all of ``types`` always excludes its post. Its text columns are
    set to null before the merge, which avoids shuffling the long bodies of text posts.
    """
    is_excluded = col("type") > max(types)
    text_cols = ("author", "title", "content", "link")
    masked_cols = {
        name: when(is_excluded, None).otherwise(col(name)) for name in text_cols
    }
    return merge_duplicates(posts.withColumns(masked_cols)).filter(
        col("type").isin(*types)
    )


def paginate_by_community(posts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Group each community's posts, oldest first, into pages of ``page_size`` entries."""
    entries = posts.select("subreddit", *PAGE_ENTRY)
    numbered = with_row_number(entries, ["subreddit"], PAGE_ENTRY, "place")
    page_no = (floor_div(col("place") - 1, page_size) + 1).cast("int")
    return numbered.groupBy("subreddit", page_no.alias("page_no")).agg(
        count("*").cast("int").alias("n_entries"),
        sort_array(collect_list(struct(*PAGE_ENTRY))).alias("entries"),
    )
