"""Repost detection and image similarity across posts and communities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    nullif,
    sha2,
    struct,
    to_json,
    try_subtract,
    unhex,
)

from postlake.functions.pictures import is_readable
from postlake.operators.graphs import connected_components, page_rank
from postlake.operators.images import archived_images, readable_features
from postlake.operators.joins import lookup_join
from postlake.operators.neighbours import nearest_neighbours
from postlake.operators.posts import is_dated, merge_and_filter_by_type
from postlake.schemas import LINK, MEDIA, POST_KEY
from postlake.sources.datasets import load
from postlake.workspace import materialize

NUM_SIMILAR_IMAGES = 5


def _fingerprint(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column."""
    return unhex(sha2(value, 256))


def find_image_reposts(posts: DataFrame, files: DataFrame) -> DataFrame:
    """Match each repost to the earliest post with a byte-identical archived image."""
    readable = archived_images(files).filter(is_readable(col("body")))
    hashes = readable.select("id", _fingerprint(col("body")).alias("picture"))
    media = merge_and_filter_by_type(posts, MEDIA).filter(is_dated())
    post_cols = ("date_iso", *POST_KEY, "upvotes")
    image_posts = materialize(
        lookup_join(media.select(*post_cols), hashes, ["id"], costly=True)
    )
    originals = (
        image_posts.groupBy("picture")
        .agg(F.min(struct(*post_cols)).alias("original"), count("*").alias("n_posts"))
        .filter(col("n_posts") > 1)
    )
    original = col("original")
    return (
        lookup_join(image_posts, originals, ["picture"])
        .filter(struct(*post_cols) != original)
        .select(
            *POST_KEY,
            original["subreddit"].alias("original_subreddit"),
            original["id"].alias("original_id"),
            (col("date_iso") - original["date_iso"]).alias("delay_seconds"),
            try_subtract("upvotes", original["upvotes"]).alias("upvote_gain"),
            "n_posts",
        )
    )


def cluster_reposts(posts: DataFrame) -> DataFrame:
    """Cluster link and media posts that are transitively connected by matching URLs or titles.

    Posts with the same URL map to one node. Nodes that share a title connect to a single hub node
    instead of pairwise, so even a very common URL or title adds at most one edge per post.
    """

    def hash_with_prefix(prefix: str, text: Column) -> Column:
        return _fingerprint(concat(lit(prefix), nullif(text, lit(""))))

    title_hash = hash_with_prefix("title ", col("title"))
    post_key_hash = hash_with_prefix("post ", to_json(struct(*POST_KEY)))
    node = coalesce(hash_with_prefix("url ", col("content")), title_hash, post_key_hash)
    url_posts = merge_and_filter_by_type(posts, LINK, MEDIA)
    nodes = materialize(
        url_posts.select(*POST_KEY, node.alias("node"), title_hash.alias("title"))
    )
    titles = nodes.select("title", "node").dropna()
    bounds = titles.groupBy("title").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = bounds.filter(col("hub") != col("last")).drop("last")
    components = connected_components(
        lookup_join(titles, hubs, ["title"]).select("node", "hub")
    )
    members = materialize(
        lookup_join(nodes.drop("title"), components, ["node"], "left").select(
            *POST_KEY, coalesce("component", "node").alias("family")
        )
    )
    clusters = (
        members.groupBy("family")
        .agg(
            F.min(struct(*POST_KEY)).alias("first"),
            count("*").alias("family_size"),
            count_distinct("subreddit").alias("n_communities"),
        )
        .filter(col("family_size") > 1)
    )
    return lookup_join(members, clusters, ["family"], "left").select(
        *POST_KEY,
        coalesce("first.subreddit", "subreddit").alias("family_subreddit"),
        coalesce("first.id", "id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
        coalesce("n_communities", lit(1)).alias("n_communities"),
    )


def compute_repost_influence(posts: DataFrame) -> DataFrame:
    """Rank communities by PageRank, with edges from a URL's reposters to its origin community."""
    valid = merge_and_filter_by_type(posts, LINK, MEDIA).filter(
        (col("content") != "") & is_dated()
    )
    url_posts = materialize(
        valid.select("subreddit", "date_iso", _fingerprint(col("content")).alias("url"))
    )
    origins = (
        url_posts.groupBy("url")
        .agg(
            min_by("subreddit", struct("date_iso", "subreddit")).alias("origin"),
            (F.min("subreddit") != F.max("subreddit")).alias("travelled"),
        )
        .filter("travelled")
    )
    edges = materialize(
        lookup_join(url_posts, origins, ["url"])
        .filter(col("subreddit") != col("origin"))
        .groupBy("subreddit", "origin")
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(url_posts.select("subreddit").distinct(), edges).toDF(
        "origin", "influence"
    )
    repost_counts = edges.groupBy("origin").agg(F.sum("weight").alias("n_reposted"))
    return ranks.join(repost_counts, "origin", "left").select(
        col("origin").alias("subreddit"),
        coalesce("n_reposted", lit(0)).alias("n_reposted"),
        "influence",
    )


def reposted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reposted image to its original post."""
    return find_image_reposts(
        load(spark, data_dir, "posts"), load(spark, data_dir, "image_files")
    )


def repost_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each link and media post to a repost cluster (family) by URL and title."""
    return cluster_reposts(load(spark, data_dir, "posts"))


def community_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by how often others repost them, weighted by the reposters' influence."""
    return compute_repost_influence(load(spark, data_dir, "posts"))


def similar_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each archived image by colour features."""
    features = readable_features(archived_images(load(spark, data_dir, "image_files")))
    return nearest_neighbours(features, NUM_SIMILAR_IMAGES)
