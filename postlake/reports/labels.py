"""Image label reports: frequency by community, monthly trends and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from postlake.functions.calendar import utc_month
from postlake.functions.names import prefixed_name
from postlake.operators.graphs import connected_components
from postlake.operators.joins import Lookup, lookup_join
from postlake.operators.labels import (
    image_labels,
    label_counts,
    label_pairs,
    join_post_labels,
)
from postlake.operators.posts import (
    is_dated,
    merge_duplicates,
    merge_and_filter_by_type,
)
from postlake.operators.ranking import top_per_group, with_median_value
from postlake.schemas import DOUBLE, LONG, MEDIA, POST_KEY, STRING, record
from postlake.sinks.versioned import VersionedTable
from postlake.sources.datasets import load
from postlake.workspace import materialize, new_output_path

TOP_LABELS = 10
TOP_NEIGHBOURS = 5
# Two labels share a theme if their Jaccard similarity is at least 1 divided by this value.
THEME_MIN_OVERLAP_DIVISOR = 10

LABELLED_POST = record(
    subreddit=STRING,
    id=STRING,
    title=STRING,
    content=STRING,
    upvotes=LONG,
    label_list=ArrayType(STRING),
    top_score=DOUBLE,
)


def attach_labels_to_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each media post with an array of its distinct labels, sorted by descending score."""
    sorted_labels = sort_array(collect_list(struct(-col("score"), "label")))["label"]
    per_post = image_labels(labels).groupBy(*POST_KEY)
    per_post = per_post.agg(
        sorted_labels.alias("label_list"), F.max("score").alias("top_score")
    )
    return (
        merge_and_filter_by_type(posts, MEDIA)
        .join(per_post, list(POST_KEY), "left")
        .withColumn("label_list", coalesce("label_list", array()))
        .select(*LABELLED_POST.names)
    )


def rank_labels_by_community(labels: DataFrame, limit: int = TOP_LABELS) -> DataFrame:
    """Rank each community's labels by frequency, with their share and lift over the global rate."""
    post_labels = materialize(image_labels(labels))
    sizes = post_labels.groupBy("subreddit").agg(
        count_distinct("id").alias("n_in_community")
    )
    sizes = Lookup(
        sizes, ["subreddit"], n_images=coalesce(F.sum("n_in_community"), lit(0))
    )
    overall = label_counts(post_labels).withColumnRenamed("n_images", "n_overall")
    counts = post_labels.groupBy("subreddit", "label").agg(
        count("*").alias("n_images"), avg("score").alias("mean_score")
    )
    top = top_per_group(
        counts, ["subreddit"], [desc("n_images"), "label"], limit, "label_rank"
    )
    share = col("n_images") / col("n_in_community")
    return lookup_join(
        top.join(sizes.rows, "subreddit"), overall, ["label"], costly=True
    ).select(
        "subreddit",
        "label_rank",
        "label",
        "n_images",
        "mean_score",
        share.alias("share"),
        (share / (col("n_overall") / sizes.totals["n_images"])).alias("lift"),
    )


def compute_label_engagement(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate media post upvotes and comments by label, comparing upvotes to community means."""
    upvotes = col("upvotes")
    posts_with_votes = merge_and_filter_by_type(posts, MEDIA).filter(
        upvotes.isNotNull()
    )
    media = materialize(posts_with_votes.select(*POST_KEY, upvotes, "num_comments"))
    community_means = media.groupBy("subreddit").agg(
        avg(upvotes).alias("usual_upvotes")
    )
    above_mean = (upvotes > col("usual_upvotes")).alias("is_above")
    flagged = lookup_join(media, community_means, ["subreddit"]).select(
        *media.columns, above_mean
    )
    histogram = (
        join_post_labels(labels, flagged)
        .groupBy("label", upvotes)
        .agg(
            count("*").alias("n_posts"),
            count_if("is_above").alias("n_above"),
            F.sum(col("num_comments").cast("double")).alias("comments"),
            count("num_comments").alias("n_counted"),
        )
    )
    n_posts = F.sum("n_posts")
    return (
        with_median_value(histogram, ["label"], "upvotes", "n_posts")
        .groupBy("label")
        .agg(
            n_posts.alias("n_posts"),
            (F.sum(upvotes.cast("double") * col("n_posts")) / n_posts).alias(
                "mean_upvotes"
            ),
            avg("middle_value").alias("median_upvotes"),
            try_divide(F.sum("comments"), F.sum("n_counted")).alias("mean_comments"),
            (F.sum("n_above") / n_posts).alias("share_above_community"),
        )
    )


def compute_label_cooccurrence(labels: DataFrame) -> DataFrame:
    """Compute Jaccard similarity and lift for pairs of labels that occur on the same images."""
    post_labels = materialize(image_labels(labels).drop("score"))
    n_images = post_labels.select(*POST_KEY).distinct().count()
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    return label_pairs(post_labels).withColumns(
        {
            "jaccard": n_both / (n_a + n_b - n_both),
            "lift": n_both * float(n_images) / (n_a.cast("double") * n_b),
        }
    )


def compute_monthly_trend(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each label's monthly post count, share of labelled posts and prior month's count."""
    month = col("month_start")
    dated_posts = merge_duplicates(posts).filter(is_dated())
    post_months = dated_posts.select(
        *POST_KEY, utc_month(col("date_iso")).alias("month_start")
    )
    post_labels = materialize(join_post_labels(labels, post_months))
    totals = post_labels.groupBy(month).agg(
        count_distinct(*POST_KEY).alias("n_labelled")
    )
    counts = post_labels.groupBy("label", month).agg(count("*").alias("n_posts"))
    window = Window.partitionBy("label").orderBy(month)
    is_consecutive = lag(month).over(window) == add_months(month, -1)
    return lookup_join(counts, totals, ["month_start"]).select(
        "label",
        month,
        "n_posts",
        (col("n_posts") / col("n_labelled")).alias("share"),
        when(is_consecutive, lag("n_posts").over(window))
        .otherwise(0)
        .alias("previous_posts"),
    )


def find_similar_communities(
    labels: DataFrame, communities: DataFrame, limit: int = TOP_NEIGHBOURS
) -> DataFrame:
    """For each community, rank the configured communities by cosine similarity of label counts.

    Sparse dot products are computed against the configured communities only, so the work per
    community is bounded by the size of that list, regardless of the total number of communities.
    """
    vectors = materialize(
        image_labels(labels)
        .groupBy("subreddit", "label")
        .agg(count("*").alias("weight"))
    )
    weight = col("weight").cast("double")
    norms = vectors.groupBy("subreddit").agg(sqrt(F.sum(weight * weight)).alias("norm"))
    configured = communities.select(prefixed_name(col("community")).alias("subreddit"))
    candidates = lookup_join(
        vectors, norms.join(configured, "subreddit"), ["subreddit"]
    ).select(
        "label",
        col("subreddit").alias("neighbour"),
        col("weight").alias("neighbour_weight"),
        col("norm").alias("neighbour_norm"),
    )
    # Range partitioning co-locates each vector's rows, so products are partially aggregated before
    # the shuffle, while still splitting very large vectors across partitions.
    similarities = (
        lookup_join(
            vectors.repartitionByRange("subreddit", "label"), candidates, ["label"]
        )
        .filter(col("subreddit") != col("neighbour"))
        .groupBy("subreddit", "neighbour", "neighbour_norm")
        .agg(
            F.sum(weight * col("neighbour_weight")).alias("product"),
            count("*").alias("n_shared_labels"),
        )
        .join(norms, "subreddit")
        .withColumn("cosine", col("product") / (col("norm") * col("neighbour_norm")))
    )
    order_by = [F.round("cosine", 9).desc(), "neighbour"]
    nearest = top_per_group(
        similarities, ["subreddit"], order_by, limit, "neighbour_rank"
    )
    return nearest.select(
        "subreddit", "neighbour_rank", "neighbour", "cosine", "n_shared_labels"
    )


def group_labels_into_themes(labels: DataFrame) -> DataFrame:
    """Cluster labels that often co-occur into themes, each named after its most frequent label."""
    post_labels = materialize(image_labels(labels).drop("score"))
    n_union = col("n_a") + col("n_b") - col("n_both")
    pairs = label_pairs(post_labels)
    edges = pairs.filter(col("n_both") * THEME_MIN_OVERLAP_DIVISOR >= n_union)
    components = connected_components(edges.select("label_a", "label_b")).toDF(
        "label", "group"
    )
    members = Lookup(
        label_counts(post_labels)
        .join(components, "label", "left")
        .withColumn("group", coalesce("group", "label")),
        ["label"],
    )
    themes = members.rows.groupBy("group").agg(
        min_by("label", struct(-col("n_images"), "label")).alias("theme"),
        count("*").alias("theme_size"),
    )
    image_counts = members.join(post_labels).groupBy("group")
    image_counts = image_counts.agg(count_distinct(*POST_KEY).alias("theme_images"))
    return lookup_join(
        members.rows, themes.join(image_counts, "group"), ["group"]
    ).drop("group")


def labelled_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of media posts and their labels, and return its contents."""
    table = VersionedTable(
        spark, output or new_output_path(spark, "labelled-posts"), LABELLED_POST
    )
    posts = load(spark, data_dir, "posts")
    labels = load(spark, data_dir, "image_labels")
    table.replace(attach_labels_to_posts(posts, labels))
    return table.read()


def top_labels_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent image labels in each community."""
    return rank_labels_by_community(load(spark, data_dir, "image_labels"))


def label_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upvote and comment metrics for each label."""
    return compute_label_engagement(
        load(spark, data_dir, "posts"), load(spark, data_dir, "image_labels")
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence metrics for label pairs."""
    return compute_label_cooccurrence(load(spark, data_dir, "image_labels"))


def label_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month post counts for each label."""
    return compute_monthly_trend(
        load(spark, data_dir, "posts"), load(spark, data_dir, "image_labels")
    )


def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each community, return the five configured communities with the most similar labels."""
    labels = load(spark, data_dir, "image_labels")
    return find_similar_communities(labels, load(spark, data_dir, "communities"))


def label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each label to a theme."""
    return group_labels_into_themes(load(spark, data_dir, "image_labels"))
