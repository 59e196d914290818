"""Per-image label sets and co-occurrence counts, deduplicated across reruns and letter case."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from postlake.operators.joins import Lookup, lookup_join, salted_join
from postlake.schemas import POST_KEY
from postlake.workspace import materialize

# One load produces about ten labels per image, so only a widely shared id exceeds this limit.
MAX_EXPANDED_LABELS = 64

_PAIR = ("label_a", "label_b")


def normalise_labels(labels: DataFrame) -> DataFrame:
    """Keep rows with a non-empty description and add it in lower case as ``label``."""
    return labels.filter(col("description") != "").withColumn(
        "label", lower("description")
    )


def image_labels(labels: DataFrame) -> DataFrame:
    """Return each distinct ``subreddit``, ``id`` and ``label`` with its highest ``score``."""
    valid_labels = normalise_labels(labels).filter(col("subreddit").isNotNull())
    return valid_labels.groupBy(*POST_KEY, "label").agg(F.max("score").alias("score"))


def join_post_labels(labels: DataFrame, posts: DataFrame) -> DataFrame:
    """Join deduplicated posts to their labels, giving one row per post and distinct ``label``."""
    post_labels = normalise_labels(labels).select(*POST_KEY, "label").dropna()
    return lookup_join(post_labels, posts, POST_KEY).distinct()


def label_counts(labels: DataFrame) -> DataFrame:
    """Return ``n_images`` for each label in the output of :func:`image_labels`."""
    return labels.groupBy("label").agg(count("*").alias("n_images"))


def _pairs_by_expansion(labels: DataFrame) -> DataFrame:
    """Count label pairs on low-cardinality images, exploding each distinct label set only once."""
    subsequent_labels = F.slice("labels", col("index") + 2, size("labels"))
    return (
        labels.groupBy(*POST_KEY)
        .agg(sort_array(collect_list("label")).alias("labels"))
        .groupBy("labels")
        .agg(count("*").alias("n_alike"))
        .select("*", posexplode("labels").alias("index", "label_a"))
        .select("n_alike", "label_a", explode(subsequent_labels).alias("label_b"))
        .groupBy(*_PAIR)
        .agg(F.sum("n_alike").alias("n_both"))
    )


def _rename_pair_side(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed({"label": f"label_{side}", "n_crowded": f"n_{side}"})


def _pairs_within_overlaps(rare_labels: DataFrame) -> DataFrame:
    """Generate each image's label pairs only within its intersections with other images.

    Each label occurs on few images, which bounds the intersections. If an image's intersections
    would generate more pairs than its full label set, they are merged into one group.
    """
    other_images = rare_labels.select("label", xxhash64(*POST_KEY).alias("overlap"))
    shared = rare_labels.join(other_images, "label").filter(
        col("overlap") != xxhash64(*POST_KEY)
    )
    shared = materialize(shared)
    overlap_sizes = shared.groupBy(*POST_KEY, "overlap").count()
    costs = overlap_sizes.groupBy(*POST_KEY).agg(F.sum(F.pow("count", 2)).alias("cost"))
    costs = costs.join(rare_labels.groupBy(*POST_KEY).count(), list(POST_KEY))
    overlap_id = when(col("cost") < F.pow("count", 2), col("overlap")).otherwise(0)
    members = lookup_join(shared, costs, POST_KEY).withColumn("overlap", overlap_id)
    join_keys = [*POST_KEY, "overlap"]
    members = materialize(members.select(*join_keys, "label").distinct())
    pairs = salted_join(
        _rename_pair_side(members, "a"),
        _rename_pair_side(members, "b"),
        join_keys,
        "inner",
        MAX_EXPANDED_LABELS,
    )
    return pairs.filter("label_a < label_b")


def _pairs_on_high_cardinality_images(
    labels: DataFrame, known_pairs: DataFrame, threshold: int
) -> DataFrame:
    """Return one row per high-cardinality image and label pair, pruning pairs that cannot recur.

    A label is rare if it is on at most ``threshold`` high-cardinality images. Its pairs can recur
    only on low-cardinality images, which are looked up in ``known_pairs``, or where two
    high-cardinality images overlap. Only labels above the threshold are paired with every
    recurring label on their images.
    """
    frequencies = labels.groupBy("label").agg(count("*").alias("n_crowded"))
    with_counts = materialize(lookup_join(labels, frequencies, ["label"]))
    a = _rename_pair_side(with_counts, "a")
    b = _rename_pair_side(with_counts, "b")
    matched_on_a = lookup_join(
        known_pairs, a.filter(f"n_a <= {threshold}"), ["label_a"]
    )
    matched_on_b = lookup_join(known_pairs, b.filter("n_b = 1"), ["label_b"])
    candidates = (
        lookup_join(matched_on_a, b, [*POST_KEY, "label_b"]),
        lookup_join(
            matched_on_b, a.filter(f"n_a > {threshold}"), [*POST_KEY, "label_a"]
        ),
        _pairs_within_overlaps(
            with_counts.filter(col("n_crowded").between(2, threshold)).drop("n_crowded")
        ),
        salted_join(
            a.filter("n_a > 1"),
            b.filter(f"n_b > {threshold}"),
            POST_KEY,
            "inner",
            threshold,
        ),
    )
    sorted_pair = least(*_PAIR).alias("label_a"), greatest(*_PAIR).alias("label_b")
    pairs = reduce(
        DataFrame.union, (df.select(*POST_KEY, *sorted_pair) for df in candidates)
    )
    return pairs.filter("label_a != label_b").distinct().select(*_PAIR)


def label_pairs(
    labels: DataFrame, max_expanded: int = MAX_EXPANDED_LABELS
) -> DataFrame:
    """Count co-occurrences of each label pair that appears on at least two images.

    Returns ``label_a`` < ``label_b``, their co-occurrence count ``n_both`` and their individual
    counts ``n_a`` and ``n_b``. An image with more than ``max_expanded`` labels is
    *high-cardinality*. It is counted like any other, but its labels are never collected in one
    task or exploded into all possible pairs.
    """
    labels = labels.select(*POST_KEY, "label")
    cardinalities = labels.groupBy(*POST_KEY).agg(count("*").alias("n_labels"))
    high_card_images = Lookup(
        cardinalities.filter(col("n_labels") > max_expanded), POST_KEY
    )
    if high_card_images.n_rows:
        low_card_pairs = materialize(
            _pairs_by_expansion(high_card_images.join(labels, "anti"))
        )
        high_card_labels = high_card_images.join(labels, "semi")
        high_card_pairs = _pairs_on_high_cardinality_images(
            high_card_labels, low_card_pairs, max(max_expanded, 1)
        )
        all_pairs = low_card_pairs.union(high_card_pairs.withColumn("n_both", lit(1)))
        pairs = all_pairs.groupBy(*_PAIR).agg(F.sum("n_both").alias("n_both"))
    else:
        pairs = _pairs_by_expansion(labels)

    counts = Lookup(label_counts(labels), ["label"])
    pairs = pairs.filter(col("n_both") >= 2)
    for side in "ab":
        with_counts = counts.join(
            pairs.withColumnRenamed(f"label_{side}", "label"), costly=True
        )
        pairs = with_counts.withColumnsRenamed(
            {"label": f"label_{side}", "n_images": f"n_{side}"}
        )
    return pairs.select(*_PAIR, "n_both", "n_a", "n_b")
