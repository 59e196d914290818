"""Transform crawled submissions into posts.

The crawler fetches a submission many times. Each row is one *snapshot*; the latest one is used.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    struct,
    when,
)

from postlake.functions.names import COMMUNITY_PREFIX, community_name
from postlake.functions.posts import (
    epoch_seconds,
    is_image_url,
    post_id,
    preview_source,
    preview_url,
)
from postlake.operators.columns import single_row_df
from postlake.operators.joins import Lookup, lookup_join
from postlake.operators.ranking import latest_per_key, top_per_group
from postlake.schemas import LINK, MEDIA, QUESTION, SELF
from postlake.session import built_once

# Default number of submissions to harvest per community.
DEFAULT_LIMIT = 200

# Longer community lists use a semi join instead of predicate pushdown.
MAX_PUSHED_COMMUNITIES = 10_000

_SNAPSHOT_ORDER = ("fetched_at", "subreddit", "ups")

NO_TYPE = "none"
PINNED = "pinned"

# Unprefixed community names, as a collection or a DataFrame with a ``community`` column.
Communities = Collection[str] | DataFrame


def community_table(spark: SparkSession, communities: Communities) -> DataFrame:
    """Return community names as a DataFrame with a single ``community`` column."""
    if isinstance(communities, DataFrame):
        return communities.select("community")
    if isinstance(communities, str):
        raise TypeError("communities must be a collection of names, not one name")
    names = lit(sorted(set(communities))).cast("array<string>")
    return single_row_df(spark, community=explode(names))


@built_once
def _classification_columns() -> tuple[Column, ...]:
    """Build the columns for a snapshot's first matching rule and its drop reason, if any."""
    is_self = col("is_self")
    url = col("url")
    preview = col("preview")
    has_preview = url.isNotNull() & preview["images"].isNotNull()
    rules = [
        (is_self & col("selftext").isNotNull(), SELF, col("selftext")),
        (is_self, QUESTION, col("title")),
        (has_preview, MEDIA, preview_url(preview)),
        (url.isNotNull() & col("media").isNotNull(), MEDIA, url),
        (is_image_url(url), MEDIA, url),
        (url.isNotNull(), LINK, url),
    ]
    rule_no = post_type = content = F
    for number, (condition, rule_type, rule_content) in enumerate(rules, start=1):
        rule_no = rule_no.when(condition, number)
        post_type = post_type.when(condition, rule_type)
        content = content.when(condition, rule_content)

    is_outbound = ~is_self.eqNullSafe(True)
    drop_reason = (
        when(col("pinned"), PINNED)
        .when(
            is_outbound & has_preview & preview_source(preview).isNull(), "no_preview"
        )
        .when(is_outbound & url.isNull(), "no_content")
        .when(col("author").isNull(), "no_author")
        .when(col("title").isNull(), "no_title")
        .when(epoch_seconds(col("created")).isNull(), "no_created")
    )
    return (
        rule_no.otherwise(len(rules) + 1).alias("rule_no"),
        post_type.otherwise(NO_TYPE).alias("type"),
        content.alias("content"),
        drop_reason.alias("drop_reason"),
    )


def classify(submissions: DataFrame) -> DataFrame:
    """Add ``rule_no``, ``type``, ``content`` and ``drop_reason`` to each snapshot.

    The raw body, media and preview fields are dropped to keep them out of downstream shuffles.
    """
    return submissions.select(
        "permalink",
        "fetched_at",
        col("subreddit_name_prefixed").alias("subreddit"),
        col("author.name").alias("author"),
        "title",
        "created",
        "ups",
        "num_comments",
        *_classification_columns(),
    )


def get_latest_snapshots(
    snapshots: DataFrame, group_by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the latest snapshot of each submission within each ``group_by`` group."""
    return latest_per_key(
        snapshots, [*group_by, "permalink"], ["fetched_at"], **aggregates
    )


def with_community(df: DataFrame) -> DataFrame:
    """Add ``community``, the ``subreddit`` name without its prefix."""
    return df.withColumn("community", community_name(col("subreddit")))


def top_per_community(
    classified: DataFrame, limit: int = DEFAULT_LIMIT, group_by: Sequence[str] = ()
) -> DataFrame:
    """Keep each community's most upvoted submissions, adding ``community`` and ``list_rank``."""
    order_by = [desc_nulls_last("ups"), "permalink"]
    return top_per_group(
        with_community(classified),
        [*group_by, "community"],
        order_by,
        limit,
        "list_rank",
    )


def drop_pinned(classified: DataFrame) -> DataFrame:
    """Remove pinned submissions."""
    return classified.filter(~col("drop_reason").eqNullSafe(PINNED))


def drop_unusable(classified: DataFrame) -> DataFrame:
    """Remove submissions that have a ``drop_reason``, including pinned ones."""
    return classified.filter(col("drop_reason").isNull())


def project_posts(classified: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` and the ten post columns from classified submissions."""
    return classified.select(
        *leading_columns,
        epoch_seconds(col("created")).alias("date_iso"),
        "author",
        "type",
        "title",
        "subreddit",
        "content",
        col("permalink").alias("link"),
        "num_comments",
        col("ups").alias("upvotes"),
        post_id(col("title"), col("created")).alias("id"),
    )


def current_posts(submissions: DataFrame) -> DataFrame:
    """Return one post for each submission whose latest snapshot is usable."""
    return project_posts(
        drop_unusable(get_latest_snapshots(classify(submissions).drop("rule_no")))
    )


def filter_by_communities(
    submissions: DataFrame, communities: Communities
) -> DataFrame:
    """Filter snapshots to the given communities, using predicate pushdown for short lists."""
    subreddit = col("subreddit_name_prefixed")
    communities_df = community_table(submissions.sparkSession, communities).dropna()
    names = [
        row.community
        for row in communities_df.limit(MAX_PUSHED_COMMUNITIES + 1).collect()
    ]
    if len(names) > MAX_PUSHED_COMMUNITIES:
        with_join_key = submissions.withColumn("community", community_name(subreddit))
        return lookup_join(with_join_key, communities_df, ["community"], "semi").drop(
            "community"
        )
    unprefixed = [name for name in names if not name.startswith(COMMUNITY_PREFIX)]
    return submissions.filter(
        subreddit.isin([COMMUNITY_PREFIX + n for n in names] + unprefixed)
    )


def _drop_superseded(latest: DataFrame, submissions: DataFrame) -> DataFrame:
    """Drop snapshots that have a newer one in ``submissions``, scanning only two of its columns."""
    candidates = Lookup(latest, ["permalink"])
    fetch_times = candidates.join(submissions.select("permalink", "fetched_at"), "semi")
    last_seen = fetch_times.groupBy("permalink").agg(
        F.max("fetched_at").alias("last_seen")
    )
    is_latest = col("fetched_at").eqNullSafe(col("last_seen"))
    return (
        candidates.rows.join(last_seen, "permalink").filter(is_latest).drop("last_seen")
    )


def get_latest_ranking_columns(
    classified: DataFrame, group_by: Sequence[str] = (), seen: Observation | None = None
) -> DataFrame:
    """Return only the ranking columns of each submission's latest snapshot.

    Once the result is computed, the ``seen`` observation holds ``most_sightings``, the maximum
    snapshot count of any submission.
    """
    projected = classified.select(*group_by, "permalink", *_SNAPSHOT_ORDER)
    latest = get_latest_snapshots(projected, group_by, n_sightings=count("*"))
    if seen:
        latest = latest.observe(seen, F.max("n_sightings").alias("most_sightings"))
    return latest.drop("n_sightings")


def build_top_lists(
    ranking_df: DataFrame,
    classified: DataFrame,
    limit: int,
    group_by: Sequence[str] = (),
    seen: Observation | None = None,
) -> DataFrame:
    """Rank submissions, then join back the other columns so only the top rows' text is shuffled.

    Given ``seen`` from :func:`get_latest_ranking_columns`, the join recounts snapshots only if a
    submission has enough to need salting. With ``group_by`` set, the observed counts are per group
    and cannot be used for this check.
    """
    snapshot_key = struct(*_SNAPSHOT_ORDER)
    top_ranked = top_per_community(ranking_df, limit, group_by).select(
        "permalink", snapshot_key.alias("standing"), "community", "list_rank"
    )
    matched = lookup_join(
        classified,
        top_ranked,
        ["permalink"],
        most_per_key=lambda: (
            seen.get["most_sightings"] if seen and not group_by else None
        ),
    ).filter(snapshot_key == col("standing"))
    return get_latest_snapshots(matched.drop("standing"), group_by)


def top_submissions(
    submissions: DataFrame,
    limit: int = DEFAULT_LIMIT,
    communities: Communities | None = None,
) -> DataFrame:
    """Return classified top submissions for some or all communities, including unusable ones."""
    filtered = (
        submissions
        if communities is None
        else filter_by_communities(submissions, communities)
    )
    classified = classify(filtered).drop("rule_no")
    observation = Observation()
    ranking_df = get_latest_ranking_columns(classified, seen=observation)
    if communities is not None:
        ranking_df = _drop_superseded(ranking_df, submissions)
    return build_top_lists(ranking_df, classified, limit, seen=observation)


def top_posts(
    submissions: DataFrame,
    limit: int = DEFAULT_LIMIT,
    communities: Communities | None = None,
) -> DataFrame:
    """Return each community's top posts, with a ``community`` column.

    Pinned and unusable submissions count towards ``limit``, so a community may have fewer posts.
    """
    top_ranked = top_submissions(submissions, limit, communities)
    return project_posts(drop_unusable(top_ranked), "community")
