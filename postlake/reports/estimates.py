"""Approximate table-wide statistics computed from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from postlake.functions.calendar import utc_month
from postlake.functions.names import community_name
from postlake.functions.text import word_bigrams, words
from postlake.operators.columns import single_row_df, with_column_once
from postlake.operators.posts import is_dated, merge_duplicates
from postlake.operators.submissions import get_latest_snapshots
from postlake.schemas import BINARY, DATE, LONG, STRING, record
from postlake.sinks.versioned import NO_TOKEN, MergedTable
from postlake.sources.datasets import load
from postlake.workspace import materialize_with_metrics, new_output_path

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error below 1%.
SKETCH_PRECISION = 14
# The rank error of a quantile estimate is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A phrase is frequent if it appears in at least 1 / FREQUENT_PHRASE_DIVISOR of all titles.
FREQUENT_PHRASE_DIVISOR = 500

AUTHOR_SKETCH = record(subreddit=STRING, month_start=DATE, n_rows=LONG, authors=BINARY)
_SKETCH_KEY = ("subreddit", "month_start")


def _with_grand_total(
    grouped: GroupedData, df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by group and add a grand total. Unlike rollup, empty input still yields a total."""
    return grouped.agg(*agg_exprs).unionByName(
        df.agg(*agg_exprs), allowMissingColumns=True
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy(*_SKETCH_KEY).agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("authors").alias("authors")
    )


def author_sketches(spark: SparkSession, path: str) -> MergedTable:
    """Open a table with one HyperLogLog sketch of authors per community and month."""
    return MergedTable(spark, path, AUTHOR_SKETCH, _merge_sketches)


def add_to_author_sketches(
    posts: DataFrame, sketches: MergedTable, token: str = NO_TOKEN
) -> None:
    """Merge new posts into the sketches, unless the idempotency token was already applied."""
    # Hash the author because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("author"), SKETCH_PRECISION)
    sketches.merge(
        posts.dropna(subset=["subreddit", "author"])
        .filter(is_dated())
        .groupBy("subreddit", utc_month(col("date_iso")).alias("month_start"))
        .agg(count("*").alias("n_rows"), sketch.alias("authors")),
        token,
    )


def distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per community and month, with subtotals and a grand total."""
    n_rows = coalesce(F.sum("n_rows"), lit(0)).alias("n_rows")
    estimate = hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors")
    grouped = sketches.groupingSets(
        [_SKETCH_KEY, ["subreddit"], ["month_start"]], *_SKETCH_KEY
    )
    return _with_grand_total(grouped, sketches, n_rows, estimate)


def vote_quantiles(submissions: DataFrame) -> DataFrame:
    """Estimate quantiles of the latest upvotes per community. A null key marks the grand total."""
    community = community_name(col("subreddit_name_prefixed")).alias("community")
    quantiles = percentile_approx("ups", list(QUANTILES.values()), QUANTILE_ACCURACY)
    latest = get_latest_snapshots(
        submissions.select("permalink", "fetched_at", community, "ups")
    )
    # The aggregates ignore this null row, but it guarantees a grand total when there are no votes.
    placeholder = single_row_df(
        submissions.sparkSession, community=lit(None), ups=lit(None)
    )
    return (
        latest.select("community", "ups")
        .union(placeholder)
        .rollup("community")
        .agg(
            count("ups").alias("n_submissions"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            grouping("community").alias("is_total"),
        )
        .filter("n_submissions > 0 OR is_total = 1")
        .drop("is_total")
    )


def frequent_phrases(
    posts: DataFrame, divisor: int = FREQUENT_PHRASE_DIVISOR
) -> DataFrame:
    """Find word bigrams that appear in at least ``1 / divisor`` of all titles.

    Map-side partial aggregation before the shuffle keeps exact counts inexpensive.
    """
    titles, metrics = materialize_with_metrics(
        merge_duplicates(posts).select("title").dropna()
    )
    return (
        with_column_once(titles, "words", words(col("title")))
        .select(explode(array_distinct(word_bigrams(col("words")))).alias("phrase"))
        .groupBy("phrase")
        .agg(count("*").alias("approx_posts"))
        .withColumn("n_titles", lit(metrics["n_rows"]).cast("long"))
        .filter(col("approx_posts") * divisor >= col("n_titles"))
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store author sketches of the posts table and estimate distinct authors from them."""
    sketches = author_sketches(spark, new_output_path(spark, "author-sketches"))
    add_to_author_sketches(load(spark, data_dir, "posts"), sketches)
    return distinct_authors(sketches.read())


def approx_upvote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of submission upvotes in each community."""
    return vote_quantiles(load(spark, data_dir, "submissions"))


def approx_frequent_title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent word bigrams in post titles."""
    return frequent_phrases(load(spark, data_dir, "posts"))
