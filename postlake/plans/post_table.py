"""Maintenance and export jobs for the posts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from postlake.functions.posts import digest
from postlake.operators.joins import Lookup
from postlake.operators.parsing import BLANK, MALFORMED, parse_lines
from postlake.operators.posts import (
    paginate_by_community,
    has_key,
    is_routed,
    merge_duplicates,
)
from postlake.operators.ranking import latest_per_key
from postlake.plans.post_files import QUARANTINED_LINE
from postlake.schemas import LONG, POST, POST_COLUMNS, POST_KEY, STRING, extend_schema
from postlake.sinks.post_files import write_delimited
from postlake.sinks.tables import append_table, read_table
from postlake.sinks.versioned import MergedTable, replace_table
from postlake.sources.datasets import load
from postlake.sources.post_files import read_delimited
from postlake.workspace import materialize, new_output_path, scratch_scope

COMPACTED_POST = extend_schema(POST, n_rows=LONG)
MERGED_POST = extend_schema(POST, merge_action=STRING)


def run_compaction(posts: DataFrame, output_path: str, keyless_path: str) -> DataFrame:
    """Write and return the deduplicated posts. Rows without a key go to ``keyless_path``."""
    replace_table(posts.filter(~has_key()).select(*POST_COLUMNS), keyless_path)
    return replace_table(
        merge_duplicates(posts).select(*COMPACTED_POST.names), output_path
    )


def _upsert_by_join(target: DataFrame, updates: DataFrame) -> DataFrame:
    values = struct(*(name for name in POST_COLUMNS if name not in POST_KEY))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        target.select(*POST_KEY, values.alias("old"))
        .join(updates.select(*POST_KEY, values.alias("new")), list(POST_KEY), "full")
        .select(
            *POST_KEY, coalesce(new, old).alias("values"), action.alias("merge_action")
        )
        .select("*", "values.*")
        .select(*MERGED_POST.names)
    )


def upsert_posts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key, recording each row's outcome in ``merge_action``.

    If the update keys are small enough to broadcast, unmatched target rows are not shuffled.
    """
    lookup = Lookup(updates.select(*POST_COLUMNS), POST_KEY)
    if not lookup.keys_fit_broadcast:
        return _upsert_by_join(target, lookup.rows)
    unmatched = lookup.join(target, "anti").withColumn("merge_action", lit("unchanged"))
    return _upsert_by_join(lookup.join(target, "semi"), lookup.rows).unionByName(
        unmatched
    )


def run_merge(lines: DataFrame, target_path: str, quarantine_path: str) -> DataFrame:
    """Upsert routed posts from numbered file lines into a compacted table and return it.

    The latest record per post is used, ordered by file name and line number. Malformed lines and
    posts without a key are quarantined; rerunning the merge does not duplicate them.
    """
    spark = lines.sparkSession
    state = col("line_state")
    reject_reason = when(state == MALFORMED, MALFORMED).when(~has_key(), "no_key")
    target = read_table(spark, target_path, POST)
    with scratch_scope():
        parsed = materialize(
            parse_lines(lines)
            .filter(state != BLANK)
            .withColumns(
                {
                    "outcome": reject_reason,
                    "raw_line": when(~has_key(), col("line_text")),
                }
            )
            .withColumn("keyed", has_key())
            .drop("line_text", "line_state"),
            split_by="keyed",
        )
        quarantine_table = MergedTable(
            spark, quarantine_path, QUARANTINED_LINE, DataFrame.distinct
        )
        quarantine_table.merge(parsed.filter(~col("keyed")))
        valid = parsed.filter(col("keyed") & is_routed()).drop(
            "outcome", "raw_line", "keyed"
        )
        updates = latest_per_key(valid, POST_KEY, ["file_name", "line_no"])
        return replace_table(upsert_posts(target, updates), target_path)


def compact_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate rows left in the posts table by reruns and return the compacted table."""
    output_dir = new_output_path(spark, "compaction")
    return run_compaction(
        load(spark, data_dir, "posts"), f"{output_dir}/posts", f"{output_dir}/keyless"
    )


def merge_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted posts table, merge the pending post files into it and return it."""
    output_dir = new_output_path(spark, "merge")
    target_path = f"{output_dir}/posts"
    append_table(
        merge_duplicates(load(spark, data_dir, "posts")).select(*POST_COLUMNS),
        target_path,
    )
    return run_merge(
        load(spark, data_dir, "post_lines"), target_path, f"{output_dir}/quarantine"
    )


def export_posts_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all posts as delimited files for downstream tools and read them back."""
    output_dir = new_output_path(spark, "export")
    write_delimited(load(spark, data_dir, "posts"), output_dir)
    return read_delimited(spark, output_dir)


def post_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each row of the posts table as a human-readable string."""
    return load(spark, data_dir, "posts").select("id", digest().alias("digest"))


def group_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the routed posts of each community, oldest first."""
    return paginate_by_community(load(spark, data_dir, "posts").filter(is_routed()))
