"""Writers that export posts as UTF-8 text: JSON Lines, JSON arrays and delimited files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
)

from postlake.functions.names import partition_value, visible_segment
from postlake.functions.posts import KEEP_NULL_FIELDS
from postlake.schemas import LONG, POST_COLUMNS, STRING, record
from postlake.session import tune_for_small_files
from postlake.sinks.objects import write_objects
from postlake.sinks.tables import append_files

ARRAY_FILE_SUFFIX = ".json"

# Schema of the delimited export, in column order. ``date`` is the post's ``date_iso``.
DELIMITED_POST = record(
    subreddit=STRING,
    type=STRING,
    title=STRING,
    upvotes=LONG,
    num_comments=LONG,
    content=STRING,
    author=STRING,
    date=LONG,
)
# An explicit line separator prevents the reader from rewriting carriage returns inside values.
DELIMITED_OPTIONS = {"sep": "|", "header": True, "escape": '"', "lineSep": "\n"}
# Multiline values make these files non-splittable, so limit their size.
DELIMITED_ROWS_PER_FILE = 1_000_000


def append_json_lines(rows: DataFrame, folder: str, token: str | None = None) -> None:
    """Append one JSON object per row, including null fields. A ``token`` makes this idempotent."""
    append_files(rows, folder, "json", token, **KEEP_NULL_FIELDS)


def append_community_json_lines(posts: DataFrame, folder: str) -> None:
    """Append posts as JSON Lines, partitioned by ``community``."""
    partition_col = partition_value(col("community")).alias("community")
    writer = posts.select(partition_col, *POST_COLUMNS).write.partitionBy("community")
    with tune_for_small_files(posts.sparkSession):
        writer.mode("append").options(**KEEP_NULL_FIELDS).json(folder)


def write_json_arrays(
    top_posts: DataFrame, communities: DataFrame, folder: str
) -> None:
    """Write each community's posts to ``<community>.json`` as an array, by descending upvotes.

    A community's posts are collected into one value, so the input must be a bounded top-N list.
    """
    upvotes = col("upvotes")
    sortable_post = struct(
        upvotes.isNull().alias("no_votes"),
        bitwise_not(upvotes).alias("falling_votes"),
        "link",
        struct(*POST_COLUMNS).alias("post"),
    )
    json_array = to_json(
        sort_array(collect_list(sortable_post))["post"], KEEP_NULL_FIELDS
    )
    arrays_df = top_posts.groupBy("community").agg(json_array.alias("array"))
    files = communities.join(arrays_df, "community", "left").select(
        concat(visible_segment(col("community")), lit(ARRAY_FILE_SUFFIX)).alias(
            "file_path"
        ),
        coalesce("array", lit("[]")).cast("binary").alias("body"),
    )
    write_objects(files, folder)


def write_delimited(posts: DataFrame, folder: str) -> None:
    """Append posts as pipe-delimited files with headers, excluding ``id`` and ``link``."""
    export_df = posts.withColumnRenamed("date_iso", "date").select(
        *DELIMITED_POST.fieldNames()
    )
    writer = export_df.write.mode("append").option(
        "maxRecordsPerFile", DELIMITED_ROWS_PER_FILE
    )
    writer.options(**DELIMITED_OPTIONS).csv(
        folder, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
