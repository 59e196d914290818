"""Validate, load and recover post files that may contain malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, when

from postlake.operators.joins import Lookup
from postlake.operators.parsing import (
    BLANK,
    MALFORMED,
    WELL_FORMED,
    parse_array_files,
    parse_lines,
    valid_messages,
)
from postlake.operators.posts import has_image, has_key, is_routed, route_posts
from postlake.operators.ranking import latest_per_key
from postlake.schemas import (
    LONG,
    POST,
    POST_COLUMNS,
    POST_KEY,
    STRING,
    concat_schemas,
    record,
)
from postlake.sinks.objects import write_line_files
from postlake.sinks.post_files import append_json_lines
from postlake.sinks.tables import append_table, read_table
from postlake.sinks.topics import publish_posts
from postlake.sources.datasets import load
from postlake.sources.post_files import read_json_lines
from postlake.workspace import materialize, new_output_path, scratch_scope

LOADED_LINE = concat_schemas(record(file_name=STRING, line_no=LONG), POST)
QUARANTINED_LINE = record(
    file_name=STRING, line_no=LONG, outcome=STRING, raw_line=STRING
)


def unpack_post_files(lines: DataFrame, output_dir: str) -> None:
    """Reconstruct post files in ``output_dir`` from a DataFrame of their lines."""
    write_line_files(lines, output_dir)


def validate_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by category and flag whether a load would accept the file."""
    state = col("line_state")
    is_malformed = state == MALFORMED
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(state == BLANK).alias("n_blank"),
            count_if(is_malformed).alias("n_malformed"),
            F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
            count_if(is_routed()).alias("n_routed"),
            count_if((state == WELL_FORMED) & ~is_routed()).alias("n_unrouted"),
            count_if(has_image()).alias("n_images"),
            (count_if(is_malformed) == 0).alias("accepted"),
        )
    )


def accepted_posts(
    lines: DataFrame, rejected_path: str | None = None
) -> tuple[DataFrame, Lookup]:
    """Return the routed posts from files with no malformed lines, and a lookup of rejected files.

    Each rejected file has ``n_malformed`` and one ``example_line``. Lines are parsed only once.
    """
    is_malformed = col("line_state") == MALFORMED
    malformed_line = when(is_malformed, col("line_text")).alias("bad_line")
    malformed_or_routed = parse_lines(lines).filter(is_malformed | is_routed())
    parsed = materialize(
        malformed_or_routed.select("file_name", malformed_line, *POST_COLUMNS)
    )
    malformed_files = (
        parsed.filter(col("bad_line").isNotNull())
        .groupBy("file_name")
        .agg(count("*").alias("n_malformed"), F.min("bad_line").alias("example_line"))
    )
    rejected = Lookup(malformed_files, ["file_name"], rejected_path)
    accepted = rejected.join(parsed.drop("bad_line"), "anti")
    # Callers read the posts several times, so materialize a shuffle join to avoid recomputing it.
    return (
        route_posts(accepted if rejected.keys_fit_broadcast else materialize(accepted)),
        rejected,
    )


def run_lenient_load(lines: DataFrame, posts_table: str, quarantine_path: str) -> None:
    """Append routed posts with file name and line number, and quarantine other non-blank lines."""
    state = col("line_state")
    outcome = when(state == MALFORMED, MALFORMED).otherwise("unrouted")
    with scratch_scope():
        parsed = materialize(
            parse_lines(lines)
            .filter(state != BLANK)
            .withColumns(
                {"outcome": outcome, "raw_line": when(~is_routed(), col("line_text"))}
            )
            .drop("line_text", "line_state")
        )
        append_table(parsed.filter(is_routed()).select(*LOADED_LINE.names), posts_table)
        append_table(
            parsed.filter(~is_routed()).select(*QUARANTINED_LINE.names), quarantine_path
        )


def run_array_recovery(
    files: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Convert JSON array files to deduplicated JSON Lines and quarantine malformed files.

    Returns each distinct post with its occurrence count and the first file that contains it.
    """
    is_malformed = col("posts").isNull()
    parsed = materialize(
        parse_array_files(files).withColumn(
            "file_text", when(is_malformed, col("file_text"))
        )
    )
    append_table(parsed.filter(is_malformed).drop("posts"), quarantine_path)
    recovered = materialize(
        parsed.select("file_name", inline("posts"))
        .groupBy(*POST_COLUMNS)
        .agg(count("*").alias("n_copies"), F.min("file_name").alias("first_file"))
    )
    append_json_lines(recovered.select(*POST_COLUMNS), output_path)
    return recovered


def run_republishing(lines: DataFrame, messages: DataFrame, topic: str) -> None:
    """Publish the latest version of each post that appears in the files but in no valid message."""
    published_keys = valid_messages(messages).select(*POST_KEY).distinct()
    file_posts = parse_lines(lines).filter(has_key()).select(*LOADED_LINE.names)
    latest_posts = latest_per_key(file_posts, POST_KEY, ["file_name", "line_no"])
    publish_posts(latest_posts.join(published_keys, list(POST_KEY), "anti"), topic)


def validate_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending post files without loading them."""
    return validate_files(load(spark, data_dir, "post_lines"))


def load_post_files_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending post files line by line and return the loaded and quarantined rows."""
    output_dir = new_output_path(spark, "lenient-load")
    posts_table = f"{output_dir}/posts"
    quarantine_path = f"{output_dir}/quarantine"
    run_lenient_load(load(spark, data_dir, "post_lines"), posts_table, quarantine_path)
    loaded = read_table(spark, posts_table, LOADED_LINE).withColumn(
        "outcome", lit("loaded")
    )
    quarantined = read_table(spark, quarantine_path, QUARANTINED_LINE)
    combined = loaded.unionByName(quarantined, allowMissingColumns=True)
    return combined.select("file_name", "line_no", "outcome", *POST_COLUMNS, "raw_line")


def recover_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy JSON array files to JSON Lines and return the distinct posts."""
    output_dir = new_output_path(spark, "recovery")
    files = load(spark, data_dir, "array_files")
    return run_array_recovery(files, f"{output_dir}/posts", f"{output_dir}/quarantine")


def republish_lost_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish posts with missing or corrupt messages to a new topic and return them."""
    topic = new_output_path(spark, "topic")
    lines = load(spark, data_dir, "post_lines")
    run_republishing(lines, load(spark, data_dir, "topic_messages"), topic)
    return read_json_lines(spark, topic)
