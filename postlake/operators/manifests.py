"""Training manifests: lines of ``<uri>|<label>`` without header or quoting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    lit,
    lower,
    nullif,
    substr,
    substring_index,
    trim,
    when,
)

from postlake.functions.names import STORE_SCHEME
from postlake.functions.pictures import is_readable
from postlake.operators.joins import lookup_join

SEPARATOR = "|"


def unlabelled_line(uri: Column) -> Column:
    """Return a manifest line with an empty label, for manual annotation."""
    return concat(uri, lit(SEPARATOR)).alias("line_text")


def parse_manifest_lines(lines: DataFrame) -> DataFrame:
    """Add ``file_path`` and the trimmed, lower-case ``label``; both null for malformed lines."""
    text = col("line_text")
    uri = substring_index(text, SEPARATOR, 1)
    label = substring_index(text, SEPARATOR, -1)
    well_formed = text.startswith(STORE_SCHEME) & (
        concat(uri, lit(SEPARATOR), label) == text
    )
    return lines.withColumns(
        {
            "file_path": when(well_formed, substr(uri, lit(len(STORE_SCHEME) + 1))),
            "label": when(well_formed, nullif(lower(trim(label)), lit(""))),
        }
    )


def _summarise_paths(parsed: DataFrame) -> DataFrame:
    """Return one row per path with its minimum label and flags for conflicts and missing labels."""
    by_path = parsed.filter(col("file_path").isNotNull()).groupBy("file_path")
    return by_path.agg(
        F.min("label").alias("given_label"),
        (~F.min("label").eqNullSafe(F.max("label"))).alias("conflict"),
        bool_or(col("label").isNull()).alias("has_gap"),
    )


def classify_manifest_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the path, label and validation ``state`` of every non-blank manifest line.

    Each file is reduced to a readability flag before the join to avoid shuffling its contents.
    """
    parsed = parse_manifest_lines(lines.filter(trim("line_text") != "")).drop(
        "line_text"
    )
    readability = files.select("file_path", is_readable(col("body")).alias("readable"))
    paths = (
        _summarise_paths(parsed)
        .select("file_path", "conflict")
        .join(readability, "file_path")
    )
    state = (
        when(col("file_path").isNull(), "malformed")
        .when(col("readable").isNull(), "missing")
        .when(~col("readable"), "unreadable")
        .when(col("conflict"), "conflict")
        .when(col("label").isNull(), "unlabelled")
        .otherwise("ok")
    )
    joined = lookup_join(parsed, paths, ["file_path"], "left")
    return joined.select(
        "file_name", "line_no", "file_path", "label", state.alias("state")
    )


def get_unlabelled_paths(parsed: DataFrame) -> DataFrame:
    """Return the paths with at least one unlabelled line and no conflicting labels."""
    return (
        _summarise_paths(parsed)
        .filter(col("has_gap") & ~col("conflict"))
        .select("file_path")
    )


def get_consensus_labels(lines: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``label`` for paths annotated with exactly one distinct label."""
    paths = _summarise_paths(parse_manifest_lines(lines))
    consensus = paths.filter(col("given_label").isNotNull() & ~col("conflict"))
    return consensus.select("file_path", col("given_label").alias("label"))
