"""Text file readers that tag each row with its source file name.

``file_name`` is relative to the input folder.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substr

from postlake import filesystem
from postlake.functions.names import unescape
from postlake.operators.ranking import with_presorted_row_number
from postlake.session import tune_for_small_files
from postlake.sources.file_streams import create_file_stream_reader

_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(?://[^/]*)?"
_GLOB_SUFFIX_PATTERN = r"/[^/]*[*?\[{].*"


def relative_file_name(spark: SparkSession, path: str) -> Column:
    """Return the source file name relative to ``path``, which may be a folder, file or glob."""
    root = re.sub(_SCHEME_AND_HOST_PATTERN, "", filesystem.qualify(spark, path))
    if filesystem.is_file(spark, path):
        root = root.rpartition("/")[0]
    root = re.sub(_GLOB_SUFFIX_PATTERN, "", root).rstrip("/")
    full_path = unescape(
        regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    )
    return substr(full_path, lit(len(root) + 2)).alias("file_name")


def _read_text(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    with tune_for_small_files(spark):
        return spark.read.text(path, wholetext=whole_files, recursiveFileLookup=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``line_text``. Large files are split across tasks."""
    lines = _read_text(spark, path)
    return lines.select(
        relative_file_name(spark, path), col("value").alias("line_text")
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from files as they arrive in a folder.

    Micro-batches are limited by bytes or file count, and a file is never split across them.
    """
    reader = create_file_stream_reader(spark, bounded=not files_per_batch).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(folder)
    return lines.select(
        relative_file_name(spark, folder), col("value").alias("line_text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, a 1-based ``line_no`` and ``line_text``, without sorting any file."""
    lines = _read_text(spark, path).select(
        relative_file_name(spark, path),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("line_text"),
    )
    numbered = with_presorted_row_number(lines, ["file_name"], ["offset"], "line_no")
    return numbered.select("file_name", "line_no", "line_text")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``file_text``, for formats that cannot be read line by line."""
    files = _read_text(spark, path, whole_files=True)
    return files.select(
        relative_file_name(spark, path), col("value").alias("file_text")
    )
