"""Read and write the image archive: one ``images/<id>.jpg`` file per post, plus an index.

The archive is a flat directory, so listing it cannot be parallelized. Jobs enumerate files from
the index table instead, which also stores ids that are too long for a file name. Files are indexed
before they are written, so the index may reference missing files, but it includes every file written
by :func:`store_images`. Call :func:`reindex` after adding files in any other way.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, octet_length, when

from postlake import filesystem
from postlake.functions.names import archived_id, is_archive_key, unescape
from postlake.objectstore import INDEX_FOLDER
from postlake.operators.columns import single_row_df
from postlake.operators.images import (
    archive_path,
    archived_images,
    join_and_describe_files,
)
from postlake.schemas import STRING, record
from postlake.sinks.objects import write_objects
from postlake.sinks.tables import append_table, read_table
from postlake.sources.objects import list_objects, measure_objects, read_objects

# ``id`` is null for files that are not archived images.
INDEX = record(file_path=STRING, id=STRING)

_COMPLETE = f"{INDEX_FOLDER}/_COMPLETE"


def _list_objects_with_ids(spark: SparkSession, archive: str) -> DataFrame:
    path = col("file_path")
    post_id = when(is_archive_key(path), unescape(archived_id(path)))
    return list_objects(spark, archive).withColumn("id", post_id)


def _get_archive_entries(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per path, preferring a full id over the hash parsed from its file name."""
    if not filesystem.exists(spark, f"{archive}/{_COMPLETE}"):
        return _list_objects_with_ids(spark, archive)
    index_df = read_table(spark, f"{archive}/{INDEX_FOLDER}", INDEX)
    return index_df.groupBy("file_path").agg(
        max_by("id", octet_length("id")).alias("id")
    )


def _with_paths(df: DataFrame) -> DataFrame:
    return df.withColumn("file_path", archive_path(col("id")))


def reindex(spark: SparkSession, archive: str) -> None:
    """List the archive once and append all its files to the index used by later reads."""
    if filesystem.list_names(spark, archive):
        append_table(
            _list_objects_with_ids(spark, archive), f"{archive}/{INDEX_FOLDER}"
        )
    filesystem.create_marker_file(spark, f"{archive}/{_COMPLETE}")


def store_images(images: DataFrame, archive: str, replace: bool = True) -> None:
    """Write each row's ``body`` under its ``id``. For duplicate ids, an arbitrary row is kept."""
    if not filesystem.exists(images.sparkSession, f"{archive}/{_COMPLETE}"):
        reindex(images.sparkSession, archive)
    append_table(_with_paths(images).select(*INDEX.names), f"{archive}/{INDEX_FOLDER}")
    write_objects(_with_paths(images), archive, replace)


def list_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Return ``file_path``, ``id`` and ``n_bytes`` for every archived image present in storage."""
    return measure_objects(_get_archive_entries(spark, archive).dropna(), archive)


def read_archive(spark: SparkSession, archive: str | DataFrame) -> DataFrame:
    """Return ``id`` and ``body`` for every archived image in a directory tree or DataFrame."""
    if isinstance(archive, DataFrame):
        return archived_images(archive)
    return read_objects(_get_archive_entries(spark, archive).dropna(), archive).select(
        "id", "body"
    )


def read_image_files(spark: SparkSession, images: str | DataFrame) -> DataFrame:
    """Read ``file_path`` and ``body`` from an archive, directory tree, single file or DataFrame."""
    if isinstance(images, DataFrame):
        return images
    if filesystem.is_file(spark, images):
        parent_dir, _, file_name = filesystem.qualify(spark, images).rpartition("/")
        return read_objects(single_row_df(spark, file_path=lit(file_name)), parent_dir)
    return read_objects(_get_archive_entries(spark, images).select("file_path"), images)


def describe_archived(
    archive: str | DataFrame,
    ids: DataFrame,
    describe: Callable[[DataFrame], DataFrame],
    cheap: bool,
) -> DataFrame:
    """Apply ``describe`` to ``id`` and ``body`` of the images matching the given distinct ids.

    For a directory, only the requested files are opened, with no listing. For a DataFrame, see
    ``join_and_describe_files``.
    """
    if isinstance(archive, DataFrame):
        return join_and_describe_files(
            archived_images(archive), ids, "id", describe, cheap
        )
    return describe(
        read_objects(_with_paths(ids.select("id")), archive).select("id", "body")
    )
