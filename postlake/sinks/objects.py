"""Writers for explicitly named files. Each file is written atomically by a Spark task."""

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    greatest,
    lit,
    sha2,
)

from postlake import filesystem
from postlake.functions.calendar import floor_div
from postlake.functions.names import unescape, escape_path
from postlake.objectstore import ObjectStore
from postlake.operators.joins import Lookup, lookup_join
from postlake.session import get_shuffle_partitions
from postlake.sources.text_files import read_numbered_lines
from postlake.workspace import new_scratch_path, scratch_scope

LINES_PER_PART = 100_000

_MAX_CACHED_KEYS = 100_000
_Rows = Iterator[tuple[str, bytes]]


def _for_each_task(
    files: DataFrame, root: str, write_rows: Callable[[ObjectStore, _Rows], None]
) -> None:
    spark = files.sparkSession
    filesystem.make_folder(spark, root)
    root = filesystem.qualify(spark, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_path"].to_pylist(), batch["body"].to_pylist())
        )
        write_rows(ObjectStore(root), rows)
        yield from ()

    write_df = files.select("file_path", "body").mapInArrow(
        write_partition, "file_path string"
    )
    write_df.write.format("noop").mode("append").save()


def _deduplicate_recent_keys(rows: _Rows) -> _Rows:
    seen: set[str] = set()
    for key, body in rows:
        if key not in seen:
            if len(seen) == _MAX_CACHED_KEYS:
                seen.clear()
            seen.add(key)
            yield key, body


def write_objects(objects: DataFrame, root: str, replace: bool = True) -> None:
    """Write each row's ``body`` to its ``file_path`` under ``root``.

    If several rows share a path, an arbitrary one is kept. A retried task rewrites the same files,
    or writes only the missing ones when ``replace`` is False.
    """

    def write_rows(store: ObjectStore, rows: _Rows) -> None:
        def write_object(row: tuple[str, bytes]) -> None:
            key, body = row
            if replace or not store.info(key).is_file:
                store.write(key, [body])

        for _ in store.map(write_object, _deduplicate_recent_keys(rows)):
            pass

    _for_each_task(objects, root, write_rows)


def _write_sorted(lines: DataFrame, root: str) -> None:
    def write_rows(store: ObjectStore, rows: _Rows) -> None:
        for key, file_rows in groupby(rows, itemgetter(0)):
            store.write(key, map(itemgetter(1), file_rows))

    sorted_lines = lines.repartition("file_path").sortWithinPartitions(
        "file_path", "line_no"
    )
    _for_each_task(sorted_lines, root, write_rows)


def _write_in_parts(
    lines: DataFrame, files: Lookup, root: str, lines_per_part: int
) -> None:
    """Sort the parts of large files in parallel, then concatenate each file in a single task."""
    scratch_path = filesystem.qualify(
        lines.sparkSession, new_scratch_path(lines.sparkSession)
    )
    parts_folder = sha2("file_path", 256)
    part_index = greatest(floor_div(col("line_no") - 1, lines_per_part), lit(0))
    part_path = format_string("%s/%019d", parts_folder, part_index)
    _write_sorted(lines.withColumn("file_path", part_path), scratch_path)

    def concatenate(store: ObjectStore, rows: _Rows) -> None:
        part_store = ObjectStore(scratch_path)
        for key, folder in rows:
            part_keys = sorted(name for name, _ in part_store.children(folder.decode()))
            store.write(key, chain.from_iterable(map(part_store.chunks, part_keys)))

    files_df = files.rows.repartition(
        get_shuffle_partitions(lines.sparkSession), "file_path"
    )
    _for_each_task(
        files_df.withColumn("body", parts_folder.cast("binary")), root, concatenate
    )


def write_line_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write one text file per ``file_name``, containing its ``line_text`` ordered by ``line_no``.

    No task sorts more than ``lines_per_part`` lines of one file. Names that Spark could not read
    back are percent-encoded.
    """
    rows = lines.select(
        escape_path(col("file_name")).alias("file_path"),
        "line_no",
        concat("line_text", lit("\n")).cast("binary").alias("body"),
    )
    with scratch_scope():
        large_file_paths = rows.filter(col("line_no") > lines_per_part).select(
            "file_path"
        )
        large_files = Lookup(large_file_paths.distinct(), ["file_path"])
        if large_files.n_rows:
            _write_in_parts(
                large_files.join(rows, "semi"), large_files, folder, lines_per_part
            )
            rows = large_files.join(rows, "anti")
        _write_sorted(rows, folder)


def append_line_files(lines: DataFrame, folder: str) -> None:
    """Like :func:`write_line_files`, but append to each file's existing lines."""
    spark = lines.sparkSession
    if filesystem.exists(spark, folder):
        stored = read_numbered_lines(spark, folder).withColumn(
            "file_name", unescape(col("file_name"))
        )
        existing = lookup_join(
            stored, lines.select("file_name").distinct(), ["file_name"], "semi"
        )
        offsets = existing.groupBy("file_name").agg(F.max("line_no").alias("n_kept"))
        line_no = col("line_no") + coalesce("n_kept", lit(0))
        appended = lookup_join(lines, offsets, ["file_name"], "left").withColumn(
            "line_no", line_no
        )
        lines = existing.unionByName(appended.drop("n_kept"))
    write_line_files(lines, folder)
