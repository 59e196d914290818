"""Readers for image stores: directory trees of binary files, or tables with one row per file."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.pandas.types import to_arrow_schema

from postlake import filesystem
from postlake.objectstore import INCOMING_FOLDER, INDEX_FOLDER, ObjectStore
from postlake.operators.columns import single_row_df
from postlake.schemas import (
    BINARY,
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    record,
)
from postlake.session import get_shuffle_partitions
from postlake.workspace import materialize_with_metrics

FILES_PER_BATCH = 64
NAMES_PER_BATCH = 10_000

_ENTRY = record(file_path=STRING, is_folder=BOOLEAN)


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Set an explicit partition count, since Spark would base it on the small path strings."""
    return paths.repartition(get_shuffle_partitions(paths.sparkSession), "file_path")


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``file_path`` of every file under ``root``, running one job per directory level.

    Each folder is listed by a single task. Files are never skipped based on name or size; only the
    store's own staging and index folders are excluded.
    """
    root = filesystem.qualify(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(root)
        for batch in batches:
            for folder in batch["file_path"].to_pylist():
                for children in batched(store.children(folder), NAMES_PER_BATCH):
                    yield pa.record_batch(
                        [list(column) for column in zip(*children)], _ENTRY.names
                    )

    is_internal = col("is_folder") & col("file_path").isin(
        INCOMING_FOLDER, INDEX_FOLDER
    )
    files_by_level = []
    folders = single_row_df(spark, file_path=lit(""))
    while True:
        listing = folders.mapInArrow(list_folders, _ENTRY).where(~is_internal)
        entries, metrics = materialize_with_metrics(
            listing, n_folders=count_if("is_folder")
        )
        files_by_level.append(entries.where(~col("is_folder")).select("file_path"))
        if not metrics["n_folders"]:
            return reduce(DataFrame.union, files_by_level)
        folders = _repartition_paths(entries.where("is_folder"))


def _open_objects(paths: DataFrame, root: str, with_body: bool) -> DataFrame:
    root = filesystem.qualify(paths.sparkSession, root)
    schema = extend_schema(
        paths.schema, modified_at=TIMESTAMP, n_bytes=LONG, body=BINARY
    )
    arrow_schema = to_arrow_schema(schema)
    batch_size = FILES_PER_BATCH if with_body else NAMES_PER_BATCH

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(root)

        def read_file(row: dict) -> dict | None:
            info = store.info(row["file_path"])
            if not info.is_file:
                return None
            body = store.read(row["file_path"]) if with_body else None
            return row | {"modified_at": info.mtime, "n_bytes": info.size, "body": body}

        rows = (row for batch in batches for row in batch.to_pylist())
        for files in batched(filter(None, store.map(read_file, rows)), batch_size):
            yield pa.RecordBatch.from_pylist(files, arrow_schema)

    return _repartition_paths(paths).mapInArrow(read_files, schema)


def read_objects(paths: DataFrame, root: str) -> DataFrame:
    """Add ``modified_at`` and ``body`` for each ``file_path`` under ``root``; drop missing files."""
    return _open_objects(paths, root, with_body=True).drop("n_bytes")


def measure_objects(paths: DataFrame, root: str) -> DataFrame:
    """Add ``n_bytes`` from metadata for each ``file_path`` under ``root``; drop missing files."""
    return _open_objects(paths, root, with_body=False).drop("modified_at", "body")
