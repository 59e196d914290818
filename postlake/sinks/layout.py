"""Table directory layout, used by all readers and writers to locate a table's current data.

A table starts as plain Parquet files. An overwrite adds a numbered version subfolder, which is
committed once its marker file exists; later appends go to that subfolder. An interrupted job
therefore leaves either the old rows or the new rows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from postlake import filesystem

FULL, CHANGES = "full", "changes"
NO_TOKEN = "none"
MARKER_PREFIX = "_ROWS-"
VERSION_NAME = re.compile(rf"(\d+)\.({FULL}|{CHANGES})\.(.+)-[0-9a-f]+")

_PLAIN_PARQUET_ENTRY = re.compile(r"(?s)part-.*|.*\.parquet|.+=.*")


@dataclass(frozen=True)
class Version:
    """A folder containing a full table snapshot or a change set that a stream has yet to merge."""

    path: str
    kind: str = FULL
    token: str = NO_TOKEN
    n_rows: int = 0


def iter_versions_newest_first(
    spark: SparkSession, folder: str, token: str | None = None
) -> Iterator[Version]:
    """Yield committed versions, optionally filtered by token. Raise for a non-table folder."""
    names = [
        name for name in filesystem.list_names(spark, folder) if name[0] not in "_."
    ]
    unversioned_names = [name for name in names if not VERSION_NAME.fullmatch(name)]
    for name in unversioned_names:
        if not _PLAIN_PARQUET_ENTRY.fullmatch(name) and filesystem.is_folder(
            spark, f"{folder}/{name}"
        ):
            raise ValueError(
                f"{folder} is no table that can be read here: it holds {name}/"
            )
    for match in filter(None, map(VERSION_NAME.fullmatch, reversed(names))):
        path = f"{folder}/{match[0]}"
        if token in (None, match[3]) and (
            marker := filesystem.find_name(spark, path, MARKER_PREFIX)
        ):
            yield Version(
                path, match[2], match[3], int(marker.removeprefix(MARKER_PREFIX))
            )
    if unversioned_names and token is None:
        yield Version(folder)


def get_active_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the latest full snapshot and any subsequent change sets, oldest first."""
    active_versions = []
    for version in iter_versions_newest_first(spark, folder):
        active_versions.insert(0, version)
        if version.kind == FULL:
            break
    return active_versions


def get_current_folder(spark: SparkSession, folder: str) -> str:
    """Return the plain Parquet folder containing the table's current rows."""
    active_versions = get_active_versions(spark, folder)
    if len(active_versions) > 1:
        raise ValueError(
            f"{folder} has unmerged changes; read or compact it as a MergedTable"
        )
    return active_versions[0].path if active_versions else folder


def get_table_root(location: str) -> str:
    """Return the table root for a data location by stripping any version subfolder."""
    parent, _, name = location.rstrip("/").rpartition("/")
    return parent if VERSION_NAME.fullmatch(name) else location
