"""Tables with atomic overwrites and merges: an interrupted job leaves the old or the new rows.

Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake import filesystem
from postlake.filesystem import ManagedFolder
from postlake.sinks import layout, tables
from postlake.sinks.layout import CHANGES, FULL, MARKER_PREFIX, NO_TOKEN, Version
from postlake.workspace import materialize_with_metrics

# Tables up to this size are fully rewritten on every merge.
ALWAYS_REWRITE_MAX_ROWS = 1_000_000
# Larger tables accumulate change sets up to this fraction of the snapshot's rows, or this many sets.
REWRITE_RATIO_THRESHOLD = 0.25
REWRITE_CHANGE_SET_THRESHOLD = 200

_APPLIED_TOKENS_FOLDER = "_applied"


class VersionedTable:
    """A table that is overwritten by committing a new full snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._own_live: list[tuple[ManagedFolder, str]] = []
        self._own_previous: list[tuple[ManagedFolder, str]] = []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live())

    def has_applied(self, token: str) -> bool:
        """Return whether a write with this idempotency token has been committed."""
        if next(layout.iter_versions_newest_first(self.spark, self.path, token), None):
            return True
        return filesystem.exists(
            self.spark, f"{self.path}/{_APPLIED_TOKENS_FOLDER}/{token}"
        )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        return self._read(self._live())

    def replace(self, df: DataFrame, token: str = NO_TOKEN) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, FULL, token)

    def _live(self) -> list[Version]:
        return layout.get_active_versions(self.spark, self.path)

    def _read(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return tables.create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def _write(self, df: DataFrame, kind: str, token: str) -> None:
        tables.validate_token(token)
        matches = map(
            layout.VERSION_NAME.fullmatch, filesystem.list_names(self.spark, self.path)
        )
        next_version = max((int(match[1]) for match in matches if match), default=0) + 1
        folder = ManagedFolder(
            self.spark, self.path, f"{next_version:010d}.{kind}.{token}"
        )
        _, metrics = materialize_with_metrics(
            df.select(*self.schema.fieldNames()), folder.path
        )
        filesystem.create_marker_file(
            self.spark, f"{folder.path}/{MARKER_PREFIX}{metrics['n_rows']}"
        )
        if kind == FULL:
            self._remove_outdated()
        self._own_live.append((folder, token))

    def _remove_outdated(self) -> None:
        """Delete this instance's old versions, retaining those just replaced for active readers."""
        for folder, token in self._own_previous:
            filesystem.create_marker_file(
                self.spark, f"{self.path}/{_APPLIED_TOKENS_FOLDER}/{token}"
            )
            folder.remove()
        self._own_previous, self._own_live = self._own_live, []


class MergedTable(VersionedTable):
    """A versioned table that merges changes using a ``combine`` function.

    ``combine`` must reduce any mix of stored rows and changes to one row per key, and be
    associative and commutative (e.g. latest record per key, or a sum). This enables merge-on-read:
    a large table stores small change sets separately, so merge cost scales with the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        always_rewrite_rows: int = ALWAYS_REWRITE_MAX_ROWS,
    ):
        super().__init__(spark, path, schema)
        self._combine = combine
        self._always_rewrite_rows = always_rewrite_rows

    def read(self) -> DataFrame:
        """Return the current rows, with all changes applied."""
        versions = self._live()
        return (
            self._combine(self._read(versions))
            if len(versions) > 1
            else self._read(versions)
        )

    def merge(self, changes: DataFrame, token: str = NO_TOKEN) -> None:
        """Merge changes into the table, unless ``token`` has already been applied."""
        if token != NO_TOKEN and self.has_applied(token):
            return
        changes = changes.select(*self.schema.fieldNames())
        versions = self._live()
        if not versions:
            self._write(self._combine(changes), FULL, token)
        elif self._is_worth_rewriting(versions):
            self._write(
                self._combine(self._read(versions).unionByName(changes)), FULL, token
            )
        else:
            self._write(self._combine(changes), CHANGES, token)

    def compact(self) -> None:
        """Compact pending change sets into a full snapshot that any job can read."""
        if len(self._live()) > 1:
            self.replace(self.read())

    def _is_worth_rewriting(self, versions: list[Version]) -> bool:
        snapshot, *change_sets = versions
        return (
            snapshot.n_rows <= self._always_rewrite_rows
            or sum(version.n_rows for version in change_sets)
            >= REWRITE_RATIO_THRESHOLD * snapshot.n_rows
            or len(change_sets) >= REWRITE_CHANGE_SET_THRESHOLD
        )


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite a table with ``df``, which may be derived from it, and return the stored rows.

    A catalog table keeps its columns; its location is updated so ``spark.table`` sees the new data.
    """
    spark = df.sparkSession
    in_catalog = not tables.is_folder_table(table)
    root = table
    if in_catalog:
        tables.create_table(spark, table, df.schema)
        schema = df.select(*spark.table(table).columns).schema
        root = layout.get_table_root(tables.get_parquet_folder(spark, table, schema))
    versioned_table = VersionedTable(spark, root, df.schema)
    versioned_table.replace(df)
    if in_catalog:
        statement = "ALTER TABLE IDENTIFIER({table}) SET LOCATION {location}"
        spark.sql(
            statement, table=table, location=layout.get_current_folder(spark, root)
        )
    return versioned_table.read()
