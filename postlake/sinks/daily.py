"""A table partitioned by day that supports partition overwrites without modifying stored files."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake import filesystem
from postlake.filesystem import ManagedFolder
from postlake.sinks.tables import create_empty_dataframe

_COMMIT_MARKER = "_COMPLETE"


class DailyTable:
    """Each write adds a version folder of partitions. Reads use each day's latest commit."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day_column: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day_column = day_column

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Atomically overwrite the given day partitions. Days absent from ``df`` become empty."""
        versions = [int(name.partition("-")[0]) for name in self._writes()]
        folder = ManagedFolder(
            self.spark, self.path, f"{max(versions, default=0) + 1:010d}"
        ).path
        df.write.partitionBy(self.day_column).parquet(folder)
        for day in days:
            filesystem.make_folder(
                self.spark, f"{folder}/{self.day_column}={day.isoformat()}"
            )
        filesystem.create_marker_file(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def days(self) -> set[date]:
        """Return the partition dates across all versions, including uncommitted ones."""
        folders = (f"{self.path}/{version}" for version in self._writes())
        names = (
            name
            for folder in folders
            for name in filesystem.list_names(self.spark, folder)
        )
        return {
            date.fromisoformat(name.partition("=")[2]) for name in names if "=" in name
        }

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the day column prune partitions."""
        df = create_empty_dataframe(self.spark, self.schema)
        seen: set[str] = set()
        for version in reversed(self._writes()):
            folder = f"{self.path}/{version}"
            names = filesystem.list_names(self.spark, folder)
            days = {
                name for name in names if name.startswith(f"{self.day_column}=")
            } - seen
            if _COMMIT_MARKER in names and days:
                reader = self.spark.read.schema(self.schema).option("basePath", folder)
                df = df.unionByName(
                    reader.parquet(*(f"{folder}/{day}" for day in days))
                )
                seen |= days
        return df

    def _writes(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if name[0].isdigit()
        ]
