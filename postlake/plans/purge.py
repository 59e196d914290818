"""Purge posts from deleted accounts, along with the labels and images that only those posts use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, when

from postlake.functions.names import archive_key
from postlake.operators.columns import union_outputs
from postlake.operators.images import archived_images
from postlake.operators.joins import Lookup, lookup_join
from postlake.schemas import POST_KEY
from postlake.sources.datasets import load
from postlake.workspace import LatestResult, materialize, scratch_scope


def get_deleted_links(submissions: DataFrame) -> DataFrame:
    """Return the ``link`` of each submission whose latest snapshot has a null author."""
    null_author_fetched_at = when(col("author").isNull(), col("fetched_at"))
    return (
        submissions.groupBy(col("permalink").alias("link"))
        .agg((F.max(null_author_fetched_at) == F.max("fetched_at")).alias("withdrawn"))
        .filter("withdrawn")
    )


class PurgePlan:
    """Compute the rows each store retains after a purge, without modifying any store.

    An id or (community, id) key is orphaned (the ``freed`` column) if only deleted posts use it.
    Null keys never match. Labels and images that had no post before the purge are retained.
    """

    def __init__(self, submissions: DataFrame, posts: DataFrame):
        self._links = Lookup(get_deleted_links(submissions), ["link"])
        flagged_posts = self._links.join(posts.select("link", *POST_KEY), "left")
        is_orphaned = every(col("withdrawn").isNotNull()).alias("freed")
        self._keys = materialize(flagged_posts.groupBy(*POST_KEY).agg(is_orphaned))
        flagged_ids = self._keys.groupBy("id").agg(every("freed").alias("freed"))
        self._ids = Lookup(flagged_ids.filter("freed"), ["id"])

    def kept_posts(self, posts: DataFrame) -> DataFrame:
        """Drop posts whose link belongs to a deleted submission."""
        return self._links.join(posts, "anti").select(*posts.columns)

    def kept_labels(self, labels: DataFrame) -> DataFrame:
        """Drop labels whose id is orphaned, either globally or within their community."""
        candidates = self._ids.join(labels, "anti")
        retained = lookup_join(
            candidates, self._keys.filter("freed"), POST_KEY, "anti", costly=True
        )
        return retained.select(*labels.columns)

    def kept_files(self, files: DataFrame) -> DataFrame:
        """Drop the archived images of orphaned ids from a table of stored files."""
        orphaned_paths = self._ids.rows.select(
            archive_key(col("id")).alias("file_path")
        )
        return lookup_join(files, orphaned_paths, ["file_path"], "anti").select(
            *files.columns
        )


class WorkingCopy:
    """A table copy in the shared directory that this run owns and can safely delete rows from."""

    def __init__(self, df: DataFrame):
        self._stored = LatestResult("working-copy")
        self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite with ``df``, which may derive from the current rows, and drop old versions."""
        self.rows, _ = self._stored.store(df)


def run_purge(
    submissions: DataFrame, posts: WorkingCopy, labels: WorkingCopy, files: WorkingCopy
) -> None:
    """Purge deleted posts and the labels and images they orphan.

    Posts are purged last because they determine which ids are orphaned. This makes the purge
    idempotent: a rerun recovers from a failure at any step and removes nothing after a success.
    """
    with scratch_scope():
        plan = PurgePlan(submissions, posts.rows)
        files.replace(plan.kept_files(files.rows))
        labels.replace(plan.kept_labels(labels.rows))
        posts.replace(plan.kept_posts(posts.rows))


def _get_ids_by_store(
    posts: DataFrame, labels: DataFrame, files: DataFrame
) -> DataFrame:
    stores = {"posts": posts, "labels": labels, "archive": archived_images(files)}
    return union_outputs(**{name: df.select("id") for name, df in stores.items()}).toDF(
        "store", "id"
    )


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge copies of the posts, labels and images; count removed and remaining rows per id."""
    originals = [
        load(spark, data_dir, name) for name in ("posts", "image_labels", "image_files")
    ]
    copies = [WorkingCopy(df) for df in originals]
    run_purge(load(spark, data_dir, "submissions"), *copies)
    before = _get_ids_by_store(*originals).withColumn("is_left", lit(False))
    after = _get_ids_by_store(*(copy.rows for copy in copies)).withColumn(
        "is_left", lit(True)
    )
    n_before = count_if(~col("is_left"))
    n_after = count_if("is_left")
    by_store_and_id = before.union(after).groupBy("store", "id")
    return by_store_and_id.agg(
        (n_before - n_after).alias("n_removed"), n_after.alias("n_left")
    )
