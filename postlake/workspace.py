"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
any executor and lets later steps read only the columns they need.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from postlake import filesystem
from postlake.filesystem import ManagedFolder
from postlake.session import use_default_settings, is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_WRITTEN_SUFFIX = ".written"
# A task falls back to sorting its rows unless the writer limit exceeds its output file count.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlake-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared directory for outputs that outlive the call."""
    return ManagedFolder(spark, get_shared_root(spark), purpose).path


def _new_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(spark, get_shared_root(spark), "scratch")
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused scratch path, cleaned up by the enclosing ``scratch_scope``, if any."""
    return _new_scratch_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate results created inside the block.

    Use it around work that writes all of its outputs before exiting, such as one micro-batch.
    """
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    rows: DataFrame, path: str | None = None, split_by: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet to a new ``path`` or to scratch space, and read it back.

    Partitioning by the boolean column ``split_by`` lets later filters on it prune partitions.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    if split_by:
        with use_default_settings(spark, _CONCURRENT_WRITER_SETTINGS):
            rows.write.parquet(path, partitionBy=split_by)
    else:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame, computing ``n_rows`` and any extra metrics in the same pass."""
    observation = Observation()
    exprs = [metric.alias(name) for name, metric in metrics.items()]
    result_df = materialize(
        rows.observe(observation, count("*").alias("n_rows"), *exprs), path
    )
    return result_df, observation.get


class LatestResult:
    """The latest result of an iterative computation. Storing a new one deletes the previous one.

    If ``purpose`` is set, it names the result directories, which then outlive any scratch scope.
    """

    def __init__(self, purpose: str | None = None):
        self._purpose = purpose
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize a DataFrame, which may depend on the previous result, and compute metrics.

        If the write fails, the previous result is retained.
        """
        folder = self._next_folder(rows.sparkSession)
        result = materialize_with_metrics(rows, folder.path, **metrics)
        previous, self._folder = self._folder, folder
        if previous:
            previous.remove()
        return result

    def _next_folder(self, spark: SparkSession) -> ManagedFolder:
        if self._purpose:
            return ManagedFolder(spark, get_shared_root(spark), self._purpose)
        return _new_scratch_folder(spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the block exits. Lost partitions must be safe to recompute."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_once(
    spark: SparkSession, base_dir: str, write_fn: Callable[[str], None]
) -> str:
    """Return the committed attempt's directory, calling ``write_fn`` only if there is none yet."""
    for name in filesystem.list_names(spark, base_dir):
        if name.endswith(_WRITTEN_SUFFIX):
            return f"{base_dir}/{name.removesuffix(_WRITTEN_SUFFIX)}"
    attempt_dir = ManagedFolder(spark, base_dir, "attempt").path
    write_fn(attempt_dir)
    filesystem.create_marker_file(spark, attempt_dir + _WRITTEN_SUFFIX)
    return attempt_dir


def get_or_create_run_token(spark: SparkSession, run_dir: str) -> str:
    """Return a random token that is stable for as long as the run directory exists."""
    return write_once(spark, f"{run_dir}/_token", lambda _: None).rpartition("-")[2]
