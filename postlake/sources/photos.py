"""Decode or stream folders of image files without skipping any file.

Spark's built-in file sources ignore empty files and names that start with ``_`` or ``.``.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    pmod,
    sha2,
    startswith,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from postlake import filesystem
from postlake.operators.joins import Lookup, anti_join
from postlake.schemas import STRING, record
from postlake.session import tune_for_small_files
from postlake.sinks.objects import write_objects
from postlake.sinks.tables import append_table, create_table, read_table
from postlake.sources.file_streams import create_file_stream_reader
from postlake.sources.objects import list_objects, measure_objects, read_objects
from postlake.sources.png import IMAGE, SMALL_PNG_MAX_BYTES, decode_small_png
from postlake.sources.text_files import relative_file_name
from postlake.workspace import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)

ARRIVAL = record(file_path=STRING)

# Spark's image source keeps the file listing of each load in driver memory.
FILES_PER_LOAD = 50_000

# Paths that Spark would skip, or interpret as a glob pattern or URI scheme.
_SPARK_UNREADABLE_PATH_PATTERN = r"(?:\A|/)[_.]|\._COPYING_(?:/|\z)|[*?\[\]{}\\:]"

# Magic bytes of the formats supported by Java's built-in ImageIO readers.
_SIGNATURES = {
    "image/bmp": [b"BM"],
    "image/gif": [b"GIF8"],
    "image/jpeg": [b"\xff\xd8"],
    "image/png": [b"\x89PNG"],
    "image/x-png": [b"\x89PNG"],
    "image/tiff": [b"II", b"MM"],
    "image/vnd.wap.wbmp": [b"\0"],
}
# Sentinel value that Spark's image source returns for a file it cannot decode.
_UNDECODABLE = "struct('', -1, -1, -1, -1, X'')"


def _may_be_image(spark: SparkSession, body: Column) -> Column:
    """Check ``body`` for any ImageIO format's magic bytes. Unknown formats match all input."""
    mime_types = spark._jvm.javax.imageio.ImageIO.getReaderMIMETypes()
    prefixes = {
        prefix
        for mime_type in mime_types
        for prefix in _SIGNATURES.get(mime_type, [b""])
    }
    return reduce(or_, (startswith(body, lit(prefix)) for prefix in sorted(prefixes)))


def _decode_small(paths: DataFrame, folder: str) -> DataFrame:
    """Decode small files, leaving ``image`` null for those that need Spark's image source."""
    body = col("body")
    undecodable = expr(_UNDECODABLE).cast(IMAGE)
    image = when(_may_be_image(paths.sparkSession, body), decode_small_png(body))
    files = read_objects(paths, folder)
    return files.select("file_path", image.otherwise(undecodable).alias("image"))


def _decode(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    with tune_for_small_files(spark):
        photos = spark.read.format("image").load(paths, recursiveFileLookup=True)
    return photos.select(relative_file_name(spark, folder), "image")


def _decode_load(paths: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Decode files with Spark's image source, staging renamed copies of paths it cannot read."""
    spark = paths.sparkSession
    is_unreadable = col("file_path").rlike(_SPARK_UNREADABLE_PATH_PATTERN)
    if readable := [
        f"{folder}/{row.file_path}" for row in paths.filter(~is_unreadable).collect()
    ]:
        yield _decode(spark, folder, readable).withColumnRenamed(
            "file_name", "file_path"
        )
    renamed = paths.filter(is_unreadable).withColumn(
        "file_name", sha2("file_path", 256)
    )
    path_lookup = Lookup(renamed, ["file_name"])
    if path_lookup.n_rows:
        copies = read_objects(path_lookup.rows, folder).withColumn(
            "file_path", col("file_name")
        )
        staging_path = new_scratch_path(spark)
        write_objects(copies, staging_path)
        yield path_lookup.join(_decode(spark, staging_path, [staging_path])).drop(
            "file_name"
        )


def _split_into_batches(paths: DataFrame, files_per_load: int) -> Iterator[DataFrame]:
    """Hash-partition paths into materialized batches of about ``files_per_load`` each."""
    spark = paths.sparkSession
    n_batches = math.ceil(paths.count() / files_per_load)
    if not n_batches:
        return
    folder = new_scratch_path(spark)
    batched_paths = paths.withColumn(
        "load", pmod(xxhash64("file_path"), lit(n_batches))
    )
    batched_paths.repartition("load").write.partitionBy("load").parquet(folder)
    for name in filesystem.list_names(spark, folder):
        if name.startswith("load="):
            yield spark.read.schema(paths.schema).parquet(f"{folder}/{name}")


def read_photos(
    spark: SparkSession,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda photos: photos,
    files_per_load: int = FILES_PER_LOAD,
) -> DataFrame:
    """Return ``file_path`` and decoded ``image`` (null if empty) for every file under ``folder``.

    Small PNGs and small non-image files are handled by the tasks that read them. All other files
    go through Spark's image source in sequential, bounded batches. Each batch is materialized, so
    pass ``transform`` to reduce each row's pixel data to the required values before it is written.
    """
    folder = filesystem.qualify(spark, folder)

    def apply_transform(photos: DataFrame) -> DataFrame:
        image = col("image").withField("origin", concat(lit(f"{folder}/"), "file_path"))
        return transform(photos.select("file_path", image.alias("image")))

    files = materialize(measure_objects(list_objects(spark, folder), folder))
    empty_files = files.filter("n_bytes = 0").select("file_path")
    small_files = files.filter(col("n_bytes").between(1, SMALL_PNG_MAX_BYTES)).select(
        "file_path"
    )
    large_files = files.filter(col("n_bytes") > SMALL_PNG_MAX_BYTES).select("file_path")
    first_pass = materialize(_decode_small(small_files, folder))
    is_decoded = col("image.height").isNotNull()
    result = apply_transform(
        first_pass.filter(is_decoded).unionByName(empty_files, allowMissingColumns=True)
    )

    scratch_path = new_scratch_path(spark)
    filesystem.make_folder(spark, scratch_path)
    for paths in _split_into_batches(
        large_files.union(first_pass.filter(~is_decoded).select("file_path")),
        files_per_load,
    ):
        with scratch_scope():
            for photos in _decode_load(paths, folder):
                apply_transform(photos).write.mode("append").parquet(scratch_path)
    return result.unionByName(spark.read.schema(result.schema).parquet(scratch_path))


def record_arrivals(spark: SparkSession, folder: str, arrivals_path: str) -> None:
    """Append newly discovered file paths under ``folder`` to the table at ``arrivals_path``."""
    create_table(spark, arrivals_path, ARRIVAL)
    with scratch_scope():
        recorded_paths = read_table(spark, arrivals_path, ARRIVAL)
        unrecorded_paths = anti_join(
            list_objects(spark, folder), recorded_paths, ARRIVAL.names
        )
        new_paths, metrics = materialize_with_metrics(unrecorded_paths)
        if metrics["n_rows"]:
            append_table(new_paths, arrivals_path)


def watch_folder(
    spark: SparkSession, folder: str, arrivals_path: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Poll a folder and record new files. Not needed if the store sends new-file notifications."""
    ticks = (
        spark.readStream.format("rate")
        .load()
        .writeStream.trigger(processingTime=interval)
    )
    writer = ticks.foreachBatch(
        lambda *_: record_arrivals(spark, folder, arrivals_path)
    )
    return writer.start(checkpointLocation=f"{arrivals_path}/_watch")


def stream_image_files(
    spark: SparkSession, folder: str, arrivals_path: str
) -> DataFrame:
    """Stream ``file_path``, ``modified_at`` and ``body`` once for each file under ``folder``.

    The stream reads the table at ``arrivals_path``. This call records the existing files; use
    :func:`watch_folder` to record files that arrive while the stream is running.
    """
    record_arrivals(spark, folder, arrivals_path)
    return read_objects(
        create_file_stream_reader(spark).schema(ARRIVAL).parquet(arrivals_path), folder
    )
