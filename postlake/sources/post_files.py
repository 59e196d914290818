"""Readers for the formats written by ``postlake.sinks.post_files``. Malformed input raises.

For external files, use ``postlake.operators.parsing``, which flags malformed lines instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, left, length
from pyspark.sql.types import ArrayType, StructType

from postlake.functions.names import unescape
from postlake.schemas import POST
from postlake.session import tune_for_small_files
from postlake.sinks.post_files import (
    ARRAY_FILE_SUFFIX,
    DELIMITED_POST,
    DELIMITED_OPTIONS,
)
from postlake.sources.text_files import read_whole_files


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType = POST
) -> DataFrame:
    """Recursively read the JSON Lines files under a path, using the post schema by default."""
    with tune_for_small_files(spark):
        return spark.read.schema(schema).json(
            path, mode="FAILFAST", recursiveFileLookup=True
        )


def read_json_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Read one JSON array file per community into ``community`` and ``posts`` columns."""
    stem_length = length("file_name") - len(ARRAY_FILE_SUFFIX)
    return read_whole_files(spark, folder).select(
        unescape(left("file_name", stem_length)).alias("community"),
        from_json("file_text", ArrayType(POST), {"mode": "FAILFAST"}).alias("posts"),
    )


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read a delimited export. Null strings become empty, as the format cannot distinguish them."""
    reader = spark.read.schema(DELIMITED_POST).options(**DELIMITED_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST").fillna("")
