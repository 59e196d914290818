"""Readers for crawl dumps, which hold one snapshot for each time a submission was crawled."""

import logging

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, struct, to_json
from pyspark.sql.streaming import DataStreamReader

from postlake.schemas import STRING, SUBMISSION, extend_schema
from postlake.sources.file_streams import create_file_stream_reader
from postlake.workspace import materialize_with_metrics, new_output_path

log = logging.getLogger(__name__)

DUMP_FORMATS = ("parquet", "json")

# These fields are required to identify a submission. Malformed JSON lines are parsed as nulls.
_IS_VALID_SNAPSHOT = "permalink IS NOT NULL AND subreddit_name_prefixed IS NOT NULL"


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, dump_format: str
) -> DataFrame:
    if dump_format not in DUMP_FORMATS:
        raise ValueError(
            f"dump format must be one of {DUMP_FORMATS}, not {dump_format!r}"
        )
    reader = reader.schema(extend_schema(SUBMISSION, raw_line=STRING)).format(
        dump_format
    )
    return reader.load(path, columnNameOfCorruptRecord="raw_line")


def _materialize_json_dumps(dumps: DataFrame) -> DataFrame:
    """Materialize JSON dumps as Parquet to allow column pruning, and report invalid lines."""
    is_invalid = ~expr(_IS_VALID_SNAPSHOT)
    with_file_name = dumps.withColumn("file_name", col("_metadata.file_path"))
    parsed, metrics = materialize_with_metrics(
        with_file_name, n_broken=count_if(is_invalid)
    )
    if metrics["n_broken"]:
        report_path = new_output_path(dumps.sparkSession, "broken-dump-lines")
        raw_line = coalesce("raw_line", to_json(struct(*SUBMISSION.names))).alias(
            "raw_line"
        )
        parsed.filter(is_invalid).select("file_name", raw_line).write.parquet(
            report_path
        )
        log.warning(
            "skipped %d broken dump lines; see %s", metrics["n_broken"], report_path
        )
    return parsed


def read_submissions(
    spark: SparkSession, source: str | DataFrame, dump_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines dumps from a path, or return a DataFrame of snapshots unchanged.

    Invalid JSON lines are skipped, counted in the log and saved to the shared folder.
    """
    if isinstance(source, DataFrame):
        return source
    dumps = _load(spark.read, source, dump_format)
    dumps = _materialize_json_dumps(dumps) if dump_format == "json" else dumps
    return dumps.filter(_IS_VALID_SNAPSHOT).select(*SUBMISSION.names)


def stream_submissions(
    spark: SparkSession, folder: str, dump_format: str = "parquet"
) -> DataFrame:
    """Stream dumps from a folder. The ``broken_dump_lines`` progress metric counts invalid rows."""
    n_invalid = count_if(~expr(_IS_VALID_SNAPSHOT)).alias("n")
    dumps = _load(create_file_stream_reader(spark), folder, dump_format).observe(
        "broken_dump_lines", n_invalid
    )
    return dumps.filter(_IS_VALID_SNAPSHOT).select(*SUBMISSION.names)
