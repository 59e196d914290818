"""Individual ingestion steps, each run as its own streaming query over a dataset's topic."""

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.parsing import parse_messages, valid_messages
from postlake.sinks.tables import append_table, create_table, read_table
from postlake.sources.datasets import load_stream
from postlake.sources.topics import stream_payloads
from postlake.streaming.batches import start_foreach_batch
from postlake.workspace import new_output_path


def drain_to_table(stream: DataFrame) -> DataFrame:
    """Append all available rows of a stateless stream to a new table and return that table."""
    spark = stream.sparkSession
    output_dir = new_output_path(spark, "stream")
    table_path = f"{output_dir}/rows"
    create_table(spark, table_path, stream.schema)

    def append_batch(batch_df: DataFrame, token: str) -> None:
        append_table(batch_df, table_path, token)

    start_foreach_batch(
        stream, output_dir, append_batch, until_drained=True
    ).awaitTermination()
    return read_table(spark, table_path, stream.schema)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payload of every delivery."""
    return drain_to_table(
        stream_payloads(spark, load_stream(spark, data_dir, "topic_messages"))
    )


def stream_parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parser's rejection reason for each delivery, or null if it is valid."""
    parsed_df = parse_messages(load_stream(spark, data_dir, "topic_messages"))
    return drain_to_table(parsed_df.select("message_id", "reason"))


def stream_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message id and parsed post columns of each valid delivery."""
    valid_df = valid_messages(load_stream(spark, data_dir, "topic_messages"))
    return drain_to_table(valid_df.drop("published_at"))
