"""Streaming ingestion that appends incoming messages and files to a posts table exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.names import unescape
from postlake.operators.parsing import parse_messages
from postlake.operators.submissions import DEFAULT_LIMIT, top_posts
from postlake.plans.post_files import accepted_posts, unpack_post_files
from postlake.schemas import (
    DELIVERY,
    LONG,
    POST,
    POST_COLUMNS,
    STRING,
    TIMESTAMP,
    concat_schemas,
    record,
)
from postlake.session import tune_for_small_files
from postlake.sinks.tables import (
    append_table,
    create_table,
    create_unique_database,
    read_table,
)
from postlake.sinks.topics import publish_posts
from postlake.sources.datasets import load, load_stream
from postlake.sources.submissions import read_submissions
from postlake.sources.text_files import stream_lines
from postlake.sources.topics import stream_payloads
from postlake.streaming.batches import (
    filter_new_valid_messages,
    start_foreach_batch,
    start_deduplicated_messages,
)
from postlake.workspace import (
    cached,
    new_output_path,
    get_or_create_run_token,
    get_shared_root,
)

log = logging.getLogger(__name__)

MESSAGE_POST = concat_schemas(record(message_id=LONG, published_at=TIMESTAMP), POST)
FILE_POST = concat_schemas(record(file_name=STRING), POST)


def start_ingest_with_dead_letters(
    messages: DataFrame,
    posts_table: str,
    dead_letter_table: str,
    checkpoint: str,
    *,
    until_drained: bool = False,
) -> StreamingQuery:
    """Append each valid ``payload`` as a post, and dead-letter invalid rows with a ``reason``."""
    spark = messages.sparkSession
    dead_letter_columns = [*messages.columns, "reason"]
    is_rejected = col("reason").isNotNull()
    parsed = parse_messages(messages).withColumn(
        "payload", when(is_rejected, col("payload"))
    )
    create_table(spark, posts_table, POST)
    create_table(spark, dead_letter_table, parsed.select(*dead_letter_columns).schema)

    def process_batch(batch: DataFrame, token: str) -> None:
        with cached(batch):
            append_table(
                batch.filter(~is_rejected).select(*POST_COLUMNS), posts_table, token
            )
            rejected = batch.filter(is_rejected).select(*dead_letter_columns)
            if n_rejected := rejected.count():
                append_table(rejected, dead_letter_table, token)
                log.warning(
                    "dropped %d messages; see %s", n_rejected, dead_letter_table
                )

    return start_foreach_batch(parsed, checkpoint, process_batch, until_drained)


def start_ingest(
    spark: SparkSession,
    topic: str | DataFrame,
    database: str,
    table: str,
    checkpoint: str | None = None,
    *,
    until_drained: bool = False,
) -> StreamingQuery:
    """Append every valid message from a topic to ``database.table``, creating it if needed.

    Duplicate and late deliveries are included. Rejected messages are counted in the log and saved
    with their reason in the ``dropped`` folder under the checkpoint. The checkpoint defaults to a
    fixed per-table path in the shared folder.
    """
    has_topic = isinstance(topic, DataFrame) or bool(topic)
    if not (has_topic and database and table):
        raise ValueError("ingest needs a topic, a database and a table")
    checkpoint = checkpoint or f"{get_shared_root(spark)}/ingest-{database}.{table}"
    return start_ingest_with_dead_letters(
        stream_payloads(spark, topic),
        f"{database}.{table}",
        f"{checkpoint}/dropped",
        checkpoint,
        until_drained=until_drained,
    )


def start_deduplicated_ingest(
    deliveries: DataFrame, table: str, checkpoint: str, *, until_drained: bool = False
) -> StreamingQuery:
    """Append each valid message exactly once, regardless of duplicate or late deliveries."""
    create_table(deliveries.sparkSession, table, MESSAGE_POST)

    def process_batch(messages: DataFrame, token: str) -> None:
        append_table(
            filter_new_valid_messages(messages).select(*MESSAGE_POST.names),
            table,
            token,
        )

    return start_deduplicated_messages(
        deliveries, checkpoint, process_batch, until_drained
    )


def start_file_ingest(
    spark: SparkSession,
    folder: str,
    table: str,
    rejected_table: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    until_drained: bool = False,
) -> StreamingQuery:
    """Ingest the routed posts from each new file in a folder, tagged with the source file name.

    A file with any malformed line is rejected entirely and recorded in ``rejected_table``.
    """
    create_table(spark, table, FILE_POST)

    def process_batch(lines: DataFrame, token: str) -> None:
        posts, rejected_files = accepted_posts(lines)
        append_table(posts.select(*FILE_POST.names), table, token)
        if rejected_files.n_rows:
            append_table(rejected_files.rows, rejected_table, token)
            log.warning(
                "refused %d files; see %s", rejected_files.n_rows, rejected_table
            )

    lines = stream_lines(spark, folder, files_per_batch)
    return start_foreach_batch(lines, checkpoint, process_batch, until_drained)


def run_streaming_route(
    spark: SparkSession,
    source: str | DataFrame,
    topic: str,
    database: str,
    table: str,
    run_folder: str,
    *,
    limit: int = DEFAULT_LIMIT,
) -> None:
    """Publish the top posts to a topic, then ingest all available messages.

    Rerunning with the same ``run_folder`` resumes where the previous run stopped.
    """
    posts = top_posts(read_submissions(spark, source), limit)
    publish_posts(posts, topic, get_or_create_run_token(spark, run_folder))
    start_ingest(
        spark, topic, database, table, run_folder, until_drained=True
    ).awaitTermination()


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new posts table and return it."""
    folder = new_output_path(spark, "ingest")
    database = create_unique_database(spark, f"{folder}/tables")
    topic = load_stream(spark, data_dir, "topic_messages")
    start_ingest(
        spark, topic, database, "posts", folder, until_drained=True
    ).awaitTermination()
    return read_table(spark, f"{database}.posts", POST)


def harvest_then_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline from submissions through a topic, and return the posts table."""
    folder = new_output_path(spark, "streaming-route")
    database = create_unique_database(spark, f"{folder}/tables")
    submissions = load(spark, data_dir, "submissions")
    run_streaming_route(
        spark, submissions, f"{folder}/topic", database, "posts", folder
    )
    return read_table(spark, f"{database}.posts", POST)


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new posts table and return the rejected deliveries."""
    folder = new_output_path(spark, "ingest")
    dead_letter_table = f"{folder}/dead_letters"
    deliveries = load_stream(spark, data_dir, "topic_messages")
    start_ingest_with_dead_letters(
        deliveries, f"{folder}/posts", dead_letter_table, folder, until_drained=True
    ).awaitTermination()
    return read_table(
        spark, dead_letter_table, concat_schemas(DELIVERY, record(reason=STRING))
    )


def ingest_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new table with one row per valid message, and return it."""
    folder = new_output_path(spark, "ingest")
    table = f"{folder}/posts"
    deliveries = load_stream(spark, data_dir, "topic_messages")
    start_deduplicated_ingest(
        deliveries, table, folder, until_drained=True
    ).awaitTermination()
    return read_table(spark, table, MESSAGE_POST)


def stream_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the pending post files into an input folder, ingest them and return the table."""
    folder = new_output_path(spark, "file-ingest")
    input_folder = f"{folder}/input"
    table = f"{folder}/posts"
    unpack_post_files(load(spark, data_dir, "post_lines"), input_folder)
    with tune_for_small_files(spark):
        start_file_ingest(
            spark, input_folder, table, f"{folder}/refused", folder, until_drained=True
        ).awaitTermination()
    return read_table(spark, table, FILE_POST).withColumn(
        "file_name", unescape(col("file_name"))
    )
