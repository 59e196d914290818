"""Message topics: ``kafka://<servers>/<topic>``, or a folder of files with one message per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, xxhash64

from postlake import filesystem
from postlake.schemas import DELIVERY
from postlake.sources.file_streams import create_file_stream_reader

KAFKA_SCHEME = "kafka://"
KAFKA_MESSAGES_PER_BATCH = 100_000_000

# A Kafka message ID packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48


def parse_kafka_address(topic: str) -> tuple[str, str] | None:
    """Return the bootstrap servers and topic name of a Kafka address, or None for a folder."""
    if not topic.startswith(KAFKA_SCHEME):
        return None
    servers, _, topic_name = topic.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {KAFKA_SCHEME}<servers>/<topic>, not {topic!r}")
    return servers, topic_name


def _stream_kafka_deliveries(
    spark: SparkSession, servers: str, topic_name: str
) -> DataFrame:
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic_name,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": KAFKA_MESSAGES_PER_BATCH,
    }
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return spark.readStream.load(format="kafka", **options).select(
        message_id.alias("message_id"),
        col("timestamp").alias("published_at"),
        col("value").cast("string").alias("payload"),
    )


def stream_payloads(spark: SparkSession, topic: str | DataFrame) -> DataFrame:
    """Return an unbounded stream of ``payload`` from a topic or an existing streaming DataFrame."""
    if isinstance(topic, DataFrame):
        return topic.select("payload")
    if address := parse_kafka_address(topic):
        return _stream_kafka_deliveries(spark, *address).select("payload")
    filesystem.make_folder(spark, topic)
    return (
        create_file_stream_reader(spark)
        .text(topic)
        .select(col("value").alias("payload"))
    )


def stream_deliveries(
    spark: SparkSession, topic: str, text_files: bool = False
) -> DataFrame:
    """Read a stream of ``message_id``, ``published_at`` and ``payload``.

    ``topic`` is a Kafka address or a folder of Parquet files with those columns. With
    ``text_files``, it is a folder that posts are published to: ``published_at`` is then the file's
    modification time, and ``message_id`` is a hash of the file name and payload.
    """
    if address := parse_kafka_address(topic):
        return _stream_kafka_deliveries(spark, *address)
    if not text_files:
        return create_file_stream_reader(spark).schema(DELIVERY).parquet(topic)
    filesystem.make_folder(spark, topic)
    lines = create_file_stream_reader(spark).text(topic)
    return lines.select(
        xxhash64("_metadata.file_name", "value").alias("message_id"),
        col("_metadata.file_modification_time").alias("published_at"),
        col("value").alias("payload"),
    )
