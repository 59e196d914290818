"""Test the Kafka source and sink with a mocked connector and placeholder broker addresses."""

import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from postlake.sinks.topics import publish_posts
from postlake.sources.topics import parse_kafka_address, stream_deliveries
from tests.builders import START, make_dataframe, post
from tests.comparing import assert_rows

TOPIC = "kafka://a.example:9092,b.example:9092/posts"
SERVERS = {"kafka.bootstrap.servers": "a.example:9092,b.example:9092"}


def test_parse_kafka_address_ignores_paths_and_requires_topic():
    assert parse_kafka_address("/topics/posts") is None
    with pytest.raises(ValueError, match="<topic>"):
        parse_kafka_address("kafka://a.example:9092")


def test_kafka_records_map_to_deliveries_with_unique_ids(spark, monkeypatch):
    def mock_load(reader, **options):
        assert (
            options.items()
            >= {"format": "kafka", "subscribe": "posts", **SERVERS}.items()
        )
        records = [(partition, 7, START, "é".encode()) for partition in (0, 1)]
        schema = "partition int, offset long, timestamp timestamp, value binary"
        return spark.createDataFrame(records, schema)

    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    assert_rows(
        stream_deliveries(spark, TOPIC), [(7, START, "é"), (2**48 + 7, START, "é")]
    )


def test_posts_are_published_without_message_key(spark, tmp_path, monkeypatch):
    def mock_save(writer, **options):
        assert options == {"format": "kafka", "topic": "posts", **SERVERS}
        writer.parquet(f"{tmp_path}/sent")

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    publish_posts(make_dataframe(spark, "posts", [post()]), TOPIC)
    ((value,),) = spark.read.parquet(f"{tmp_path}/sent").collect()
    assert json.loads(value) == post()
