"""Publish posts to a Kafka or folder-backed topic."""

from pyspark.sql import DataFrame

from postlake.functions.posts import post_json
from postlake.sinks.tables import append_files
from postlake.sources.topics import parse_kafka_address


def publish_posts(posts: DataFrame, topic: str, token: str | None = None) -> None:
    """Publish each post as a JSON message with no key.

    Delivery is exactly-once for a folder-backed topic with a ``token``, at-least-once for Kafka.
    """
    messages = posts.select(post_json().alias("value"))
    if address := parse_kafka_address(topic):
        servers, name = address
        messages.write.save(
            format="kafka", topic=name, **{"kafka.bootstrap.servers": servers}
        )
    else:
        append_files(messages, topic, "text", token)
