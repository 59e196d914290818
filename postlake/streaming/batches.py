"""Helpers for running streams through idempotent ``foreachBatch`` handlers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.parsing import parse_messages
from postlake.session import (
    SHUFFLE_PARTITIONS,
    use_default_settings,
    overridden_settings,
    get_shuffle_partitions,
)
from postlake.workspace import materialize, get_or_create_run_token, scratch_scope

# Receives a micro-batch and an idempotency token that repeats only when the batch is replayed.
BatchHandler = Callable[[DataFrame, str], None]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# Messages may arrive arbitrarily late, so state never expires and must be stored on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame, checkpoint: str, handler: BatchHandler, until_drained: bool
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. With ``until_drained``, stop after the available input.

    An aggregated stream emits only updated rows. Its handler must consume all of them, even on
    replay, or Spark does not commit the state.
    """
    spark = stream.sparkSession
    stream_token = get_or_create_run_token(spark, checkpoint)
    # Spark disables AQE for stateful streams, including the handler's jobs, so restore it there.
    aqe_settings = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with overridden_settings(batch.sparkSession, aqe_settings), scratch_scope():
            handler(batch, f"{stream_token}-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if until_drained:
        writer = writer.trigger(availableNow=True)
    # A query copies the session's settings when it starts.
    defaults = {
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
        **_STATE_DEFAULTS,
    }
    with use_default_settings(spark, defaults):
        return writer.start(checkpointLocation=f"{checkpoint}/query")


def start_deduplicated_messages(
    deliveries: DataFrame, checkpoint: str, handler: BatchHandler, until_drained: bool
) -> StreamingQuery:
    """Pass each batch to ``handler`` as one parsed row per message. ``n_deliveries`` counts its
    deliveries in this batch, and ``is_new`` is true only in the first batch that contains it.

    The state is a count per message ID; a message is new if all its deliveries are in this batch.
    Unlike with ``dropDuplicates``, both counts are partially aggregated before the shuffle, so a
    heavily redelivered message does not cause skew.
    """
    running_counts = deliveries.groupBy("message_id").agg(count("*").alias("n_ever"))
    n_deliveries = count_if(col("n_ever").isNull())

    def process_batch(batch: DataFrame, token: str) -> None:
        messages = batch.groupBy("message_id").agg(
            F.max("published_at").alias("published_at"),
            F.max("payload").alias("payload"),
            n_deliveries.alias("n_deliveries"),
            (n_deliveries == F.max("n_ever")).alias("is_new"),
        )
        handler(materialize(parse_messages(messages).drop("payload")), token)

    deliveries_and_counts = deliveries.unionByName(
        running_counts, allowMissingColumns=True
    )
    return start_foreach_batch(
        deliveries_and_counts, checkpoint, process_batch, until_drained
    )


def filter_new_valid_messages(messages: DataFrame) -> DataFrame:
    """Filter a :func:`start_deduplicated_messages` batch to valid, previously unseen messages."""
    return messages.filter(col("is_new") & col("reason").isNull())
