"""Test that streaming results are independent of batch boundaries and crashes.

Input arrives in three out-of-order parts, each processed by a new query on the same checkpoint.
Every batch is fully processed, then fails before Spark commits it, which forces a replay.
"""

import json
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from postlake.plans.post_files import unpack_post_files
from postlake.schemas import POST
from postlake.sinks.tables import append_table, create_unique_database, read_table
from postlake.sinks.topics import publish_posts
from postlake.sources.datasets import (
    TABLES,
    load,
    load_fetcher,
    load_model,
    load_stream,
)
from postlake.sources.photos import stream_image_files, watch_folder
from postlake.sources.submissions import stream_submissions
from postlake.sources.topics import stream_deliveries
from postlake.streaming import current, images, ingest, maintenance, monitoring, sql
from postlake.streaming.steps import drain_to_table
from tests.builders import (
    START,
    make_arrow_table,
    make_delivery,
    make_file_lines,
    make_dataframe,
    post,
    make_submission,
    write_files,
)
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture
def run_with_crash(monkeypatch):
    """Crash a query between processing and committing its first batch, then rerun to completion."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("lost after the batch")

        return original_foreach_batch(writer, process_and_crash)

    def run(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="lost after the batch"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, run_with_crash):
    """Stream a table from the edge-case dataset through a query, crashing once per input part."""

    def feed_table(table_name, start_query, **kwargs):
        arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / "input"
        input_dir.mkdir()
        stream_df = spark.readStream.schema(TABLES[table_name]).parquet(str(input_dir))
        kwargs |= {"checkpoint": f"{tmp_path}/checkpoint", "until_drained": True}
        for part in range(3):
            pq.write_table(arrow_table[part::3], input_dir / f"{part}.parquet")
            run_with_crash(lambda: start_query(stream_df, **kwargs))

    return feed_table


def test_ingest_routes_deliveries_to_posts_or_dead_letters(
    spark, awkward_dir, tmp_path, feed
):
    posts_path = f"{tmp_path}/posts"
    dead_letter_path = f"{tmp_path}/rejected"
    start_query = ingest.start_ingest_with_dead_letters
    feed(
        "topic_messages",
        start_query,
        posts_table=posts_path,
        dead_letter_table=dead_letter_path,
    )
    assert_matches_sql(spark.read.parquet(posts_path), sql.INGEST, awkward_dir)
    assert_matches_sql(
        spark.read.parquet(dead_letter_path), sql.INGEST_DEAD_LETTERS, awkward_dir
    )


def test_ingest_deduplicates_redeliveries(spark, awkward_dir, tmp_path, feed):
    table = f"{tmp_path}/posts"
    feed("topic_messages", ingest.start_deduplicated_ingest, table=table)
    assert_matches_sql(spark.read.parquet(table), sql.INGEST_DEDUPLICATED, awkward_dir)


def test_late_messages_never_overwrite_newer_ones(spark, awkward_dir, tmp_path, feed):
    table = current.open_upserted_posts(spark, f"{tmp_path}/posts")
    current.seed_posts_table(load(spark, awkward_dir, "posts"), table)
    feed("topic_messages", current.start_upserts, table=table)
    current.seed_posts_table(load(spark, awkward_dir, "posts"), table)
    assert_matches_sql(table.read(), sql.STREAM_UPSERT_POSTS, awkward_dir)


def test_late_snapshots_never_restore_removed_posts(spark, awkward_dir, tmp_path, feed):
    table = current.open_post_snapshots(spark, f"{tmp_path}/posts")
    feed("submissions", current.start_conversion, table=table)
    assert_matches_sql(
        current.read_visible_posts(table), sql.STREAM_CONVERT_SUBMISSIONS, awkward_dir
    )


def test_top_lists(spark, awkward_dir, tmp_path, feed):
    feed("topic_messages", current.start_top_lists, folder=str(tmp_path))
    assert_matches_sql(
        current.top_lists(spark, str(tmp_path)), sql.STREAM_TOP_POSTS, awkward_dir
    )


def test_hourly_activity(spark, awkward_dir, tmp_path, feed):
    table = monitoring.hourly_activity(spark, f"{tmp_path}/hours")
    feed("topic_messages", monitoring.start_hourly_activity, table=table)
    assert_matches_sql(table.read(), sql.STREAM_HOURLY_ACTIVITY, awkward_dir)


def test_late_messages_are_merged_into_bursts(spark, awkward_dir, tmp_path, feed):
    table = monitoring.bursts(spark, f"{tmp_path}/bursts")
    feed("topic_messages", monitoring.start_bursts, table=table)
    assert_matches_sql(table.read(), sql.STREAM_HARVEST_BURSTS, awkward_dir)


def test_each_message_is_labelled_once(spark, awkward_dir, tmp_path, feed):
    labels_path = f"{tmp_path}/labels"
    failures_path = f"{tmp_path}/failures"
    feed(
        "topic_messages",
        images.start_labelling,
        labels_table=labels_path,
        failures_table=failures_path,
        fetcher=load_fetcher(spark, awkward_dir),
        labeller=load_model(spark, awkward_dir, "general").detect,
    )
    assert_matches_sql(
        spark.read.parquet(labels_path), sql.STREAM_ENRICH_LABELS, awkward_dir
    )
    failed_ids_df = spark.read.parquet(failures_path).select("message_id")
    assert failed_ids_df.count() == failed_ids_df.distinct().count() > 0


def test_each_file_is_classified_once(spark, awkward_dir, tmp_path, feed):
    table = f"{tmp_path}/predictions"
    daily_table = images.open_daily_predictions(spark, f"{tmp_path}/days")
    classifier = load_model(spark, awkward_dir, "custom_v2").classify
    start_query = images.start_predictions
    feed(
        "image_files",
        start_query,
        predictions_table=table,
        days=daily_table,
        classifier=classifier,
    )
    assert_matches_sql(daily_table.read(), sql.STREAM_PREDICT_IMAGES, awkward_dir)
    paths_df = spark.read.parquet(table).select("file_path")
    assert_matches_sql(paths_df, "SELECT file_path FROM image_files", awkward_dir)


def test_top_list_promotes_next_post_when_top_post_loses_upvotes(spark, tmp_path):
    batches = [
        (
            [
                make_delivery(n, id=post_id, upvotes=30 - n)
                for n, post_id in enumerate("abc")
            ],
            "ab",
        ),
        ([make_delivery(3, 5, id="a", upvotes=1)], "bc"),
        (
            [
                make_delivery(4, 4, id="a", upvotes=99),
                make_delivery(5, id="d", upvotes=50),
            ],
            "db",
        ),
    ]
    (tmp_path / "topic").mkdir()
    for batch_id, (deliveries, expected_ids) in enumerate(batches):
        pq.write_table(
            make_arrow_table("topic_messages", deliveries),
            tmp_path / f"topic/{batch_id}",
        )
        stream_df = stream_deliveries(spark, f"{tmp_path}/topic")
        base_dir = str(tmp_path)
        query = current.start_top_lists(
            stream_df, base_dir, base_dir, limit=2, until_drained=True
        )
        query.awaitTermination()
        top_posts_df = current.top_lists(spark, base_dir).select("post_rank", "id")
        assert_rows(top_posts_df, enumerate(expected_ids, start=1))


def test_streaming_ingest_shares_table_with_batch_loads(spark, tmp_path, caplog):
    database = create_unique_database(spark, f"{tmp_path}/tables")
    table = f"{database}.posts"
    append_table(make_dataframe(spark, "posts", [post(id="batch")]), table)
    for name in ("first", "second"):
        query = ingest.start_ingest(spark, f"{tmp_path}/topic", database, "posts")
        try:
            write_files(tmp_path, {name: json.dumps(post(id=name)) + "\nnot json\n"})
            (tmp_path / name).rename(tmp_path / "topic" / name)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(
        read_table(spark, table, POST).select("id"),
        [("batch",), ("first",), ("second",)],
    )
    assert caplog.text.count("dropped 1 messages") == 2


def test_ingest_requires_topic_database_and_table(spark):
    for args in (("", "d", "t"), ("/topic", "", "t"), ("/topic", "d", "")):
        with pytest.raises(ValueError, match="needs"):
            ingest.start_ingest(spark, *args)


def test_file_ingest_loads_files_atomically_and_exactly_once(
    spark, tmp_path, run_with_crash
):
    paths = [
        f"{tmp_path}/{name}" for name in ("watched", "posts", "refused", "checkpoint")
    ]
    line = json.dumps(post()) + "\n"
    # b.json is intentionally malformed.
    for files in ({"1/a.json": line * 2, "1/b.json": line + "{"}, {"2/a.json": line}):
        write_files(tmp_path / "watched", files)
        run_with_crash(
            lambda: ingest.start_file_ingest(
                spark, *paths, files_per_batch=1, until_drained=True
            )
        )
    loaded_df = spark.read.parquet(paths[1]).select("file_name")
    assert_rows(loaded_df, [("1/a.json",), ("1/a.json",), ("2/a.json",)])
    assert_rows(spark.read.parquet(paths[2]).select("file_name"), [("1/b.json",)])


def test_dump_and_image_directories_can_be_streamed(spark, tmp_path):
    line = json.dumps(make_submission(fetched_at="2024-07-01T00:00:00Z"))
    dumps_df = stream_submissions(
        spark, write_files(tmp_path / "dumps", {"1.json": line}), "json"
    )
    assert_rows(
        drain_to_table(dumps_df).select("fetched_at", "author.name"), [(START, "u1")]
    )
    files = {"images/a b.jpg": b"cat", "_b": b"dog", ".c": b"cow", "empty": b""}
    image_dir = write_files(tmp_path / "store", files)
    arrivals_dir = f"{tmp_path}/arrivals"
    files_df = stream_image_files(spark, image_dir, arrivals_dir)

    write_files(tmp_path / "store", {"later": b"hen"})
    watch_query = watch_folder(spark, image_dir, arrivals_dir)
    while watch_query.isActive and not watch_query.recentProgress:
        time.sleep(0.2)
    watch_query.stop()
    assert_rows(
        drain_to_table(files_df).drop("modified_at"),
        [*files.items(), ("later", b"hen")],
    )


def test_large_file_with_malformed_last_line_loads_no_rows(spark, tmp_path):
    paths = [
        f"{tmp_path}/{name}" for name in ("watched", "posts", "refused", "checkpoint")
    ]
    # The last line is intentionally malformed.
    lines = make_file_lines({"a.json": [json.dumps(post())] * 10_000 + ["{"]})
    unpack_post_files(make_dataframe(spark, "post_lines", lines), paths[0])
    query = ingest.start_file_ingest(
        spark, *paths, files_per_batch=1, until_drained=True
    )
    query.awaitTermination()
    assert_rows(read_table(spark, paths[1], POST), [])


def test_posts_round_trip_through_file_based_topic(spark, tmp_path):
    topic = f"{tmp_path}/topic"
    table = f"{tmp_path}/posts"
    publish_posts(make_dataframe(spark, "posts", [post(), post(id="b")]), topic)
    stream_df = stream_deliveries(spark, topic, text_files=True)
    query = ingest.start_deduplicated_ingest(
        stream_df, table, str(tmp_path), until_drained=True
    )
    query.awaitTermination()
    assert_rows(read_table(spark, table, POST), [post(), post(id="b")])


@pytest.mark.parametrize("in_catalog", [False, True])
def test_maintenance_jobs_share_table_across_restart(
    spark, awkward_dir, tmp_path, in_catalog
):
    location = f"{tmp_path}/all tables"
    table = (
        f"{create_unique_database(spark, location)}.posts" if in_catalog else location
    )
    append_table(load(spark, awkward_dir, "posts"), table)
    stream_df = load_stream(spark, awkward_dir, "topic_messages")
    submissions_df, lines_df = (
        load(spark, awkward_dir, name) for name in ("submissions", "post_lines")
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        maintenance.run_maintenance(
            spark, table, stream_df, "/no/such/dumps", lines_df, f"{tmp_path}/run"
        )
    result_df = maintenance.run_maintenance(
        spark, table, stream_df, submissions_df, lines_df, f"{tmp_path}/run"
    )
    result_df = spark.table(table) if in_catalog else result_df
    assert_matches_sql(result_df, sql.MAINTAIN_POSTS_TABLE, awkward_dir)
