"""Tests for the output and rerun behaviour of the load and download jobs."""

import json
import os

import pytest
from pyspark import TaskContext

from postlake.models.interface import python_labeller
from postlake.plans import (
    downloads,
    enrich,
    labelling,
    post_files,
    post_table,
    trainset,
)
from postlake.schemas import LABEL, POST
from postlake.sinks.tables import read_table
from postlake.sinks.versioned import VersionedTable
from postlake.sources.datasets import load, load_model
from postlake.sources.fetchers import make_recorded_fetcher
from postlake.sources.post_files import read_json_lines
from postlake.sources.text_files import read_numbered_lines
from tests.builders import (
    make_file_lines,
    make_dataframe,
    post,
    read_files,
    make_submission,
    write_files,
)
from tests.comparing import assert_rows, collect_sorted_rows

BODIES = {"a.jpg": b"cat", "b.jpg": b"dog", "empty.jpg": b""}


@pytest.fixture
def n_requests(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def fetcher(spark, n_requests):
    """Return a fetcher that replays ``BODIES`` and counts the requests tasks actually make."""
    rows = [
        {"url": url, "http_status": 200, "body": body} for url, body in BODIES.items()
    ]
    rows.append({"url": "gone.jpg", "http_status": 404, "body": b"not found"})
    recorded_fetcher = make_recorded_fetcher(
        make_dataframe(spark, "url_responses", rows)
    )

    def count_requests(batches):
        for batch in batches:
            n_requests.add(len(batch))
            yield batch

    return lambda requests: recorded_fetcher(
        requests.mapInArrow(count_requests, requests.schema)
    )


@pytest.fixture
def labeller():
    """Return a labeller that uses the decoded body as the label; empty bodies are unreadable."""

    def label_batch(bodies):
        return [[(body.decode(), 0.75, 1.0)] if body else None for body in bodies]

    return python_labeller(lambda: label_batch, batch_size=2)


def _make_media_post(post_id, url, **overrides):
    return post(id=post_id, type="extMedia", content=url, **overrides)


def test_enrich_downloads_each_url_once_and_reports_failures(
    spark, tmp_path, fetcher, n_requests, labeller
):
    posts = [_make_media_post("1", "a.jpg")] * 2 + [
        _make_media_post("../2", "a.jpg"),
        _make_media_post("3", "gone.jpg"),
    ]
    posts += [
        _make_media_post("4", "empty.jpg"),
        _make_media_post(None, "b.jpg"),
        post(id="5", type="question"),
    ]
    # The last line of the second file is intentionally malformed.
    files = {
        "good.json": "\n".join(map(json.dumps, posts)),
        "sub/bad.json": json.dumps(_make_media_post("6", "b.jpg")) + "\n{",
    }
    outputs = [f"{tmp_path}/{name}" for name in ("posts", "labels", "archive")]
    source = write_files(tmp_path / "in", files)
    report = enrich.run_enrich(
        spark, source, *outputs, fetcher=fetcher, labeller=labeller
    )

    assert n_requests.value == 3
    assert read_json_lines(spark, outputs[0]).count() == 6
    labels_df = read_json_lines(spark, outputs[1], LABEL).select("id", "description")
    assert_rows(labels_df, [("1", "cat"), ("1", "cat"), ("../2", "cat")])
    expected_files = {
        "images/1.jpg": b"cat",
        "images/..%2F2.jpg": b"cat",
        "images/4.jpg": b"",
    }
    assert read_files(tmp_path / "archive") == expected_files
    assert_rows(report.refused_files, [("sub/bad.json", 1, "{")])
    assert_rows(report.urls.select("url", "error").dropna(), [("gone.jpg", "HTTP 404")])

    with pytest.raises(RuntimeError, match="1 files refused and 1 URLs failed"):
        enrich.run_enrich(
            spark, source, *outputs, fetcher=fetcher, labeller=labeller, strict=True
        )
    assert read_json_lines(spark, outputs[0]).count() == 6


def test_enrich_recovers_from_mid_task_worker_crashes(
    spark, tmp_path, fetcher, labeller
):
    def crash_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    def flaky_fetcher(requests):
        responses_df = fetcher(requests)
        return responses_df.mapInArrow(crash_on_first_attempt, responses_df.schema)

    lines = [
        json.dumps(_make_media_post(str(i), url))
        for i, url in enumerate(["a.jpg", "b.jpg"] * 20)
    ]
    source = write_files(tmp_path / "in", {"posts.json": "\n".join(lines)})
    outputs = [f"{tmp_path}/{name}" for name in ("posts", "labels", "archive")]
    report = enrich.run_enrich(
        spark, source, *outputs, fetcher=flaky_fetcher, labeller=labeller
    )
    assert report.urls.count() == 2
    assert read_json_lines(spark, outputs[1], LABEL).count() == 40
    assert len(read_files(tmp_path / "archive")) == 40


def test_enrich_does_not_refetch_stored_urls_after_labeller_crash(
    spark, tmp_path, fetcher, n_requests, labeller
):
    lines = [json.dumps(_make_media_post(url, url)) for url in ("a.jpg", "b.jpg")]
    source = write_files(tmp_path / "in", {"posts.json": "\n".join(lines)})
    paths = [source, *(f"{tmp_path}/{name}" for name in ("posts", "labels", "archive"))]
    with pytest.raises(Exception, match="ZeroDivisionError"):
        enrich.run_enrich(
            spark, *paths, fetcher=fetcher, labeller=python_labeller(lambda: 1 / 0)
        )
    enrich.run_enrich(spark, *paths, fetcher=fetcher, labeller=labeller)
    assert n_requests.value == 2
    assert read_json_lines(spark, paths[2], LABEL).count() == 2


def test_to_tables_flag_must_be_a_boolean(spark, fetcher, labeller):
    with pytest.raises(TypeError, match="True or False"):
        enrich.run_enrich(
            spark, *"abcd", fetcher=fetcher, labeller=labeller, to_tables="false"
        )


def test_batch_route_resumes_without_reingesting_or_appending_duplicates(
    spark, tmp_path, fetcher, labeller
):
    def failing_fetcher(requests):
        raise ConnectionError

    paths = [f"{tmp_path}/{name}" for name in ("run", "posts", "labels", "archive")]
    submissions_df = make_dataframe(
        spark, "submissions", [make_submission(url="a.jpg")]
    )
    with pytest.raises(ConnectionError):
        enrich.run_batch_route(
            spark, submissions_df, *paths, fetcher=failing_fetcher, labeller=labeller
        )
    for _ in range(2):
        enrich.run_batch_route(
            spark, "/no/such/dumps", *paths, fetcher=fetcher, labeller=labeller
        )
    assert_rows(read_table(spark, paths[1], POST).select("content"), [("a.jpg",)])
    assert_rows(read_table(spark, paths[2], LABEL).select("description"), [("cat",)])


def test_restarted_downloads_fetch_only_pending_urls(
    spark, tmp_path, fetcher, n_requests
):
    posts = [
        _make_media_post("1", url)
        for url in ("a.jpg", "a.jpg", "gone.jpg", "unknown.jpg", "b.jpg")
    ]
    initial_df = make_dataframe(spark, "posts", posts[:4])
    full_df = make_dataframe(spark, "posts", posts)
    downloads.run_downloads(initial_df, str(tmp_path), fetcher, urls_per_commit=2)
    result_df = downloads.run_downloads(full_df, str(tmp_path), fetcher)
    expected = [
        ("a.jpg", 2, "ok"),
        ("b.jpg", 1, "ok"),
        ("gone.jpg", 1, "http_error"),
        ("unknown.jpg", 1, "unreachable"),
    ]
    assert_rows(result_df.select("url", "n_posts", "outcome"), expected)
    # Only the unreachable URL is retried, up to three attempts in total.
    assert n_requests.value == 5

    for _ in range(2):
        result_df = downloads.run_downloads(full_df, str(tmp_path), fetcher)
    assert_rows(result_df.select("url", "n_posts", "outcome"), expected)
    assert n_requests.value == 6


def test_archive_update_stores_only_missing_images(
    spark, tmp_path, fetcher, n_requests
):
    archive = write_files(tmp_path, {"images/1.jpg": "old"})
    id_url_pairs = [
        ("1", "a.jpg"),
        ("2/x", "empty.jpg"),
        ("2/x", "b.jpg"),
        ("3", "gone.jpg"),
    ]
    posts_df = make_dataframe(
        spark, "posts", [_make_media_post(*pair) for pair in id_url_pairs]
    )
    for expected_outcome, expected_requests in (("stored", 3), ("present", 4)):
        result_df = downloads.run_archive_update(posts_df, archive, fetcher).select(
            "id", "outcome"
        )
        assert_rows(
            result_df, [("1", "present"), ("2/x", expected_outcome), ("3", "failed")]
        )
        assert n_requests.value == expected_requests
    assert read_files(tmp_path) == {"images/1.jpg": b"old", "images/2%2Fx.jpg": b"dog"}


def test_label_backfill_reports_skipped_posts_and_is_idempotent(
    spark, tmp_path, labeller
):
    archive = write_files(
        tmp_path / "archive", {"images/1.jpg": "cat", "images/2.jpg": ""}
    )
    posts_df = make_dataframe(
        spark, "posts", [_make_media_post(post_id, None) for post_id in "1123"]
    )
    labels_path = f"{tmp_path}/labels"
    skipped_path = f"{tmp_path}/skipped"
    for n_added in (1, 0):
        added_df = labelling.run_label_backfill(
            posts_df, labels_path, archive, labeller, skipped_path
        )
        assert added_df.count() == n_added
    assert_rows(
        read_table(spark, labels_path, LABEL), [("1", "r/pics", "cat", 0.75, 1.0)]
    )
    skipped_df = (
        VersionedTable(spark, skipped_path, labelling.SKIPPED_POST)
        .read()
        .select("id", "reason")
    )
    assert_rows(skipped_df, [("2", "unreadable"), ("3", "missing")])


def test_relabelling_a_directory_reports_unreadable_files(spark, tmp_path, labeller):
    files = {"images/a%2Fb.jpg": "cat", "images/2.jpg": "", "training/x": "dog"}
    archive = write_files(tmp_path / "archive", files)
    unreadable_path = f"{tmp_path}/unreadable"
    labels_df = labelling.run_relabelling(
        spark, archive, labeller, f"{tmp_path}/labels", unreadable_path
    )
    assert_rows(labels_df, [("a/b", 1, "cat", 0.75, 1.0)])
    assert_rows(
        VersionedTable(spark, unreadable_path, labelling.UNREADABLE_IMAGE).read(),
        [("2",)],
    )


def test_trainset_appends_stored_file_uris_to_manifests(spark, tmp_path, fetcher):
    urls = ("b.jpg", "a.jpg", "gone.jpg")
    title = "a/" * 150
    rows = [
        make_submission(permalink=f"/p/{i}", url=url, title=title)
        for i, url in enumerate(urls)
    ]
    submissions_df = make_dataframe(spark, "submissions", rows)
    outputs = [f"{tmp_path}/{name}" for name in ("images", "manifests", "failures")]
    for _ in range(2):
        trainset.run_trainset(
            spark, submissions_df, ["pics"], *outputs, fetcher=fetcher, uri_root="x://y"
        )
    ((path, body),) = read_files(tmp_path / "images").items()
    assert (len(path), body) == (len("pics/") + 200, b"dog")
    assert read_files(tmp_path / "manifests") == {
        "pics.csv": f"x://y/{path}|\n".encode() * 4
    }
    assert_rows(spark.read.parquet(outputs[2]).select("url"), [("gone.jpg",)] * 2)


def test_prefill_writes_each_manifest_in_order(spark, sample_dir, tmp_path):
    lines_df = load(spark, sample_dir, "manifest_lines")
    files_df = load(spark, sample_dir, "image_files")
    classifier = load_model(spark, sample_dir, "custom_v2").classify
    result_df = trainset.run_prefill(lines_df, files_df, classifier, str(tmp_path))
    assert_rows(
        read_numbered_lines(spark, str(tmp_path)),
        collect_sorted_rows(result_df.select(*lines_df.columns)),
    )


def test_merge_after_compaction_is_idempotent(spark, tmp_path):
    target_path, null_key_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("posts", "keyless", "bad")
    )
    existing_df = make_dataframe(spark, "posts", [post(), post(), post(id=None)])
    post_table.run_compaction(existing_df, target_path, null_key_path)
    assert VersionedTable(spark, null_key_path, POST).read().count() == 1
    raw_lines = [json.dumps(post(upvotes=None)), json.dumps(post(id="b")), "{}", "{"]
    lines_df = make_dataframe(
        spark, "post_lines", make_file_lines({"x.json": raw_lines})
    )
    for actions in (("updated", "inserted"), ("unchanged", "unchanged")):
        merged_df = post_table.run_merge(lines_df, target_path, quarantine_path)
        assert_rows(
            merged_df.select("id", "upvotes", "merge_action"),
            zip("ab", (None, 10), actions),
        )
    quarantined_df = VersionedTable(
        spark, quarantine_path, post_files.QUARANTINED_LINE
    ).read()
    assert_rows(
        quarantined_df.select("outcome", "raw_line"),
        [("no_key", "{}"), ("malformed", "{")],
    )


def test_array_recovery_deduplicates_posts_and_quarantines_malformed_files(
    spark, tmp_path
):
    json_array = json.dumps([post()])
    texts = {"a": json_array * 2, "b": json_array[:-1]}
    rows = [{"file_name": name, "file_text": text} for name, text in texts.items()]
    output_path = f"{tmp_path}/posts"
    quarantine_path = f"{tmp_path}/bad"
    post_files.run_array_recovery(
        make_dataframe(spark, "array_files", rows), output_path, quarantine_path
    )
    assert_rows(read_json_lines(spark, output_path), [post()])
    assert_rows(spark.read.parquet(quarantine_path), [("b", texts["b"])])
