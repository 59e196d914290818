"""Tests that purge permanently and idempotently removes deleted posts and data only they use."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from postlake.plans.purge import WorkingCopy, run_purge, get_deleted_links
from tests.builders import timestamp_at, make_dataframe, post, make_submission
from tests.comparing import assert_rows

SUBMISSIONS = [
    make_submission(permalink="/gone", fetched_at=timestamp_at(0)),
    make_submission(permalink="/gone", fetched_at=timestamp_at(1), author=None),
    make_submission(permalink="/back", fetched_at=timestamp_at(0), author=None),
    make_submission(permalink="/back", fetched_at=timestamp_at(1)),
    make_submission(permalink="/nameless", author={"name": None}),
]
POSTS = [
    post(link="/gone", id="own"),
    post(link="/gone", id="shared"),
    post(link="/gone", id=None),
    post(link="/back", id="shared", subreddit="r/aww"),
    post(link=None, id="unlinked"),
]
PURGED_LABELS = [
    ("own", "r/pics"),
    ("own", "r/aww"),
    ("own", None),
    ("shared", "r/pics"),
]
RETAINED_LABELS = [("shared", "r/aww"), ("shared", None), ("orphan", "r/pics")]
RETAINED_FILES = ["images/shared.jpg", "images/orphan.jpg", "training/own.jpg"]


def test_only_latest_snapshot_marks_link_as_deleted(spark):
    links_df = get_deleted_links(make_dataframe(spark, "submissions", SUBMISSIONS))
    assert_rows(links_df.select("link"), [("/gone",)])


def test_failed_purge_completes_on_retry_and_deletes_old_files(spark, monkeypatch):
    label_rows = [
        {"id": post_id, "subreddit": subreddit}
        for post_id, subreddit in PURGED_LABELS + RETAINED_LABELS
    ]
    file_rows = [{"file_path": path} for path in ["images/own.jpg", *RETAINED_FILES]]
    tables = {"posts": POSTS, "image_labels": label_rows, "image_files": file_rows}
    stores = posts, labels, files = [
        WorkingCopy(make_dataframe(spark, *table)) for table in tables.items()
    ]
    old_files = [
        unquote(urlparse(uri).path)
        for store in stores
        for uri in store.rows.inputFiles()
    ]
    submissions_df = make_dataframe(spark, "submissions", SUBMISSIONS)

    def raise_disk_full(df):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(labels, "replace", raise_disk_full)
        run_purge(submissions_df, *stores)
    for _ in range(2):
        run_purge(submissions_df, *stores)
        assert_rows(
            posts.rows.select("link", "id"), [("/back", "shared"), (None, "unlinked")]
        )
        assert_rows(labels.rows.select("id", "subreddit"), RETAINED_LABELS)
        assert_rows(files.rows.select("file_path"), zip(RETAINED_FILES))
    assert old_files and not any(Path(path).exists() for path in old_files)
