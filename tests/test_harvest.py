"""Tests for converting submissions to posts and for the jobs that write them."""

import json
from datetime import date

import pytest

from postlake.operators.submissions import current_posts, top_posts
from postlake.plans import harvest
from postlake.plans.crawl import run_conversion
from postlake.reports.communities import rank_by_vote_velocity
from postlake.schemas import POST, POST_COLUMNS
from postlake.sinks.tables import append_table, read_table
from postlake.sources.post_files import read_delimited, read_json_lines
from tests.builders import (
    timestamp_at,
    make_dataframe,
    post,
    read_files,
    make_submission,
    write_files,
)
from tests.comparing import assert_rows, collect_sorted_rows

TWO_PREVIEWS = {"images": [{"source": {"url": "p1"}}, {"source": {"url": "p2"}}]}
OWN_URL = object()

VALID_CASES = [
    ({"is_self": True, "selftext": "body"}, "self", "body"),
    ({"is_self": True, "preview": {"images": []}}, "self", ""),
    ({"is_self": True, "selftext": None, "url": None}, "question", "Hello"),
    ({"media": "{}", "preview": TWO_PREVIEWS}, "extMedia", "p1"),
    ({"preview": {"images": [{"source": {}}]}}, "extMedia", None),
    ({"media": "{}"}, "extMedia", OWN_URL),
    ({"url": "https://imgur.example/x"}, "extMedia", OWN_URL),
    ({"url": "https://a.example/x.jpg.html"}, "extMedia", OWN_URL),
    ({"url": "https://a.example/x.png?w=1"}, "extMedia", OWN_URL),
    ({"url": "https://a.example/x.JPG"}, "link", OWN_URL),
    ({"url": "https://a.example/x.jpeg"}, "link", OWN_URL),
    ({"url": "https://a.example/x.gif"}, "link", OWN_URL),
    ({"preview": {}, "author": {}}, "link", OWN_URL),
    ({"pinned": None, "is_self": None}, "link", OWN_URL),
]
DROPPED_CASES = [
    {"preview": {"images": []}},
    {"preview": {"images": [{}]}},
    {"url": None, "preview": TWO_PREVIEWS},
    {"pinned": True},
    {"author": None},
    {"title": None},
    {"created": None},
    {"created": float("nan")},
]


def _make_submissions_df(spark, *overrides: dict):
    rows = [
        make_submission(**{"permalink": f"/p/{n}"} | override)
        for n, override in enumerate(overrides)
    ]
    return make_dataframe(spark, "submissions", rows)


def test_first_matching_rule_determines_type_and_content(spark):
    posts_df = current_posts(
        _make_submissions_df(
            spark, *(override for override, _, _ in VALID_CASES), *DROPPED_CASES
        )
    )
    expected = [
        (
            f"/p/{n}",
            post_type,
            make_submission(**override)["url"] if content is OWN_URL else content,
        )
        for n, (override, post_type, content) in enumerate(VALID_CASES)
    ]
    assert_rows(posts_df.select("link", "type", "content"), expected)


def test_pinned_submission_counts_toward_limit(spark):
    pinned = {"ups": 30, "pinned": True}
    submissions_df = _make_submissions_df(
        spark, pinned, {"ups": 20}, {"ups": 20}, {"ups": None}
    )
    assert_rows(top_posts(submissions_df, limit=2).select("link"), [("/p/1",)])


def test_later_snapshot_in_another_community_supersedes_earlier_one(spark):
    moved = {
        "permalink": "/p/0",
        "fetched_at": timestamp_at(1),
        "subreddit_name_prefixed": "r/other",
    }
    posts_df = top_posts(
        _make_submissions_df(spark, {}, {}, moved), communities=["pics"]
    )
    assert_rows(posts_df.select("link"), [("/p/1",)])


def test_snapshots_with_same_timestamp_yield_one_post_and_no_vote_velocity(spark):
    submissions_df = _make_submissions_df(
        spark, {"ups": 2}, {"permalink": "/p/0", "ups": 1}
    )
    assert_rows(current_posts(submissions_df).select("upvotes"), [(2,)])
    assert_rows(rank_by_vote_velocity(submissions_df), [])


def test_rerun_appends_lines_with_all_ten_fields(spark, tmp_path):
    submissions_df = _make_submissions_df(
        spark, {"ups": None, "title": "é"}, {"subreddit_name_prefixed": "r/b"}
    )
    for _ in range(2):
        harvest.run_harvest(
            spark,
            submissions_df,
            f"{tmp_path}/out",
            communities=["pics"],
            delimited_output=f"{tmp_path}/export",
        )
    files = list(tmp_path.glob("out/*/*.json"))
    assert [path.parent.name for path in files] == ["community=pics"] * 2
    assert all(tuple(json.loads(path.read_bytes())) == POST_COLUMNS for path in files)
    assert all("é".encode() in path.read_bytes() for path in files)
    assert_rows(
        read_delimited(spark, f"{tmp_path}/export").select("title"), [("é",)] * 2
    )


@pytest.mark.parametrize("name", ["r/" + ":" * 300, "r/a\0b"], ids=["overlong", "nul"])
def test_harvest_handles_community_names_invalid_in_paths(spark, tmp_path, name):
    harvest.run_harvest(
        spark,
        _make_submissions_df(spark, {"subreddit_name_prefixed": name}),
        str(tmp_path),
    )
    assert_rows(read_json_lines(spark, str(tmp_path)).select("subreddit"), [(name,)])


def test_rerun_leaves_one_json_array_per_requested_community(spark, tmp_path):
    submissions_df = _make_submissions_df(
        spark, {"ups": None}, {"ups": -1}, {"subreddit_name_prefixed": "r/b"}
    )
    for _ in range(2):
        harvest.run_harvest(
            spark,
            submissions_df,
            str(tmp_path),
            communities=["pics", "mute"],
            json_array=True,
        )
    arrays = {name: json.loads(body) for name, body in read_files(tmp_path).items()}
    links = {name: [entry["link"] for entry in array] for name, array in arrays.items()}
    assert links == {"pics.json": ["/p/1", "/p/0"], "mute.json": []}


def test_published_messages_match_file_output(spark, awkward_dir):
    expected = collect_sorted_rows(
        harvest.harvest(spark, awkward_dir).drop("community")
    )
    messages_df = harvest.harvest_publish(spark, awkward_dir)
    assert_rows(messages_df.select(*POST_COLUMNS), expected)
    for payload, n_fields, *values in collect_sorted_rows(messages_df):
        assert json.loads(payload) == dict(zip(POST_COLUMNS, values))
        assert n_fields == 10


def test_invalid_arguments_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="topic"):
        harvest.run_harvest(
            spark, _make_submissions_df(spark, {}), str(tmp_path), publish=True
        )
    with pytest.raises(ValueError, match="limit"):
        harvest.run_harvest(
            spark, _make_submissions_df(spark, {}), str(tmp_path), limit=0
        )
    with pytest.raises(TypeError, match="collection"):
        harvest.run_harvest(
            spark, _make_submissions_df(spark, {}), str(tmp_path), communities="pics"
        )


def test_daily_rerun_overwrites_only_requested_days(spark, tmp_path):
    def make_crawl_df(ups):
        offsets = (86399, 86400, 172800)
        return _make_submissions_df(
            spark,
            *({"fetched_at": timestamp_at(offset), "ups": ups} for offset in offsets),
        )

    day = date(2024, 7, 2)
    harvest.run_daily_harvests(spark, make_crawl_df(1), str(tmp_path))
    harvest.run_daily_harvests(
        spark, make_crawl_df(2), str(tmp_path), first_day=day, last_day=day
    )
    daily_df = (
        harvest.daily_lists(spark, str(tmp_path)).read().select("run_date", "upvotes")
    )
    assert_rows(daily_df, [(date(2024, 7, 1), 1), (day, 2), (date(2024, 7, 3), 1)])


def test_daily_rerun_clears_requested_day_without_submissions(spark, tmp_path):
    day = date(2024, 7, 2)
    two_days_df = _make_submissions_df(spark, {}, {"fetched_at": timestamp_at(86400)})
    harvest.run_daily_harvests(spark, two_days_df, str(tmp_path))
    rerun_df = _make_submissions_df(spark, {"ups": 1})
    harvest.run_daily_harvests(
        spark, rerun_df, str(tmp_path), first_day=day, last_day=day
    )
    daily_df = (
        harvest.daily_lists(spark, str(tmp_path)).read().select("run_date", "upvotes")
    )
    assert_rows(daily_df, [(date(2024, 7, 1), 10)])


def test_long_path_safe_community_name_is_not_truncated(spark, tmp_path):
    submissions_df = _make_submissions_df(
        spark, {"subreddit_name_prefixed": "r/" + "a" * 245}
    )
    harvest.run_harvest(spark, submissions_df, str(tmp_path))
    assert (tmp_path / ("community=" + "a" * 245)).is_dir()


def test_community_filter_falls_back_to_join_above_pushdown_limit(spark, monkeypatch):
    monkeypatch.setattr("postlake.operators.submissions.MAX_PUSHED_COMMUNITIES", 1)
    submissions_df = _make_submissions_df(
        spark, {}, {"subreddit_name_prefixed": "r/other"}
    )
    assert_rows(
        top_posts(submissions_df, communities=["pics", "aww"]).select("link"),
        [("/p/0",)],
    )


def test_incremental_harvest_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path)
    append_table(make_dataframe(spark, "posts", [post()]), table_path)
    submissions_df = _make_submissions_df(spark, {}, {}, {"title": "Other"})
    added_df = harvest.run_incremental_harvest(spark, submissions_df, table_path)
    assert_rows(harvest.run_incremental_harvest(spark, submissions_df, table_path), [])
    assert_rows(added_df.select("link"), [("/p/0",), ("/p/2",)])
    assert read_table(spark, table_path, POST).count() == 3


def test_json_conversion_skips_and_reports_malformed_lines(spark, tmp_path, caplog):
    line = json.dumps(
        make_submission(preview=TWO_PREVIEWS, fetched_at="2024-07-01T00:00:00Z")
    )
    # The second line is intentionally truncated.
    dumps_dir = write_files(tmp_path / "dumps", {"1.json": f"{line}\n{line[:40]}\n"})
    run_conversion(spark, dumps_dir, f"{tmp_path}/posts", "json")
    assert_rows(
        read_table(spark, f"{tmp_path}/posts", POST).select("content"), [("p1",)]
    )
    report_path = caplog.messages[-1].removeprefix("skipped 1 broken dump lines; see ")
    assert_rows(spark.read.parquet(report_path).select("raw_line"), [(line[:40],)])
